"""Row numbers, running totals and ranks within groups of any size.

A window function sorts a whole group in one task. These operators range-partition the rows instead, compute
within each partition, and add an offset from the group's preceding partitions. Only the subtotals, at most
one per partition, go through a group-wide window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airledger.operators.grouping import aggregate
from airledger.operators.joins import broadcast_if_small, lookup_join
from airledger.session import checkpoint


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID ``_range`` and an ``_id`` consecutive within it.

    The source partition ID breaks ties, so that heavily duplicated rows are split up too. Range boundaries are
    sampled; the checkpoint keeps them consistent for every consumer, even after an executor is lost.
    """
    source_df = df.selectExpr("*", "spark_partition_id() AS _source")
    range_cols = [*order_by, "_source"]
    partitioned_df = (
        source_df.repartitionByRange(n_partitions, *range_cols)
        if n_partitions
        else source_df.repartitionByRange(*range_cols)
    )
    return checkpoint(
        partitioned_df.sortWithinPartitions(*order_by).selectExpr(
            "* EXCEPT (_source)",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _id",
        )
    )


def _preceding_sum_expr(weight_col: str, keys: Sequence[str], order_by: str) -> str:
    window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    return f"(sum({weight_col}) OVER ({window}) - {weight_col})"


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_partitions: int | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, ascending by the ``order_by`` columns.

    ``n_partitions`` gives partitions of equal row counts. Without it Spark sizes them by compressed bytes,
    which underestimates duplicate rows because they compress well.
    """
    sorted_df = _range_partition_and_sort(df, [*keys, *order_by], n_partitions)
    offsets_df = aggregate(
        sorted_df, ["_range", *keys], "count(*) AS _size", "min(_id) AS _first"
    ).selectExpr(
        "_range",
        *keys,
        f"{_preceding_sum_expr('_size', keys, '_range')} + 1 - _first AS _shift",
    )
    joined_df = sorted_df.join(broadcast_if_small(offsets_df), ["_range", *keys])
    return joined_df.selectExpr(*df.columns, "_id + _shift AS position")


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, weight_col: str
) -> DataFrame:
    """Add ``weight_before``, the sum over the group's preceding rows, and ``group_weight``, the group total."""
    sorted_df = _range_partition_and_sort(df, [*keys, order_by])
    offsets_df = aggregate(
        sorted_df, ["_range", *keys], f"sum({weight_col}) AS _size"
    ).selectExpr(
        "_range",
        *keys,
        f"{_preceding_sum_expr('_size', keys, '_range')} AS _offset",
        f"sum(_size) OVER (PARTITION BY {', '.join(keys)}) AS group_weight",
    )
    local_sum_expr = _preceding_sum_expr(weight_col, ["_range", *keys], "_id")
    return sorted_df.join(offsets_df, ["_range", *keys]).selectExpr(
        *df.columns, f"_offset + {local_sum_expr} AS weight_before", "group_weight"
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add a 1-based descending rank within each group. As with SQL ``rank()``, ties share a rank and leave gaps."""
    df = checkpoint(df)
    counts_df = running_total(
        aggregate(df, [*keys, value_col], "count(*) AS n"), keys, value_col, "n"
    )
    ranks_df = counts_df.selectExpr(
        *keys, value_col, f"group_weight - weight_before - n + 1 AS {rank_col}"
    )
    return lookup_join(df, checkpoint(ranks_df), [*keys, value_col]).select(
        *df.columns, rank_col
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by the ``order_by`` expressions, with a 1-based ``position``.

    Spark applies the limit within each task before the shuffle, so large groups don't cause skew.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number_expr} AS position").filter(
        f"position <= {int(n)}"
    )
