"""DataFrame helpers shared by the corpus operators. All of them tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from airledger.operators.grouping import aggregate
from airledger.operators.joins import fits_broadcast
from airledger.session import checkpoint

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows and needs no salting.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 2**16
ROWS_PER_SALT = 100

# Maximum number of (word index, bitmask) rows in a Bloom filter, regardless of the number of keys.
FILTER_WORDS = 2**20


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names."""
    temp_col = unused_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: df[temp_col][field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def aggregate_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: str, having: str = "true"
) -> DataFrame:
    """Compute ``group_size`` and the given aggregates per key, and checkpoint the result for `salted_join`."""
    return checkpoint(
        aggregate(df, keys, "count(*) AS group_size", *aggregates).filter(having)
    )


def add_join_salt(
    df: DataFrame, lookup: DataFrame, group_sizes: DataFrame, key: str, salt_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides of a skewed join.

    ``group_sizes`` is a checkpointed table of keys and their ``group_size``. Rows with a hot or null key are salted
    by a hash of their ``salt_by`` columns. Lookup rows are replicated only for hot keys.
    """
    top_keys = (
        group_sizes.filter(f"group_size > {ROWS_PER_SALT}")
        .orderBy(desc("group_size"), key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(
        top_keys.selectExpr(
            key, f"least(ceil(group_size / {ROWS_PER_SALT}), {MAX_SALTS}) AS _salts"
        )
    )
    salt_expr = f"pmod(xxhash64({salt_by}), if({key} IS NULL, {MAX_SALTS}, coalesce(_salts, 1))) AS _salt"
    all_salts_expr = "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _salt"
    salted_df = df.join(hot_keys, key, "left").selectExpr(
        "* EXCEPT (_salts)", salt_expr
    )
    return salted_df, lookup.join(hot_keys, key, "left").selectExpr(
        "* EXCEPT (_salts)", all_salts_expr
    )


def salted_join(
    df: DataFrame, groups: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups``, salting hot keys to mitigate skew.

    ``groups`` is a checkpointed table with one row per key, whose ``group_size`` is that key's row count in ``df``.
    """
    salted_df, salted_groups = add_join_salt(df, groups, groups, key, salt_by)
    return salted_df.join(salted_groups, [key, "_salt"], how).drop("_salt")


def flag_bloom_matches(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``possible`` flag that is true for all rows whose keys occur in ``lookup``, plus some false positives.

    The lookup keys are broadcast as a fixed-size Bloom filter, so ``df`` isn't shuffled. The false positive rate
    climbs beyond roughly ten million keys, but there are never false negatives.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod({key_hash} >> 12, {FILTER_WORDS})"
    bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(({key_hash} >> 6) & 63)))"
    bloom_filter = aggregate(
        lookup, [f"{word_index} AS _word"], f"bit_or({bitmask}) AS _bits"
    )
    probed = df.join(broadcast(bloom_filter), expr(f"_word = {word_index}"), "left")
    return probed.selectExpr(
        "* EXCEPT (_word, _bits)", f"(_bits & {bitmask}) <=> {bitmask} AS possible"
    )


def with_join_hint(lookup: DataFrame) -> DataFrame:
    """Add a join hint to a checkpointed table so that joining it to documents never sorts their texts.

    Uses a broadcast join if the table is small enough, which also avoids shuffling the texts, and a shuffle hash
    join otherwise.
    """
    return broadcast(lookup) if fits_broadcast(lookup) else lookup.hint("shuffle_hash")


def filter_kept_documents(
    docs: DataFrame, verdicts: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the documents marked as kept, with all their columns.

    ``verdicts`` has one ``(doc_id, kept)`` row per input row. Rows with a null id are always retained. Other kept
    rows are deduplicated by id and text.
    """
    key_col = unused_column_name(docs, "_id")
    ids_match = col(id_col) == col(key_col)
    dropped_or_duplicated = aggregate_groups(
        verdicts.filter("doc_id IS NOT NULL"),
        [f"doc_id AS {key_col}"],
        "bool_or(kept) AS kept",
        having="group_size > 1 OR NOT kept",
    )
    unique_docs = docs.join(
        with_join_hint(dropped_or_duplicated.select(key_col)), ids_match, "left_anti"
    )
    duplicate_ids = dropped_or_duplicated.filter("kept").select(key_col)
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(with_join_hint(duplicate_ids), ids_match, "left_semi").dropDuplicates(
            [id_col, text_col]
        )
    )
