"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from airledger.session import checkpoint

# Lookup rows hold a few numbers and strings, so these limits keep a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_TEXT_BYTES = 32 * 2**20
ROWS_PER_SALT = 5_000_000
JOIN_LANES = 4096

# One monitor logs 8,784 rows a year. A station above this threshold combines many monitors and can be any size.
MAX_STATION_ROWS = 200_000


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether the session allows broadcast joins. A hint would otherwise override this setting."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether a narrow table is small enough to broadcast, counting at most ``max_rows + 1`` rows."""
    if not is_broadcast_enabled(df.sparkSession):
        return False
    string_size_exprs = (
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    array_size_exprs = (
        f"coalesce(8L * array_size({name}), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    )
    sizes_df = df.selectExpr(
        f"{' + '.join(['0L', *string_size_exprs, *array_size_exprs])} AS size"
    ).limit(max_rows + 1)
    n_rows, total_bytes = sizes_df.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    return n_rows <= max_rows and total_bytes <= MAX_BROADCAST_TEXT_BYTES


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint a narrow derived table and mark it for broadcast if it passes the size check."""
    lookup_df = checkpoint(lookup_df)
    return broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df


def join_payloads(narrow_df: DataFrame, payloads_df: DataFrame, key: str) -> DataFrame:
    """Inner join a narrow table to whole-file payloads, always keeping the payloads on the streamed side.

    Without a hint, Spark estimates the payload size from the compressed bytes or the input list of file names,
    and broadcasts the payloads. The hint makes the narrow table the build side: of a broadcast join if it passes
    the size check, and of a shuffle hash join otherwise.
    """
    return narrow_df.hint(
        "broadcast" if fits_broadcast(narrow_df) else "shuffle_hash"
    ).join(payloads_df, key)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join a large table to a narrow lookup with few rows per key, using an inner join or any left join type.

    A lookup that passes the size check is broadcast. Otherwise each key is salted in proportion to its
    row count, and only the lookup rows of hot keys are replicated.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup_df, max_broadcast_rows):
        return df.join(broadcast(lookup_df), join_keys, how)

    salt_counts_df = df.groupBy(*join_keys).agg(
        expr(f"int(ceil(count(*) / {rows_per_salt})) AS _salts")
    )
    hot_keys_df = broadcast_if_small(salt_counts_df.filter("_salts > 1"))
    # The salt depends only on the row and its partition, so it is deterministic across task retries
    # while still spreading exact duplicates from different partitions.
    salted_df = (
        df.selectExpr("*", "xxhash64(spark_partition_id(), *) AS _hash")
        .join(hot_keys_df, join_keys, "left")
        .selectExpr(
            "* EXCEPT (_hash, _salts)", "int(pmod(_hash, coalesce(_salts, 1))) AS _salt"
        )
    )
    salted_lookup_df = lookup_df.join(hot_keys_df, join_keys, "left").selectExpr(
        "* EXCEPT (_salts)", "explode(sequence(0, coalesce(_salts, 1) - 1)) AS _salt"
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def lazy_salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join`, but without triggering a job eagerly and computing the lookup only once.

    Rows are salted by a hash of their content. Each lookup row is replicated once per salt that occurs with its
    key, so rare keys avoid needless replication and hot keys are spread across tasks. ``df`` is read twice and
    should be narrow and materialized.
    """
    salted_df = df.selectExpr("*", f"pmod(xxhash64(*), {JOIN_LANES}) AS _lane")
    salted_lookup_df = (
        salted_df.select(*join_keys, "_lane")
        .distinct()
        .join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_lane"], how).drop("_lane")


def split_skewed_keys(
    df: DataFrame, key: str, max_rows: int, census: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into keys that fit one task (at most ``max_rows`` rows) and skewed keys (None if there are none).

    ``census`` is a cheaper table to count instead, such as the raw lines that the readings were derived from.
    """
    key_counts_df = (df if census is None else census).groupBy(key).count()
    hot_keys_df = checkpoint(key_counts_df.filter(f"count > {max_rows}").select(key))
    if hot_keys_df.isEmpty():
        return df, None
    return lookup_join(df, hot_keys_df, [key], "left_anti"), lookup_join(
        df, hot_keys_df, [key], "left_semi"
    )


def with_area_id(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``area_id`` to rows already aggregated per station, dropping stations without an area."""
    return df.join(
        stations.filter("area_id IS NOT NULL").select("station_id", "area_id"),
        "station_id",
    )
