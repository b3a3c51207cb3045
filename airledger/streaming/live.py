"""Start streaming queries and read the tables that they maintain.

Each query checkpoints its progress and state next to its table, so restarting it with the same output folder
resumes it. No query uses a watermark: files can arrive years late and must still be processed.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from airledger.session import apply_defaults, is_local_mode
from airledger.sources.folders import escape_glob
from airledger.sources.store import KeyedTable

# State grows with the data history, so keep it on disk in RocksDB and upload only each micro-batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the total number of state rows would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The number of state partitions is fixed permanently on the first run, when a cluster may have no executors yet.
CLUSTER_STATE_PARTITIONS = 512
LOCAL_STATE_PARTITIONS = 16

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A table and the streaming queries that write to it and its auxiliary tables."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def beside(self, other: "LiveTable") -> "LiveTable":
        """Return a copy of this table that also awaits and stops the queries of ``other``."""
        return LiveTable([*self.queries, *other.queries], self.read)

    def stop(self) -> None:
        """Stop all queries. An incomplete micro-batch is replayed on restart."""
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Wait for all queries to terminate, then return the table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults to unset session configs, so that a query copies them as it starts."""
    min_partitions = (
        LOCAL_STATE_PARTITIONS if is_local_mode(spark) else CLUSTER_STATE_PARTITIONS
    )
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    defaults = {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
    with _query_start_lock:
        applied_keys = apply_defaults(spark, defaults)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that polls for new files at ``trigger_interval``. If unset, process available files and stop."""
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _stream_defaults(spark):
        return writer.option("checkpointLocation", f"{path}_progress").start()


def append_stream(
    df: DataFrame,
    path: str,
    trigger_interval: str | None,
    partition_by: Sequence[str] = (),
) -> LiveTable:
    """Append a stream to a Parquet table. Spark's file sink commits each micro-batch exactly once."""
    spark = df.sparkSession
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return LiveTable(
        [_start_query(spark, writer, path, trigger_interval)],
        lambda: spark.read.schema(df.schema)
        .parquet(escape_glob(path))
        .select(*df.columns),
    )


def upsert_stream(
    aggregates_df: DataFrame,
    table: KeyedTable,
    trigger_interval: str | None,
    apply_changes: Callable[[DataFrame], None] | None = None,
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregation, or pass them to ``apply_changes`` if given.

    Changed rows contain full totals rather than deltas, so replaying a micro-batch is idempotent.
    """
    spark, apply_changes = aggregates_df.sparkSession, apply_changes or table.upsert
    output_schema = StructType(
        [field for field in aggregates_df.schema if field.name != table.deleted]
    )

    def read() -> DataFrame:
        return (
            table.read().select(*output_schema.names)
            if table.exists()
            else spark.createDataFrame([], output_schema)
        )

    writer = aggregates_df.writeStream.outputMode("update").foreachBatch(
        lambda changes_df, _: apply_changes(changes_df)
    )
    return LiveTable(
        [_start_query(spark, writer, table.folder.path, trigger_interval)], read
    )
