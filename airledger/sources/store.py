"""Output tables that an interrupted or retried job can't corrupt.

Every Spark write goes to a new numbered folder and is committed once Spark writes its ``_SUCCESS``
marker there. Nothing is renamed, overwritten or deleted, so writes are atomic for readers, even on
object stores::

    readings/write=00000001-batch-2019/year=2019/part-....parquet
    readings/write=00000002-batch-2020/year=2019/part-....parquet

A table supports one writer at a time. `Table.superseded` lists the folders that a retention policy may clean up.
"""

import json
import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airledger.operators.grouping import aggregate, union_extracts
from airledger.session import SPLIT_WRITE_DEFAULTS, temporary_defaults
from airledger.sources.folders import Folder, escape_glob

# Write kinds: full overwrite, partition compaction, append, and named batch.
_WHOLE = "whole"
_FOLDED = "folded"
_MORE = "more"
_BATCH = "batch-"


def _parse_write_number(write: str) -> int:
    return int(write.removeprefix("write=").split("-")[0])


def _claim_file_name(write_number: int) -> str:
    """Return the file that reserves a write number. A cached listing is valid until the next claim file exists."""
    return f"_claims/{write_number:08d}"


def _parse_write_kind(write: str) -> str:
    return write.split("-", 1)[1]


def _format_batch_kind(batch_name: str) -> str:
    if not re.fullmatch(r"[\w.-]+", batch_name, re.ASCII):
        raise ValueError(
            f"a batch name holds only letters, digits, '_', '.' and '-', got {batch_name!r}"
        )
    return _BATCH + batch_name


class Table:
    """A Parquet table, or a CSV table with a header row, made up of atomic Spark writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self._known: list[str] = []
        self._last_own: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the data read back from storage."""
        return self._scan([self._write(df, _WHOLE)], df.schema).drop("write")

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._write(df, _MORE)

    def put_batch(self, df: DataFrame, batch_name: str) -> None:
        """Write a named batch, replacing any earlier batch with the same name."""
        kind = _format_batch_kind(batch_name)
        committed = self._finished()
        if kind in map(_parse_write_kind, committed) and kind not in map(
            _parse_write_kind, self._live(committed)
        ):
            raise ValueError(
                f"batch {batch_name} can't be replaced: the table was rewritten since it was stored"
            )
        self._write(df, kind)

    def batches(self) -> set[str]:
        """Return the names of all batches ever committed."""
        kinds = map(_parse_write_kind, self._finished())
        return {kind.removeprefix(_BATCH) for kind in kinds if kind.startswith(_BATCH)}

    def exists(self) -> bool:
        """Check whether any write has been committed."""
        return bool(self._finished())

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._scan(self._live(self._finished())).drop("write")

    def locations(self) -> list[str]:
        """List the folders of the current snapshot, for readers that don't use this library."""
        return [f"{self.folder.path}/{write}" for write in self._live(self._finished())]

    def superseded(self) -> list[str]:
        """List the folders of replaced and aborted writes. Keep their markers: they record committed batches."""
        active = self._live(self._finished())
        older_writes = (
            write
            for write in self.folder.glob("write=*")
            if active and write < active[-1]
        )
        return [
            f"{self.folder.path}/{write}"
            for write in older_writes
            if write not in active
        ]

    def _finished(self) -> list[str]:
        if not self._known or self.folder.holds(
            _claim_file_name(_parse_write_number(self._known[-1]) + 1)
        ):
            self._known = [
                marker.split("/")[0] for marker in self.folder.glob("write=*/_SUCCESS")
            ]
        return self._known

    @staticmethod
    def _live(committed: list[str]) -> list[str]:
        active: dict[str, str] = {}
        for write in committed:
            if _parse_write_kind(write) == _WHOLE:
                active.clear()
            active[
                write if _parse_write_kind(write) == _MORE else _parse_write_kind(write)
            ] = write
        return sorted(active.values())

    def _write(self, df: DataFrame, kind: str, partitions: Sequence[str] = ()) -> str:
        committed = self._finished()
        started = (
            committed[-1:]
            if committed[-1:] == [self._last_own]
            else self.folder.glob("write=*")
        )
        write_number = next(
            n
            for n in count(max(map(_parse_write_number, started), default=0) + 1)
            if not self.folder.holds(_claim_file_name(n))
        )
        self.folder.create(_claim_file_name(write_number), "")
        write = f"write={write_number:08d}-{kind}"
        # Record the schema and partitions so that an empty write can still be read back.
        self.folder.create(f"{write}/_schema.json", df.schema.json())
        for partition in partitions:
            self.folder.create(f"{write}/{partition}/_{kind}", "")
        writer = (
            df.write.format(self.file_format)
            .mode("append")
            .partitionBy(*self.partition_by)
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).option("header", True)
        with temporary_defaults(
            df.sparkSession, SPLIT_WRITE_DEFAULTS if self.partition_by else {}
        ):
            writer.save(f"{self.folder.path}/{write}")
        self._known, self._last_own = [*committed, write], write
        return write

    def _scan(self, writes: list[str], schema: StructType | None = None) -> DataFrame:
        """Read the given write or partition folders, adding a ``write`` column that sorts in write order."""
        if not writes:
            raise FileNotFoundError(f"no finished write in {self.folder.path}")
        if schema is None:
            schema = StructType.fromJson(
                json.loads(
                    self.folder.read(f"{max(writes).split('/')[0]}/_schema.json")
                )
            )
        read_schema = StructType(list(schema)).add("write", "string")
        paths = [escape_glob(f"{self.folder.path}/{write}") for write in writes]
        df = self.spark.read.load(
            paths, self.file_format, read_schema, basePath=self.folder.path, header=True
        )
        return df.selectExpr(*(f"`{name}`" for name in read_schema.names))


class KeyedTable(Table):
    """A merge-on-read table with one current row per key, stored as a base plus change sets.

    The cost of an upsert depends on the number of changed rows, not on the table size. For each key, the row
    with the greatest ``version`` columns is current, with ties going to the latest write. ``deleted`` optionally
    names a boolean tombstone column: a key is deleted if its current row sets it.

    The table may be partitioned by one of the key columns. Each partition is compacted independently once it
    exceeds ``max_change_sets``, so changes to recent years never rewrite older ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        version: Sequence[str] = (),
        deleted: str | None = None,
        max_change_sets: int = 32,
    ):
        super().__init__(spark, path, partition_by)
        self.keys = list(keys)
        self.version = list(version)
        self.deleted = deleted
        self.max_change_sets = max_change_sets
        self._partitions: dict[str, list[str]] = {}

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert or replace rows. Expects at most one row per key. Replaying the last upsert is idempotent."""
        self._check_layout()
        self.append(changes_df)
        self.compact(self.max_change_sets)

    def compact(self, max_change_sets: int = 1) -> None:
        """Compact partitions that exceed ``max_change_sets``, so that they can be read without merging."""
        self._check_layout()
        to_compact = {
            partition: paths
            for partition, paths in self._change_sets().items()
            if len(paths) > max_change_sets
        }
        if to_compact and self.partition_by:
            self._write(self._current(to_compact), _FOLDED, list(to_compact))
        elif to_compact:
            self.replace(self._current(to_compact))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        current_df = self._current(self._change_sets())
        return current_df.drop(self.deleted) if self.deleted else current_df

    def locations(self) -> list[str]:
        """List the folders of the current base data and change sets."""
        return sorted(
            f"{self.folder.path}/{path}"
            for paths in self._change_sets().values()
            for path in paths
        )

    def superseded(self) -> list[str]:
        """List the folders of replaced and aborted writes, plus partition folders made obsolete by compaction."""
        partition_paths = (
            f"{self.folder.path}/{path}"
            for write in self._live(self._finished())
            for path in self._parts(write)
        )
        return super().superseded() + sorted(
            set(partition_paths) - set(self.locations())
        )

    def _check_layout(self) -> None:
        if any(
            partition.count("=") != len(self.partition_by)
            for partition in self._change_sets()
        ):
            raise ValueError(
                f"{self.folder.path} isn't partitioned by {self.partition_by}"
            )

    def _parts(self, write: str) -> list[str]:
        """List a committed write's partition folders, or the write folder itself if the table is unpartitioned."""
        if write not in self._partitions:
            data_paths = self.folder.glob(f"{write}/[^_.]*")
            self._partitions[write] = sorted(
                {path if path.count("=") > 1 else write for path in data_paths}
            )
        return self._partitions[write]

    def _change_sets(self) -> dict[str, list[str]]:
        """Map each partition to its active base and change set folders."""
        change_sets: dict[str, list[str]] = {}
        for write in self._live(self._finished()):
            for path in self._parts(write):
                partition_paths = change_sets.setdefault(path.partition("/")[2], [])
                if _parse_write_kind(write) == _FOLDED:
                    partition_paths.clear()
                partition_paths.append(path)
        return change_sets

    def _current(self, change_sets: dict[str, list[str]]) -> DataFrame:
        compacted_paths = [
            paths[0] for paths in change_sets.values() if len(paths) == 1
        ]
        paths_to_merge = [
            path for paths in change_sets.values() if len(paths) > 1 for path in paths
        ]
        dfs = [self._scan(compacted_paths)] if compacted_paths else []
        if paths_to_merge:
            dfs.append(
                latest_per_key(
                    self._scan(paths_to_merge), self.keys, [*self.version, "write"]
                )
            )
        df = union_extracts(dfs or [self._scan(self._finished()[-1:])]).drop("write")
        return df.filter(f"NOT {self.deleted}") if self.deleted else df


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``version`` columns per key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, *version)]
    latest_df = aggregate(
        df, keys, f"max(struct({', '.join([*version, *value_cols])})) AS _winner"
    )
    return latest_df.selectExpr(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace a table's contents with ``df`` and return the data read back from storage."""
    return Table(df.sparkSession, path, partition_by).replace(df)


def write_observations(readings_df: DataFrame, path: str) -> DataFrame:
    """Write readings partitioned by their ``year`` column and return the data read back from storage."""
    return save_table(readings_df, path, ["year"])
