"""Read and write binary files on the executors, with one DataFrame row per file."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from airledger.functions.literals import text
from airledger.session import checkpoint
from airledger.sources.folders import Folder, escape_glob


def _normalize_folder_uri(spark: SparkSession, folder: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", Folder(spark, folder).uri())


def relative_path_expr(folder: str, path_col: str) -> str:
    """Build a SQL expression that makes a full path relative to ``folder``.

    The folder is either an ancestor of the path or a root that mirrors its full directory tree. Any ``..``
    segments are replaced to prevent path traversal.
    """
    prefix = text(folder.rstrip("/") + "/")
    stripped_path = f"if(startswith({path_col}, {prefix}), substr({path_col}, length({prefix}) + 1), {path_col})"
    return rf"regexp_replace(regexp_replace({stripped_path}, r'^(\w+:)?/+', ''), r'(?<![^/])\.\.(?![^/])', '_')"


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the ``file_name`` and binary ``content`` of a folder's files that match a glob, including empty files."""
    scan_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(escape_glob(folder))
    )
    non_empty_df = scan_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "content"
    )
    # The binaryFile scan returns no rows for empty files, but inputFiles() still lists them.
    names = pa.array(
        [unquote(uri.rpartition("/")[2]) for uri in scan_df.inputFiles()], pa.string()
    )
    empty_files_df = spark.createDataFrame(pa.table({"file_name": names})).join(
        non_empty_df, "file_name", "left_anti"
    )
    return non_empty_df.union(empty_files_df.selectExpr("file_name", "X''"))


def read_named_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Read each row's ``file_name``, relative to ``folder``, into ``content``, dropping rows whose file is missing.

    Only the requested files are opened, and the folder is never listed.
    """
    uri = _normalize_folder_uri(files_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for row_idx, name in enumerate(batch["file_name"].to_pylist()):
                path = posixpath.join(root, name)
                if fs.get_file_info(path).type == FileType.File:
                    with fs.open_input_stream(path, compression=None) as stream:
                        yield batch.slice(row_idx, 1).append_column(
                            "content", pa.array([stream.read()], pa.binary())
                        )

    return files_df.mapInArrow(
        read_partition, files_df.selectExpr("*", "binary(NULL) AS content").schema
    )


def save_named_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each row's binary ``content`` unchanged to its ``file_name``, and return the rows without ``content``.

    Each file is written to a temporary path and renamed once complete. Existing files are skipped rather than
    overwritten, so task retries and reruns are idempotent.
    """
    Folder(files_df.sparkSession, folder).make()
    uri = _normalize_folder_uri(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                path = posixpath.join(root, name.as_py())
                if fs.get_file_info(path).type == FileType.NotFound:
                    fs.create_dir(posixpath.dirname(path))
                    temp_path = posixpath.join(root, f".{uuid.uuid4().hex}")
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(content.as_py() or b"")
                    fs.move(temp_path, path)
            yield batch.drop_columns("content")

    return checkpoint(
        files_df.mapInArrow(write_partition, files_df.drop("content").schema)
    )


def save_files(files_df: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Save files with `save_named_files`, generating each ``file_name`` from a hash of the row plus ``suffix``."""
    hash_expr = (
        "sha2(to_json(struct(* EXCEPT (content), sha2(content, 256) AS content)), 256)"
    )
    return save_named_files(
        files_df.selectExpr("*", f"concat({hash_expr}, {text(suffix)}) AS file_name"),
        folder,
    )
