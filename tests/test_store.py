from pathlib import Path

import pytest

from airledger.sources.files import read_files, save_files
from airledger.sources.folders import Folder
from airledger.sources.store import KeyedTable, Table
from tests.support import (
    assert_rows_equal,
    fail_on_evaluation,
    make_dataframe,
    collect_sorted_rows,
)

SCHEMA = "year int, x double"


def test_interrupted_write_is_not_visible_to_readers(spark, output):
    table = Table(spark, output, ["year"])
    table.replace(make_dataframe(spark, SCHEMA, [(2019, 1.0)]))
    with pytest.raises(Exception, match="interrupted"):
        table.replace(fail_on_evaluation(make_dataframe(spark, SCHEMA, [(2020, 2.0)])))
    assert collect_sorted_rows(table.read()) == [(2019, 1.0)]

    table.append(make_dataframe(spark, SCHEMA, [(2021, 3.0)]))
    assert collect_sorted_rows(table.read()) == [(2019, 1.0), (2021, 3.0)]
    assert [Path(folder).name for folder in table.superseded()] == [
        "write=00000002-whole"
    ]


def test_ignores_files_without_commit_marker(spark, output, tmp_path):
    table = Table(spark, output)
    table.append(make_dataframe(spark, SCHEMA, [(2019, 1.0)]))
    uncommitted_dir = Path(output) / "write=00000002-more"
    uncommitted_dir.mkdir()
    for part_file in Path(table.locations()[0]).glob("*.parquet"):
        (uncommitted_dir / part_file.name).write_bytes(part_file.read_bytes())
    assert collect_sorted_rows(table.read()) == [(2019, 1.0)]


def test_replace_preserves_existing_files_and_reader_snapshots(spark, output):
    table = Table(spark, output, ["year"])
    snapshot_df = table.replace(make_dataframe(spark, SCHEMA, [(2019, 1.0)]))
    files_before = set(Path(output).rglob("*"))
    table.replace(make_dataframe(spark, SCHEMA, [(2020, 2.0)]))
    assert files_before < set(Path(output).rglob("*"))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(2019, 1.0)],
        [(2020, 2.0)],
    )


def test_put_batch_overwrites_only_the_named_batch(spark, output):
    table = Table(spark, output)
    for batch, x in (("a", 1.0), ("b", 2.0), ("a", 3.0)):
        table.put_batch(make_dataframe(spark, SCHEMA, [(2019, x)]), batch)
    assert collect_sorted_rows(table.read()) == [(2019, 2.0), (2019, 3.0)]
    assert table.batches() == {"a", "b"}
    with pytest.raises(ValueError, match="batch name"):
        table.put_batch(table.read(), "../elsewhere")
    table.replace(table.read())
    with pytest.raises(ValueError, match="rewritten"):
        table.put_batch(table.read(), "a")


def test_empty_table_preserves_schema_with_special_characters_in_path(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a [b] {c} é"), ["year"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_dataframe(spark, SCHEMA, []))
    assert (table.read().dtypes, table.read().count()) == (
        [("year", "int"), ("x", "double")],
        0,
    )
    table.append(make_dataframe(spark, SCHEMA, [(2019, 1.0)]))
    assert collect_sorted_rows(table.read()) == [(2019, 1.0)]


def test_keyed_table_upserts_deletes_and_compacts_rows(spark, output):
    schema = "key int, x double, gone boolean"
    table = KeyedTable(spark, output, ["key"], deleted="gone", max_change_sets=2)
    table.upsert(
        make_dataframe(
            spark, schema, [(1, 1.0, False), (2, 2.0, False), (3, 3.0, False)]
        )
    )
    table.upsert(make_dataframe(spark, schema, [(1, None, False), (2, 9.0, True)]))
    assert_rows_equal(table.read(), [(1, None), (3, 3.0)])
    table.upsert(make_dataframe(spark, schema, [(2, 0.0, False), (3, 3.0, True)]))
    assert len(table.locations()) == 1
    assert_rows_equal(table.read(), [(1, None), (2, 0.0)])


def test_compacts_only_changed_partitions(spark, output):
    schema = "key int, year int, x double, gone boolean"
    table = KeyedTable(
        spark, output, ["key", "year"], ["year"], deleted="gone", max_change_sets=1
    )
    table.upsert(make_dataframe(spark, schema, []))
    assert table.read().isEmpty()
    table.upsert(
        make_dataframe(
            spark, schema, [(1, year, 1.0, False) for year in (2019, 2020, 2021)]
        )
    )
    table.upsert(
        make_dataframe(spark, schema, [(1, 2020, 2.0, False), (1, 2021, 0.0, True)])
    )
    for reader in (table, KeyedTable(spark, output, ["key", "year"], deleted="gone")):
        assert_rows_equal(reader.read(), [(1, 2019, 1.0), (1, 2020, 2.0)])
    assert [folder.removeprefix(f"{output}/") for folder in table.locations()] == [
        "write=00000002-more/year=2019",
        "write=00000004-folded/year=2020",
        "write=00000004-folded/year=2021",
    ]
    assert len(table.superseded()) == 4
    with pytest.raises(ValueError, match="isn't partitioned"):
        reader.upsert(make_dataframe(spark, schema, []))


def test_table_refreshes_listing_only_after_external_write(spark, output, monkeypatch):
    table = Table(spark, output)
    glob_calls = []
    original_glob = Folder.glob
    table.append(make_dataframe(spark, SCHEMA, [(2019, 1.0)]))
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda folder, pattern: glob_calls.append(pattern)
        or original_glob(folder, pattern),
    )
    table.append(make_dataframe(spark, SCHEMA, [(2020, 2.0)]))
    assert table.read().count() == 2 and not glob_calls
    Table(spark, output).append(make_dataframe(spark, SCHEMA, [(2021, 3.0)]))
    table.append(make_dataframe(spark, SCHEMA, [(2022, 4.0)]))
    assert table.read().count() == 4


def test_save_files_preserves_bytes_and_is_idempotent(spark, tmp_path):
    folder = str(tmp_path / "saved files é")
    contents = {"a": b"\xef\xbb\xbfx\r\n", "b": b"\x00\xff", "c": b"\x00\xff"}
    files_df = make_dataframe(spark, "label string, content binary", contents.items())
    save_files(files_df, folder, ".bin")
    saved_df = save_files(files_df, folder, ".bin")
    assert (
        dict(
            collect_sorted_rows(
                saved_df.join(read_files(spark, folder), "file_name"),
                "label",
                "content",
            )
        )
        == contents
    )
    assert len(list(Path(folder).iterdir())) == 3
