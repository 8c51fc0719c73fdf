"""Test that batch commits are atomic and idempotent."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from kiosklens import schemas
from kiosklens.sources.batch_tables import BatchTable
from kiosklens.sources.files import Folder
from kiosklens.sources.keyed_tables import BucketedTable, KeyedTable
from tests.comparing import index_by_key, rows_of

ROW_SCHEMA = schemas.build_struct(id=schemas.LONG, note=schemas.STRING)


def make_notes_df(spark, id_range, note_expr="'x'"):
    df = spark.range(id_range.start, id_range.stop)
    return df.selectExpr(f"{note_expr} AS note", "int(id) AS id", "1 AS extra")


def ids(df):
    return sorted(row["id"] for row in rows_of(df))


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, f"{tmp_path}/a table", ROW_SCHEMA)


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("id", "bigint"), ("note", "string")]
    assert table.read().isEmpty()


def test_append_is_idempotent_per_batch_id(spark, table):
    assert [table.append(make_notes_df(spark, range(2))) for _ in range(2)] == [0, 1]
    table.append(make_notes_df(spark, range(5, 6)), batch=7)
    table.append(make_notes_df(spark, range(6, 7)), batch=7)
    assert ids(table.read()) == [0, 0, 1, 1, 5]
    assert ids(table.read(before=1)) == [0, 1]
    assert ids(table.added_since(1)) == [0, 1, 5]
    with pytest.raises(ValueError, match="too late"):
        table.append(make_notes_df(spark, range(1)), batch=3)


@pytest.mark.parametrize("change", [BatchTable.append, BatchTable.replace])
def test_failed_write_leaves_table_unchanged(spark, table, change):
    table.append(make_notes_df(spark, range(2)))
    with pytest.raises(Exception, match="lost"):
        change(
            table,
            make_notes_df(spark, range(100), "IF(id = 99, raise_error('lost'), 'x')"),
        )
    assert ids(table.read()) == [0, 1]


def test_replace_can_read_from_same_table(spark, table):
    table.append(make_notes_df(spark, range(4)))
    original_df = table.read()
    table.replace(original_df.where("id > 1"))
    assert (ids(original_df), ids(table.read())) == ([0, 1, 2, 3], [2, 3])


def test_read_days_prunes_batches_by_date(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), schemas.build_struct(id=schemas.LONG, on=schemas.DATE)
    )
    days = [date(2024, 11, day) for day in (1, 2, 3)]
    for row_id, day in enumerate(days):
        table.append(
            spark.sql(f"SELECT {row_id} AS id, DATE '{day}' AS on"), days=[day]
        )
    table.append(spark.sql("SELECT 7 AS id, DATE '2024-11-02' AS on"))
    second_day_df = table.read_days("on", days[1:2])
    assert (ids(second_day_df), len(second_day_df.inputFiles())) == ([1, 7], 2)


def test_concurrent_commit_of_same_batch_fails(spark, table, monkeypatch):
    original_publish = Folder.publish

    def publish_after_concurrent_write(folder, name, text):
        monkeypatch.undo()
        BatchTable(spark, table.path, ROW_SCHEMA).append(
            make_notes_df(spark, range(7, 8))
        )
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish", publish_after_concurrent_write)
    with pytest.raises(Exception, match="already exists"):
        table.append(make_notes_df(spark, range(2)))
    assert ids(table.read()) == [7]


def test_compaction_rewrites_older_batches_less_often(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), ROW_SCHEMA, ["id"], compact_after=2)
    compacted_ids = []

    def record_compaction(df):
        compacted_ids.append(ids(df))
        return df

    for batch_id in range(7):
        table.append(make_notes_df(spark, range(batch_id, batch_id + 1)), batch_id)
        table.compact(batch_id, record_compaction)
    assert compacted_ids == [[0, 1], [0, 1, 2, 3], [4, 5]]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3
    assert [ids(table.read(before=n)) for n in range(8)] == [
        list(range(n)) for n in range(8)
    ]


def test_append_rejects_missing_column(spark, table):
    with pytest.raises(ValueError, match="lacks the columns note"):
        table.append(spark.range(1))


def test_compaction_and_expiry_preserve_keyed_rows(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/keyed", ROW_SCHEMA, "id", compact_after=2)
    table.merge(make_notes_df(spark, range(4), "'first'"), 0)
    table.merge(make_notes_df(spark, range(2), "NULL"), 1, delete_where="id = 0")
    table.merge(make_notes_df(spark, range(3, 5), "'third'"), 2, delete_where="id = 3")
    table.merge(make_notes_df(spark, range(3, 4), "'back'"), 3)
    table.merge(make_notes_df(spark, range(9), "'replayed'"), 3)

    superseded = table.versions.superseded_paths()
    expected_prefixes = ["0000000000-added", "0000000001-added"]
    assert [
        Path(path).name[:16] for path in superseded
    ] == expected_prefixes + expected_prefixes
    active_files = (
        table.read().inputFiles() + table.versions.read(before=3).inputFiles()
    )
    assert not [
        file for file in active_files for folder in superseded if folder in file
    ]
    current_notes = {
        key: row["note"] for key, row in index_by_key(table.read(), "id").items()
    }
    assert current_notes == {1: None, 2: "first", 3: "back", 4: "third"}
    assert ids(table.lookup(spark.range(3))) == [1, 2]
    with pytest.raises(TypeError, match="different types for id"):
        table.lookup(spark.range(3).selectExpr("int(id) AS id"))
