"""Test versioned tables and scratch storage."""

import csv
import datetime as dt
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from airledger.storage.files import escape_glob_path
from airledger.storage.scratch import get_shared_folder
from airledger.storage.tables import VersionedTable, VersionLog
from tests.support import to_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, f"{tmp_path}/my [table]")


@pytest.fixture
def failing_rows(spark):
    return spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('disk gave out')) AS id"
    )


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_snapshot_isolation(spark, table):
    snapshot_df = table.replace(spark.range(2), step="first")
    table.replace(spark.range(5, 6), step="second")
    assert to_sorted_tuples(snapshot_df) == [(0,), (1,)]
    assert to_sorted_tuples(table.read()) == [(5,)]
    assert table.labels()["step"] == "second"
    [unused_folder] = table.versions.unused_folders()
    assert to_sorted_tuples(spark.read.parquet(escape_glob_path(unused_folder))) == [
        (0,),
        (1,),
    ]


def test_failed_write_leaves_rows_and_labels_unchanged(spark, table, failing_rows):
    table.replace(spark.range(1), step="good")
    for write in (table.replace, table.append):
        with pytest.raises(SparkRuntimeException, match="disk gave out"):
            write(failing_rows, step="bad")
    assert to_sorted_tuples(table.read()) == [(0,)]
    assert table.labels()["step"] == "good"


def test_partitioned_appends_accumulate_rows_and_preserve_column_order(
    spark, frame, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), ["day"])
    day = dt.date(2018, 1, 1)
    for rows in ([(day, 1), (None, 2)], [], [(day, 3)]):
        table.append(frame("day date, n int", rows))
    assert to_sorted_tuples(table.read()) == [(None, 2), (day, 1), (day, 3)]
    assert to_sorted_tuples(table.last_written()) == [(day, 3)]


def test_append_rejects_mismatched_columns(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1).toDF("other"))


def test_conflicting_commit_fails(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    version_log.commit(None, ["first"], {})
    with pytest.raises(FileExistsError):
        version_log.commit(None, ["second"], {})
    assert version_log.current().folders == ["first"]


def test_upsert_writes_incrementally_and_compacts_folders(spark, table, monkeypatch):
    monkeypatch.setattr("airledger.storage.tables.FOLDERS_PER_MERGE", 2)
    for step in range(9):
        table.upsert(
            spark.range(step, step + 2).selectExpr("id", f"{step} AS step"), ["id"]
        )
        assert len(table.versions.current().folders) == step.bit_count() + 1
    assert to_sorted_tuples(table.last_written()) == [(8, 8), (9, 8)]
    assert to_sorted_tuples(table.read()) == [
        (row_id, min(row_id, 8)) for row_id in range(10)
    ]


def make_stub_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_get_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_get_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_folder(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", None))
