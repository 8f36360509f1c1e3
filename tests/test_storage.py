"""Tests for batch output folders, upserts and scratch tables."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from newsloom.operators.ranking import last_per_key
from newsloom.storage.batch_folder import BatchFolder
from newsloom.storage.keyed_table import KeyedTable
from newsloom.storage.scratch import materialize, write_table
from tests.comparing import to_tuples


def test_append_is_idempotent_per_label(spark, tmp_path):
    folder = BatchFolder(str(tmp_path / "out"), "id bigint")
    assert to_tuples(folder.read(spark)) == to_tuples(folder.read_newest(spark)) == []
    folder.append(spark.range(2), "b")
    folder.append(spark.range(5, 6), "a")
    existing_batch = folder.append(spark.range(7, 9), "b")
    assert sorted(to_tuples(folder.read(spark, [existing_batch]))) == [(0,), (1,)]
    assert sorted(to_tuples(folder.read(spark))) == [(0,), (1,), (5,)]
    assert to_tuples(folder.read_newest(spark)) == [(5,)]
    with pytest.raises(ValueError, match="label"):
        folder.append(spark.range(1), "../elsewhere")


def test_failed_write_commits_no_rows(spark, tmp_path):
    folder = BatchFolder(str(tmp_path), "id bigint")
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(SparkRuntimeException):
        folder.append(failing_df, "load")
    assert not folder.has(spark, "load") and to_tuples(folder.read(spark)) == []
    folder.append(spark.range(100), "load")
    assert folder.read(spark).count() == 100


def test_retried_tasks_write_each_row_once(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for this test")

    df = (
        spark.range(1_000).repartition(4).mapInArrow(fail_on_first_attempt, "id bigint")
    )
    folder = BatchFolder(str(tmp_path), "id bigint")
    folder.append(df, "load")
    assert sorted(to_tuples(folder.read(spark))) == [(i,) for i in range(1_000)]


def test_upserts_survive_compaction_and_replays(spark, tmp_path):
    def merge(df):
        return last_per_key(df, ["key"], "version", writes=F.sum("writes"))

    table = KeyedTable(
        str(tmp_path), "key bigint, version int, writes bigint", merge, compact_after=2
    )
    for version in [3, 1, 3, 4, 2, 1, 5]:
        updates_df = spark.range(version, 6).select(
            col("id").alias("key"),
            lit(version).alias("version"),
            lit(1).alias("writes"),
        )
        table.upsert(updates_df, f"load{version}")
    assert sorted(to_tuples(table.read(spark))) == [
        (key, key, key) for key in range(1, 6)
    ]
    assert table.versions(spark).count() == 6
    assert to_tuples(table.lookup(spark.range(5, 8).toDF("key"))) == [(5, 5, 5)]


def test_compaction_is_incremental(spark, tmp_path):
    table = KeyedTable(
        str(tmp_path), "id bigint", lambda df: df.distinct(), compact_after=2
    )
    for batch_id in range(7):
        table.upsert(spark.range(batch_id, batch_id + 1), f"load{batch_id}")
        assert sorted(to_tuples(table.read(spark))) == [
            (i,) for i in range(batch_id + 1)
        ]
    snapshots = sorted((tmp_path / "snapshots").iterdir())
    ids_per_snapshot = [
        sorted(pq.read_table(snapshot)["id"].to_pylist()) for snapshot in snapshots
    ]
    assert ids_per_snapshot == [[0, 1], [0, 1, 2, 3], [4, 5]]
    assert len({Path(file).parent for file in table.versions(spark).inputFiles()}) == 3


def test_compacted_batches_can_be_expired(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/all", "id bigint", lambda df: df.distinct(), 2)
    for batch_id in range(3):
        table.upsert(spark.range(batch_id, batch_id + 1), f"load{batch_id}")
    shutil.copytree(
        table.path, tmp_path / "kept", ignore=shutil.ignore_patterns("*-load[01]")
    )
    pruned_table = replace(table, path=f"{tmp_path}/kept")
    for batch_id in (3, 4):
        assert sorted(to_tuples(pruned_table.read(spark))) == [
            (i,) for i in range(batch_id)
        ]
        pruned_table.upsert(spark.range(batch_id, batch_id + 1), f"load{batch_id}")


def test_fetch_skips_files_without_matching_keys(spark, tmp_path):
    table = KeyedTable(
        f"{tmp_path}/a b", "id bigint, text string", lambda df: df.distinct(), 2
    )
    table = replace(table, looked_up_by=["id"])
    for batch_id in range(3):
        table.upsert(
            spark.range(batch_id, batch_id + 1).withColumn("text", lit("x")),
            f"load{batch_id}",
        )
    assert to_tuples(table.fetch(spark.range(9, 10))) == []
    fetched_df = table.fetch(spark.range(1, 2))
    # Corrupt the last batch's files so that the query fails if it opens any of them.
    corrupted_files = list(tmp_path.glob("*/changes/*load2/*.parquet"))
    for file in corrupted_files:
        file.write_bytes(b"made up for this test")
    assert corrupted_files and to_tuples(fetched_df) == [(1, "x")]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "test")
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert materialized_df.count() == 3 and all(
        path.startswith(checkpoint_uri) for path in materialized_df.inputFiles()
    )


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious").read_text() == "kept"
