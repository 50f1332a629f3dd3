"""Tests for shared storage, size limits, versioning and concurrent jobs."""

from contextlib import ExitStack
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, isnull, lit, repeat

from stargrove.runtime import bounded
from stargrove.runtime.bounded import broadcast_if_small, collect_at_most
from stargrove.runtime.buckets import BucketSpec
from stargrove.runtime.session import session_settings
from stargrove.runtime.storage import (
    materialize,
    resolve_output_folder,
    scratch_table,
    get_shared_folder,
)
from stargrove.runtime.threads import map_concurrently
from stargrove.sources.reports import store_table
from stargrove.sources.versions import VersionedTable, VersionedFolder
from tests.helpers import physical_plan, to_sorted_rows, write_lines


def make_session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = make_session("yarn", "hdfs:///scratch/")
    assert get_shared_folder(spark) == "hdfs:///scratch"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn", None))


def test_default_output_folders_are_unique_and_on_shared_storage(spark):
    first, second = (resolve_output_folder(spark, None, "trial") for _ in range(2))
    assert first != second
    assert first.startswith(f"{get_shared_folder(spark)}/trial-")
    assert resolve_output_folder(spark, "chosen", "trial") == "chosen"


def test_materialized_dataframe_is_unaffected_by_source_changes(spark, tmp_path):
    path = write_lines(tmp_path / "lines", ["a", "b"])
    df = materialize(spark.read.text(path))
    Path(path).write_text("changed\n")
    assert to_sorted_rows(df) == [("a",), ("b",)]


def test_scratch_table_uses_shared_folder_and_supports_partition_pruning(spark):
    df = scratch_table(
        spark.range(4).select((col("id") % 2).alias("part"), "id"), ["part"]
    )
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )
    assert to_sorted_rows(df.filter("part = 1")) == [(1, 1), (1, 3)]
    assert "PartitionFilters: [isnotnull(part" in physical_plan(df.filter("part = 1"))
    assert to_sorted_rows(scratch_table(df.limit(0), ["part"])) == []


def test_bucketed_join_avoids_shuffle_and_leaves_no_catalog_tables(spark, output):
    bucket_spec = BucketSpec("id bigint", ["id"], 3)
    for size in (5, 7):
        bucket_spec.write(spark.range(size), f"{output}/it's {size}")
    small_df, large_df = (
        bucket_spec.read(spark, f"{output}/it's {size}") for size in (5, 7)
    )
    joined_df = large_df.join(small_df.hint("merge"), "id", "anti")
    assert "Exchange" not in physical_plan(joined_df)
    assert to_sorted_rows(joined_df) == [(5,), (6,)]
    assert not spark.catalog.listTables(pattern="stargrove_*")


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    assert collect_at_most(spark.range(3), 3, "numbers").num_rows == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_at_most(spark.range(4), 3, "numbers")


def test_broadcast_if_small_enforces_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(bounded, "BROADCAST_BYTES", 1000)
    assert broadcast_if_small(spark.range(10)).count() == 10
    assert broadcast_if_small(spark.range(11)) is None
    assert broadcast_if_small(spark.range(2).select(repeat(lit("x"), 600))) is None


def test_overwritten_table_is_archived_and_hidden_from_readers(spark, output):
    stored_df = store_table(spark.range(1), output, "numbers")
    for _ in range(2):
        stored_df = store_table(
            stored_df.withColumn("id", col("id") + 1), output, "numbers"
        )

    archived_folders = sorted(Path(output, "_replaced", "numbers").iterdir())
    assert [
        to_sorted_rows(spark.read.parquet(str(folder))) for folder in archived_folders
    ] == [[(0,)], [(1,)]]
    assert to_sorted_rows(spark.read.parquet(output, recursiveFileLookup=True)) == [
        (2,)
    ]


def test_failed_write_preserves_existing_table(spark, output):
    store_table(spark.range(1), output, "numbers")
    failing_df = spark.range(2).filter(isnull(assert_true(col("id") < 1, "power cut")))
    with pytest.raises(PySparkException, match="power cut"):
        store_table(failing_df, output, "numbers")
    assert to_sorted_rows(spark.read.parquet(f"{output}/numbers")) == [(0,)]


def test_version_count_excludes_incomplete_writes(spark, output):
    versions = VersionedFolder(spark, output)
    for expected in range(6):
        assert versions.count() == expected
        with pytest.raises(OSError), versions.writing() as folder:
            write_lines(Path(folder) / "part-0", ["half"])
            raise OSError("the disk is full")
        assert versions.count() == expected
        with versions.writing() as folder:
            assert folder == versions.path(expected)


def test_latest_snapshot_is_found_when_older_versions_are_missing(spark, output):
    table = VersionedTable(spark, output, "id bigint")
    for version in (9, 10):
        table.write(spark.range(version, version + 1), version)
    assert (table.count(), to_sorted_rows(table.latest())) == (11, [(10,)])


def test_versioned_table_supports_snapshot_and_log_reads(spark, output):
    table = VersionedTable(spark, output, "id bigint")
    assert to_sorted_rows(table.latest()) == to_sorted_rows(table.log()) == []
    for i in range(3):
        table.write(spark.range(i, i + 1))

    assert to_sorted_rows(table.latest()) == [(2,)]
    assert to_sorted_rows(table.latest(before=2)) == [(1,)]
    assert to_sorted_rows(table.log(before=2)) == [(0,), (1,)]


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    results = map_concurrently(
        spark, lambda i: (i, sc.getLocalProperty("owner")), range(9)
    )
    assert results == [(i, "test") for i in range(9)]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda i: 1 / i, range(3))


def test_session_settings_are_restored_on_exit(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "trial.setting": "on"}
    with session_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_overlapping_session_settings_contexts_can_exit_in_any_order(spark):
    with ExitStack() as outer_stack:
        outer_stack.enter_context(session_settings(spark, {"trial.setting": "a"}))
        with session_settings(spark, {"trial.setting": "b"}):
            outer_stack.close()
            assert spark.conf.get("trial.setting") == "b"
    assert spark.conf.get("trial.setting", None) is None
