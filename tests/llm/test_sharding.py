"""Tests for jump consistent hashing and slot assignment within shards."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from stargrove.llm.queries import shard_manifest
from stargrove.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)
from stargrove.runtime.session import session_settings
from tests.helpers import to_sorted_rows, read_table_rows
from tests.llm.frames import documents, random_text


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**20])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 500)
    assert jump_hash(keys, shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys.tolist()
    ]


def test_adding_shard_stays_balanced_and_only_moves_keys_to_new_shard():
    keys = np.random.default_rng(1).integers(2**63 - 1, size=100_000)
    for num_shards in range(1, 20):
        before = jump_hash(keys, num_shards)
        after = jump_hash(keys, num_shards + 1)
        assert set(after[before != after]) == {num_shards}
        assert np.bincount(after) == pytest.approx(
            len(keys) / (num_shards + 1), rel=0.06
        )


def test_manifest_lists_every_document(spark, sample):
    manifest = {row.doc_id: row for row in shard_manifest(spark, sample).collect()}
    assert_contiguous_slots(manifest.values())
    assert {row.shard for row in manifest.values()} == set(range(8))
    for document in read_table_rows(sample, "documents"):
        row, text_bytes = (
            manifest[document["doc_id"]],
            (document["text"] or "").encode(),
        )
        assert (row.size, row.text_crc32, row.law) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "key",
        )
        assert row.grown_shard in (row.shard, 8)


def test_assignments_are_independent_of_partitioning_and_key_width(spark):
    int_ids_df = spark.range(500, numPartitions=7).selectExpr(
        "CAST(499 - id AS int) AS id"
    )
    assignments = (assign_shards(df, "id", 5) for df in (spark.range(500), int_ids_df))
    assert to_sorted_rows(next(assignments)) == to_sorted_rows(next(assignments))


@pytest.mark.parametrize("page", ["id", "0"], ids=["different rows", "identical rows"])
def test_slot_assignment_spreads_hot_key_across_partitions(spark, page):
    skewed_df = spark.range(4000, numPartitions=20).selectExpr(
        "'hot' AS host", f"map(1, {page}) AS no"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        results = (
            assign_shards(skewed_df, "host", 3)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert_contiguous_slots(results)
    assert (len(results), len({row.shard for row in results})) == (4000, 1)
    assert np.bincount([row.task for row in results]).max() < 4000 / 3


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a", 0),
        (None, None, 0),
        (1, "", 0),
        (1, "", 0),
        (2, random_text(1, 300_000), 0),
    ]
    docs = documents(spark, rows, "doc_id bigint, text string, slot int")
    sharded_df = assign_shards(docs, "doc_id", 3)
    assert sharded_df.columns == [*docs.drop("slot").columns, "shard", "slot"]
    results = sharded_df.collect()
    assert_contiguous_slots(results)
    assert to_sorted_rows(row[:2] for row in results) == to_sorted_rows(
        row[:2] for row in rows
    )
    assert len({(row.doc_id, row.shard) for row in results}) == 3
    assert assign_shards(docs.limit(0), "doc_id", 3).collect() == []


def test_incremental_resharding_matches_full_assignment(spark, output):
    stored_df = spark.read.parquet(write_shards(spark.range(600), "id", 2, output))
    reassignments = {
        row.id: row.new_shard
        for row in find_reassigned_rows(stored_df, "id", 2, 3).collect()
    }
    resharded_rows = [
        (row.id, reassignments.get(row.id, row.shard)) for row in stored_df.collect()
    ]
    assert sorted(resharded_rows) == to_sorted_rows(
        assign_shards(spark.range(600), "id", 3).drop("slot")
    )
    assert set(reassignments.values()) == {2}
