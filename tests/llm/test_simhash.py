"""Tests for SimHash fingerprints, multi-index Hamming search and connected components."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stargrove.llm import components, dense_cells, simhash
from stargrove.llm.components import connected_components
from stargrove.llm.queries import near_duplicates
from stargrove.llm.simhash import (
    find_similar_fingerprints,
    build_similarity_edges,
    drop_near_duplicates,
    near_duplicate_groups,
    plan_segments,
)
from stargrove.runtime import bounded
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.runtime.session import session_settings
from tests.helpers import to_sorted_rows, read_table_rows
from tests.llm.frames import documents, random_text


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    members_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        members_by_node.update(
            dict.fromkeys(
                merged := members_by_node[left] | members_by_node[right], merged
            )
        )
    return {node: min(members) for node, members in members_by_node.items()}


def test_sample_document_groups_match_brute_force(spark, tiny):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(tiny, "documents")
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    groups = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprint:016x}", groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert edges
    assert to_sorted_rows(near_duplicates(spark, tiny)) == sorted(expected)


@pytest.mark.parametrize(
    "corpus_size, limit", [(10**3, 4), (10**11, 4), (10**6, 7), (10**3, 1)]
)
def test_search_finds_all_edges_even_in_dense_cells(
    spark, monkeypatch, corpus_size, limit
):
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_PART", 4)
    rng, fingerprints = random.Random(1), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(120):
            flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
            fingerprints.add((centre ^ flip_mask) - 2**63)

    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    results = find_similar_fingerprints(
        fingerprints_df, plan_segments(corpus_size, limit), limit
    ).collect()
    edges = {
        frozenset((row.node, neighbour)) for row in results for neighbour in row.others
    }
    assert edges == {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= limit
    }


def test_dense_cell_edges_preserve_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_PART", 1)
    monkeypatch.setattr(dense_cells, "TILE_SIDE", 7)
    rng, fingerprints = random.Random(2), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(150):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(24, 64), rng.randrange(3, 7))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)

    fingerprints_df = create_local_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    actual_edges = build_similarity_edges(
        fingerprints_df, plan_segments(len(fingerprints), 4), 4
    ).collect()
    all_edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 4
    ]
    expected_groups = reference_connected_components(fingerprints, all_edges)
    assert 3 < len(set(expected_groups.values())) < len(fingerprints) - 100
    assert reference_connected_components(fingerprints, actual_edges) == expected_groups


def test_flood_fill_emits_one_edge_per_non_source_member():
    cluster = np.arange(-(2**17), 0)
    outlier = 0x5555_5555
    nodes, sources = dense_cells.flood_fill_edges(
        np.concatenate([cluster, [outlier], cluster]), 4
    )
    assert len(set(sources)) == 1
    assert sorted([sources[0], *nodes]) == cluster.tolist()
    assert dense_cells.flood_fill_edges(cluster[:0], 4).size == 0


def test_large_corpora_get_wider_segments():
    assert [segment.width for segment in plan_segments(10**6, 4)] == [21, 21, 22]
    assert [segment.width for segment in plan_segments(10**10, 4)] == [32, 32]


def test_connected_components_merges_path_and_star_graphs_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 1)
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", 50)
    edges = (
        [(i, i + 1) for i in range(60)]
        + [(-1, -i) for i in range(2, 80)]
        + [(99, 98)] * 2
    )
    nodes = {node for edge in edges for node in edge}
    edges_df = create_local_dataframe(spark, edges, components.EDGE_SCHEMA)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        labels = dict(to_sorted_rows(connected_components(edges_df)))
    actual = {
        node: min(n for n in nodes if labels[n] == labels[node]) for node in nodes
    }
    assert actual == reference_connected_components(nodes, edges)


EDGE_CASE_ROWS = [
    (5, None),
    (3, ""),
    (4, " \v\n"),
    (6, "A  b"),
    (6, "A  b"),
    (7, "a\tb"),
    (8, "É\xa0b"),
]
EDGE_CASE_ROWS += [(None, "a b"), (None, "all alone")]
EDGE_CASE_ROWS += [(2, random_text(1, 20_000) + " x"), (9, random_text(1, 20_000))]


def test_handles_edge_case_rows(spark):
    actual = near_duplicate_groups(documents(spark, EDGE_CASE_ROWS)).collect()
    groups = [3, 3, 3, 6, 6, 6, 8, 6, None, 2, 2]
    expected = [
        (doc_id, reference_simhash(text), group)
        for (doc_id, text), group in zip(EDGE_CASE_ROWS, groups)
    ]
    assert to_sorted_rows(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ) == to_sorted_rows(expected)
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_rows(deduplicated_df.select("doc_id")) == [
        (2,),
        (3,),
        (6,),
        (8,),
        (None,),
    ]
