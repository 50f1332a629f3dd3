"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each fingerprint is split into segments, and each segment is the key of a cell (hash bucket) in a
table of fingerprints. Two fingerprints within the distance threshold are within a much smaller
radius in at least one segment, so probing that small Hamming ball finds every matching pair.
Candidates are verified on all 64 bits.

A large group of near-duplicates concentrates its fingerprints in a few dense cells. These are
searched only enough to establish connectivity, without enumerating every pair.
"""

from collections.abc import Iterable
from itertools import chain, combinations, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from stargrove.llm.batches import build_normalization_table, text_chunks
from stargrove.llm.components import connected_components, build_spanning_edges
from stargrove.llm.dense_cells import connect_dense_cells
from stargrove.llm.documents import (
    DOC_KEY,
    document_key,
    join_document_results,
    utf8_bytes,
    without_documents,
)
from stargrove.operators.joins import skew_aware_join
from stargrove.runtime.storage import scratch_table

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
# Larger cells are salted into parts of about this size to spread the work across tasks.
FINGERPRINTS_PER_PART = 256
# Cells with more parts than this are treated as dense.
MAX_SPARSE_PARTS = 4

_BITS = 64
_LOWER_CASE_TABLE = build_normalization_table()


class Segment(NamedTuple):
    """A ``width``-bit fingerprint slice starting at bit ``shift``, with its Hamming ``radius``."""

    shift: int
    width: int
    radius: int

    def ball_size(self) -> int:
        """Return the number of values in the Hamming ball."""
        return sum(comb(self.width, flips) for flips in range(self.radius + 1))

    def ball(self) -> list[int]:
        """Return the XOR masks that enumerate the Hamming ball around a value."""
        bits = [1 << bit for bit in range(self.width)]
        return [
            sum(mask)
            for flips in range(self.radius + 1)
            for mask in combinations(bits, flips)
        ]

    def cell(self) -> Column:
        """Return the cell key of a row's ``fingerprint`` in this segment's hash table."""
        value = shiftrightunsigned("fingerprint", self.shift).bitwiseAND(
            (1 << self.width) - 1
        )
        return value.bitwiseOR(self.shift << _BITS // 2)


def plan_segments(num_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose the cheapest segmentation that finds all matching pairs of distinct fingerprints.

    The sum of ``radius + 1`` over the segments exceeds ``max_distance``, so every matching pair is
    within the radius of at least one segment. Wider segments need more probes but produce fewer
    false positives, which pays off for large corpora.
    """

    def build_segments(count: int) -> list[Segment]:
        bounds = [_BITS * i // count for i in range(count + 1)]
        radii = [(max_distance + 1 + i) // count - 1 for i in range(count)]
        segments = (
            Segment(bounds[i], bounds[i + 1] - bounds[i], radii[i])
            for i in range(count)
        )
        return [segment for segment in segments if segment.radius >= 0]

    def estimate_cost(segments: list[Segment]) -> float:
        return sum(
            seg.ball_size() * (1 + num_fingerprints / 2**seg.width) for seg in segments
        )

    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"the distance must lie between 0 and {_BITS // 2 - 1}")
    return min(
        map(build_segments, range(2, max(max_distance // 2 + 1, 2) + 1)),
        key=estimate_cost,
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of text given as bytes, or zero if it has no words.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the
    XXH64 hashes (seed 42) of more than half the shingles. Text shorter than a shingle is treated as
    a single shingle.
    """

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(chunk, shingle_words) for chunk in text_chunks(texts)
        ]
        return pa.array(np.concatenate(chunks))

    return fingerprint_udf(text)


def find_similar_fingerprints(
    fingerprints: DataFrame, segments: list[Segment], max_distance: int
) -> DataFrame:
    """Return rows of a fingerprint (``node``) and neighbours within ``max_distance`` (``others``).

    Expects distinct fingerprints. Every matching pair appears in at least one row.
    """
    return _verified_matches(*_entries_and_probes(fingerprints, segments), max_distance)


def build_similarity_edges(
    fingerprints: DataFrame, segments: list[Segment], max_distance: int
) -> DataFrame:
    """Build a sparse edge list (``node``, ``other``) over distinct fingerprints.

    The edges yield the same connected components as :func:`find_similar_fingerprints`.
    """
    join_inputs = _entries_and_probes(fingerprints, segments)
    is_dense = col("parts") > MAX_SPARSE_PARTS
    edges = build_spanning_edges(
        _verified_matches(*(df.filter(~is_dense) for df in join_inputs), max_distance)
    )
    dense_entries, dense_probes = (df.filter(is_dense) for df in join_inputs)
    if dense_entries.isEmpty():
        return edges
    return edges.union(connect_dense_cells(dense_entries, dense_probes, max_distance))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's group.

    Groups are connected components, with edges between fingerprints that differ in at most
    ``max_distance`` bits. Text is read once regardless of length. Only distinct fingerprints are
    searched, so exact duplicates add no candidate pairs.

    Null, empty and blank texts have fingerprint zero and are matched normally. Every row is
    returned, including duplicates. Rows with a null id are matched but never supply the component
    id, which is null for a group of only such rows. Other columns are ignored. Empty input produces
    an empty result.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    component_id = col("first_key.doc_id").alias("component_id")
    return members.select(f"{DOC_KEY}.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest id from each of the :func:`near_duplicate_groups`.

    If that row is itself duplicated, only one copy is kept.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = (col(DOC_KEY) == col("first_key")).alias("first")
    key_counts = scratch_table(
        members.filter("has_company").groupBy(DOC_KEY, is_canonical).count()
    )
    unique_docs = without_documents(
        docs, key_counts.filter(~col("first") | (col("count") > 1))
    )
    duplicate_keys = key_counts.filter(col("first") & (col("count") > 1)).select(
        DOC_KEY
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_document_results(docs, duplicate_keys, "semi")
        .dropDuplicates([DOC_KEY])
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, and its group's canonical key as ``first_key``.

    ``has_company`` is true if the group contains more than one row.
    """
    fingerprint = simhash(utf8_bytes(), shingle_words).alias("fingerprint")
    hashed_docs = scratch_table(docs.select(document_key(), fingerprint))
    nulls_last_key = struct(isnull(f"{DOC_KEY}.doc_id").alias("lacks_id"), DOC_KEY)
    fingerprints = scratch_table(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(nulls_last_key).alias("first"), F.count("*").alias("size")
        )
    )
    segments = plan_segments(fingerprints.count(), max_distance)
    labels = connected_components(
        build_similarity_edges(fingerprints, segments, max_distance)
    )

    grouped = scratch_table(
        fingerprints.join(
            labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(isnotnull("label") | (col("size") > 1))
        .select("fingerprint", "first", coalesce("label", "fingerprint").alias("label"))
    )
    canonical_keys = grouped.groupBy("label").agg(
        F.min("first")[DOC_KEY].alias("first_key")
    )
    assignments = skew_aware_join(
        grouped.drop("first"), canonical_keys, ["label"]
    ).drop("label")
    return skew_aware_join(
        hashed_docs, assignments, ["fingerprint"], "left"
    ).withColumns(
        {
            "has_company": isnotnull("first_key"),
            "first_key": coalesce("first_key", DOC_KEY),
        }
    )


def _entries_and_probes(
    fingerprints: DataFrame, segments: list[Segment]
) -> tuple[DataFrame, DataFrame]:
    """Return the cells each distinct fingerprint is indexed in, and the cells it probes."""

    def explode_cells(cells: Column) -> DataFrame:
        return fingerprints.select("fingerprint", explode(cells).alias("cell"))

    entries = explode_cells(array(*(segment.cell() for segment in segments)))
    probes = explode_cells(concat(*map(_lower_hamming_ball, segments)))
    part_counts = entries.groupBy("cell").agg(
        ceil(F.count("*") / FINGERPRINTS_PER_PART).alias("parts")
    )
    skewed_cells = scratch_table(part_counts.filter(col("parts") > 1))

    def with_part_counts(df: DataFrame) -> DataFrame:
        return skew_aware_join(df, skewed_cells, ["cell"], "left").fillna({"parts": 1})

    return with_part_counts(entries), with_part_counts(probes)


def _verified_matches(
    entries: DataFrame, probes: DataFrame, max_distance: int
) -> DataFrame:
    salt = pmod(xxhash64("fingerprint"), col("parts")).alias("part")
    index = entries.groupBy("cell", salt).agg(
        collect_list("fingerprint").alias("matches")
    )
    all_salts = explode(sequence(lit(0), col("parts") - 1)).alias("part")

    def is_within_distance(match: Column) -> Column:
        return bit_count(match.bitwiseXOR(col("node"))).between(1, max_distance)

    return (
        probes.select(col("fingerprint").alias("node"), "cell", all_salts)
        .join(index.hint("shuffle_hash"), ["cell", "part"])
        .filter(exists("matches", is_within_distance))
        .select("node", F.filter("matches", is_within_distance).alias("others"))
    )


def _lower_hamming_ball(segment: Segment) -> Column:
    """Return the cells within the radius whose key is at most the row's own.

    Edges are undirected, so each pair only needs to be probed in one direction.
    """
    masks = expr(f"array({', '.join(f'{mask}L' for mask in segment.ball())})")
    ball = transform(masks, lambda mask: segment.cell().bitwiseXOR(mask))
    return F.filter(ball, lambda cell: cell <= segment.cell())


def _shingles(words: list[bytes], size: int) -> Iterable[bytes]:
    size = min(size, len(words))
    return map(b" ".join, zip(*(words[offset:] for offset in range(size))))


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    tokenized = [text.translate(_LOWER_CASE_TABLE).split() for text in texts]
    shingle_counts = np.array(
        [max(len(words) - shingle_words, 0) + bool(words) for words in tokenized]
    )
    shingles = chain.from_iterable(
        _shingles(words, shingle_words) for words in tokenized
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", shingle_counts.sum()
    )

    # A histogram of byte values takes one eighth of the work of counting individual bits.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
