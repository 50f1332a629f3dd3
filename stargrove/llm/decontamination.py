"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are winnowed and joined on their fingerprints, then each hit is
extended word by word in both directions. Winnowing guarantees a hit in every shared window, and
the extension compares the actual words, so the result is exact.

Documents are read once and their text is never shuffled. A bitmap of benchmark fingerprints
prefilters the document fingerprints before the join. Its size is bounded for any benchmark.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_position,
    arrays_zip,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    zip_with,
)

from stargrove.llm.batches import text_chunks
from stargrove.llm.documents import DOC_KEY, document_key, utf8_bytes, without_documents
from stargrove.llm.winnowing import WINNOWED_TYPE, winnow, words_of
from stargrove.operators.joins import skew_aware_join
from stargrove.runtime.bounded import collect_at_most
from stargrove.runtime.storage import scratch_table

WINDOW_WORDS = 10
GRAM_WORDS = 6
MOST_BITMAP_BITS = 2**28
_BITS_PER_FINGERPRINT = 4096


@dataclass(frozen=True)
class Bitmap:
    """A bitset indexed by fingerprint modulo its size. Allows false positives but not negatives."""

    cells: np.ndarray

    @classmethod
    def of(cls, marks: DataFrame) -> "Bitmap":
        """Build a bitmap from the ``fingerprint`` column."""
        n_bits = min(
            _BITS_PER_FINGERPRINT << marks.count().bit_length(), MOST_BITMAP_BITS
        )
        cell_index = shiftright(pmod("fingerprint", lit(n_bits)), 6).alias("cell_no")
        bit_mask = expr("shiftleft(1L, CAST(fingerprint & 63 AS int))")
        cells_df = marks.groupBy(cell_index).agg(bit_or(bit_mask).alias("bits"))
        table = collect_at_most(cells_df, n_bits // 64, "cells of a bitmap")
        cells = np.zeros(n_bits // 64, np.int64)
        cells[table["cell_no"].to_numpy()] = table["bits"].to_numpy()
        return cls(cells)

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the fingerprints that may be in the set."""
        cells = self.cells[fingerprints >> 6 & len(self.cells) - 1]
        return (cells >> (fingerprints & 63) & 1).astype(bool)


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return each document's key, ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. A
    document word is a hit if it lies in an occurrence of a window. ``spans`` are the maximal runs
    of hit words, as zero-based, end-exclusive ranges. ``gram_words`` affects only performance.

    Null and empty texts in either input have no words; long texts are not truncated. Items with a
    null id produce hits but are omitted from ``item_ids``, and duplicate item ids are listed once.
    Each document row is evaluated on its own text, even if its id is null or duplicated. Other
    columns are ignored. An empty benchmark produces no hits, and an empty corpus produces no rows.
    """
    word_counts_df, passages_df = _find_shared_passages(
        docs, benchmark_df, window_words, gram_words
    )
    matches_df = passages_df.groupBy(DOC_KEY).agg(
        collect_set(struct("start", "end")).alias("pieces"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = transform(
        "pieces", lambda span: sequence(span["start"], span["end"] - 1)
    )
    return (
        word_counts_df.join(matches_df, DOC_KEY, "left")
        .withColumn("hit", coalesce(array_distinct(flatten(hit_positions)), array()))
        .select(
            DOC_KEY,
            f"{DOC_KEY}.doc_id",
            "n_words",
            F.size("hit").cast("bigint").alias("n_hit"),
            _merge_into_spans(col("hit")).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents with no :func:`find_contamination` hits, preserving all columns."""
    # Use a constant id so passages shared by several items deduplicate and don't fan out the join.
    constant_id_df = benchmark_df.select(lit(0).alias("item_id"), "text")
    _, passages_df = _find_shared_passages(
        docs, constant_id_df, window_words, GRAM_WORDS
    )
    return without_documents(docs, passages_df)


def _find_shared_passages(
    docs: DataFrame, benchmark_df: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's key and ``n_words``, and the passages that match benchmark items."""
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams must hold at least one word")
    items_df = scratch_table(_winnow_benchmark(benchmark_df, window_words, gram_words))
    winnowed_df = scratch_table(_winnow_documents(docs, items_df, gram_words))
    fingerprints_df = winnowed_df.select(DOC_KEY, inline("marks"))
    hits_df = skew_aware_join(
        fingerprints_df, items_df, ["fingerprint", "window_words", "gram"]
    )
    return winnowed_df.drop("marks"), _extend_hits(hits_df)


def _winnow_benchmark(
    benchmark_df: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    @arrow_udf(WINNOWED_TYPE)
    def winnow_udf(texts: pa.Array) -> pa.Array:
        text_windows = (
            (text, min(len(words_of(text)), window_words)) for text in texts.to_pylist()
        )
        return pa.concat_arrays(
            [winnow([text], [size], gram_words) for text, size in text_windows]
        )

    return (
        benchmark_df.select("item_id", inline(winnow_udf(utf8_bytes())["marks"]))
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
        .drop("position")
        .distinct()
    )


def _winnow_documents(
    docs: DataFrame, items_df: DataFrame, gram_words: int
) -> DataFrame:
    """Winnow documents at each benchmark window size, prefiltering fingerprints with a bitmap."""
    window_sizes = items_df.agg(collect_set("window_words")).first()[0]
    bitmap_broadcast = docs.sparkSession.sparkContext.broadcast(
        Bitmap.of(items_df).cells
    )

    @arrow_udf(WINNOWED_TYPE)
    def winnow_udf(texts: pa.Array) -> pa.Array:
        prefilter = Bitmap(bitmap_broadcast.value).may_hold
        chunks = [
            winnow(chunk, window_sizes, gram_words, prefilter)
            for chunk in text_chunks(texts)
        ]
        return pa.concat_arrays(chunks)

    return docs.select(document_key(), winnow_udf(utf8_bytes()).alias("found")).select(
        DOC_KEY, "found.*"
    )


def _extend_hits(hits_df: DataFrame) -> DataFrame:
    """Extend hits to matching ``start``/``end`` spans and drop spans shorter than a window."""

    def count_matching_words(side: str) -> Column:
        is_match = zip_with(
            side, f"item_{side}", lambda a, b: coalesce(a == b, lit(False))
        )
        return array_position(array_append(is_match, False), False) - 1

    start = col("position") - count_matching_words("before")
    end = col("position") + F.size("gram") + count_matching_words("after")
    spans_df = hits_df.withColumns({"start": start, "end": end})
    return spans_df.filter(col("end") - col("start") >= col("window_words"))


def _merge_into_spans(positions: Column) -> Column:
    next_positions = transform(positions, lambda position: position + 1)
    starts = sort_array(array_except(positions, next_positions))
    ends = sort_array(array_except(next_positions, positions))
    return arrays_zip(starts.alias("start"), ends.alias("end"))
