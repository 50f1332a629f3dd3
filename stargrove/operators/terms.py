"""Term extraction and corpus frequency statistics for reviews."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    inline,
    isnotnull,
    lit,
    log,
    negative,
    row_number,
    sort_array,
    struct,
)

from stargrove.functions import text
from stargrove.runtime.storage import materialize

# A vocabulary is collected and broadcast, so its size is limited.
MAX_VOCABULARY_SIZE = 2**21

_STEP_RATIO = 1.1


def with_terms(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``words``, ``unigrams`` (no stop words), ``bigrams`` and ``terms`` (unigrams + bigrams).

    Bigrams are built after stop word removal, so they can span removed words. Unused columns cost
    nothing, as Spark prunes them.
    """
    return with_terms_from_words(
        reviews.withColumn("words", text.words("text")), stop_words
    )


def with_terms_from_words(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``unigrams``, ``bigrams`` and ``terms`` from an existing ``words`` column."""
    return (
        reviews.withColumn("unigrams", text.remove_words("words", stop_words))
        .withColumn("bigrams", text.bigrams("unigrams"))
        .withColumn("terms", concat("unigrams", "bigrams"))
    )


def explode_terms(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``terms`` into one row per ``term`` occurrence."""
    # A plain explode makes Spark add a filter on the array's size, which tokenises a second time.
    return df.select(*keep_cols, explode_outer("terms").alias("term")).filter(
        isnotnull("term")
    )


def explode_distinct_terms(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``terms`` into one row per distinct ``term`` in each document."""
    return df.select(*keep_cols, explode(array_distinct("terms")).alias("term"))


def explode_terms_with_first_flag(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``term`` occurrence, with ``is_first`` true once per document and term.

    This lets one aggregation compute document and term frequencies without shuffling by document.
    Each document also emits one null term, so the same aggregation gives the total document count.
    """
    shifted_terms = array_prepend("terms", lit(None).cast("string"))
    is_first = coalesce(col("term") != col("term_before"), lit(True))
    return (
        df.select(*keep_cols, sort_array("terms").alias("terms"))
        .select(
            *keep_cols,
            inline(arrays_zip("terms", shifted_terms)).alias("term", "term_before"),
        )
        .select(*keep_cols, "term", is_first.alias("is_first"))
    )


def count_term_occurrences(df: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``term``."""
    return explode_terms(df).groupBy("term").agg(count("*").alias("occurrences"))


def most_frequent_term() -> Column:
    """Return an aggregate for the ``term`` with most ``occurrences``, breaking ties by code point."""
    return F.min(struct(negative("occurrences"), "term"))["term"]


def inverse_document_frequency(num_docs: Column) -> Column:
    """Compute the smoothed IDF from ``doc_freq``; the result is finite even for unseen terms."""
    return log((num_docs + 1) / (col("doc_freq") + 1))


def learn_vocabulary(df: DataFrame, vocab_size: int) -> DataFrame:
    """Return the most frequent terms with ``term_index``, ``occurrences``, ``doc_freq`` and ``idf``.

    Keeps up to ``vocab_size`` terms. Ties are broken by code point, so the result is deterministic.
    """
    if vocab_size > MAX_VOCABULARY_SIZE:
        raise ValueError(f"a vocabulary holds at most {MAX_VOCABULARY_SIZE:,} terms")
    term_counts = materialize(
        explode_terms_with_first_flag(df)
        .groupBy("term")
        .agg(count("term").alias("occurrences"), count_if("is_first").alias("doc_freq"))
    )
    num_docs, min_occurrences = _get_row_count_and_min_occurrences(
        term_counts, vocab_size
    )
    frequency_order = [desc("occurrences"), "term"]
    return (
        term_counts.filter(col("occurrences") >= min_occurrences)
        .orderBy(*frequency_order)
        .limit(vocab_size)
        .select(
            "term",
            (row_number().over(Window.orderBy(*frequency_order)) - 1).alias(
                "term_index"
            ),
            "occurrences",
            "doc_freq",
            inverse_document_frequency(lit(num_docs).cast("bigint")).alias("idf"),
        )
    )


def _get_row_count_and_min_occurrences(
    term_counts: DataFrame, vocab_size: int
) -> tuple[int, int]:
    """Return the document count and a lower bound on the frequency of the top ``vocab_size`` terms.

    Without this threshold, every partition would send its top ``vocab_size`` terms to the final
    sort. It comes from a log-scale histogram, which has a few hundred buckets for any corpus.
    """
    histogram_df = term_counts.groupBy(
        floor(log(_STEP_RATIO, col("occurrences") + 1))
    ).agg(
        F.min("occurrences").alias("least"),
        count("term").alias("n_terms"),
        F.max("doc_freq").alias("most_rows"),
    )
    buckets_desc = sorted(histogram_df.collect(), reverse=True)
    cumulative_counts = accumulate(bucket.n_terms for bucket in buckets_desc)
    min_occurrences = next(
        (
            bucket.least
            for bucket, n in zip(buckets_desc, cumulative_counts)
            if n >= vocab_size
        ),
        1,
    )
    return (
        max((bucket.most_rows for bucket in buckets_desc), default=0),
        min_occurrences,
    )
