"""Hashed and vocabulary TF-IDF features, and reports for choosing the feature dimension."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    zeroifnull,
)

from stargrove.functions.draws import TEST
from stargrove.functions.vectors import vector_slots, vector_values
from stargrove.operators.examples import (
    build_examples,
    split_side_by_id,
    filter_train_rows,
)
from stargrove.operators.features import (
    collect_vocabulary,
    hashed_counts,
    hashed_features,
    slot_frequencies,
    slot_weights,
    store_by_side,
    vocabulary_counts,
    with_slot,
    with_tfidf,
)
from stargrove.operators.terms import (
    most_frequent_term,
    learn_vocabulary,
    count_term_occurrences,
)
from stargrove.plans.inputs import extract_review_terms
from stargrove.runtime.storage import materialize, resolve_output_folder
from stargrove.settings import (
    DEFAULT_SETTINGS,
    FULL_VOCABULARY_SETTINGS,
    LARGE_SETTINGS,
    Settings,
)
from stargrove.sources.reports import store_table
from stargrove.sources.tables import read_rated_reviews, read_reviews_with_text
from stargrove.trees.stumps import find_best_split_per_slot

HASH_WIDTHS = (DEFAULT_SETTINGS.num_features, LARGE_SETTINGS.num_features)
VOCABULARY_SIZES = (*HASH_WIDTHS, FULL_VOCABULARY_SETTINGS.num_features)


def hashed_term_counts(
    spark: SparkSession, data_dir: str, width: int = DEFAULT_SETTINGS.num_features
) -> DataFrame:
    """Return a sparse term count vector per review, summing counts on hash collisions."""
    counts_df = hashed_counts(
        extract_review_terms(read_reviews_with_text(spark, data_dir), data_dir), width
    )
    return counts_df.select(
        "record_no",
        vector_slots("counts").alias("slots"),
        vector_values("counts").cast("array<int>").alias("counts"),
    )


def slot_idf(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the inverse document frequency of each hash slot on the training split only."""
    train_df = filter_train_rows(_split_examples(spark, data_dir, settings))
    frequencies = slot_frequencies(hashed_counts(train_df, settings.num_features))
    return slot_weights(frequencies, settings.num_features)


def tfidf_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write hashed TF-IDF vectors partitioned by split and return one row per vector entry.

    IDF weights are fitted on the training split only.
    """
    features = hashed_features(
        _split_examples(spark, data_dir, settings), settings.num_features
    )
    entries_df = _write_and_explode_vectors(
        features.rows, features.weights, output, "slot"
    )
    return entries_df.select("record_no", "slot", "side", "weight")


def fit_vocabulary(
    spark: SparkSession,
    data_dir: str,
    size: int = FULL_VOCABULARY_SETTINGS.num_features,
) -> DataFrame:
    """Return the most frequent terms across all rated reviews, with their frequencies and IDF."""
    return learn_vocabulary(
        extract_review_terms(read_rated_reviews(spark, data_dir), data_dir), size
    )


def vocabulary_tfidf_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = FULL_VOCABULARY_SETTINGS,
) -> DataFrame:
    """Write TF-IDF vectors over the training vocabulary and return one row per review and term."""
    examples_df = store_by_side(_split_examples(spark, data_dir, settings))
    vocabulary_df = materialize(
        learn_vocabulary(filter_train_rows(examples_df), settings.num_features)
    )
    # Collecting validates the vocabulary size, which also makes it safe to broadcast.
    terms, weights = collect_vocabulary(vocabulary_df)
    return (
        _write_and_explode_vectors(
            vocabulary_counts(examples_df, terms), weights, output, "term_index"
        )
        .join(broadcast(vocabulary_df), "term_index")
        .select("record_no", "term_index", "term", "side", "weight")
    )


def vocabulary_coverage(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = VOCABULARY_SIZES,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure the training vocabulary's coverage of the test split at each vocabulary size.

    Each vocabulary is a prefix of the next larger one, so all sizes are measured in a single pass.
    """
    examples_df = _split_examples(spark, data_dir, settings)
    terms, _ = collect_vocabulary(
        learn_vocabulary(filter_train_rows(examples_df), max(sizes))
    )
    test_df = examples_df.filter(col("side") == TEST).withColumn(
        "occurrences", F.size("terms")
    )
    indices = vector_slots("counts")
    counts = vector_values("counts").cast("array<bigint>")

    def count_known_occurrences(size: int) -> Column:
        known_counts = F.slice(
            counts, 1, F.size(F.filter(indices, lambda index: index < size))
        )
        return aggregate(known_counts, lit(0).cast("bigint"), lambda acc, n: acc + n)

    def build_coverage_stats(size: int) -> Column:
        known_occurrences = col(f"known_{size}")
        total_occurrences = F.sum("occurrences")
        return struct(
            lit(size).alias("vocabulary_size"),
            lit(min(size, len(terms))).cast("bigint").alias("n_terms"),
            zeroifnull(total_occurrences).alias("test_occurrences"),
            zeroifnull(F.sum(known_occurrences)).alias("known_occurrences"),
            try_divide(F.sum(known_occurrences), total_occurrences).alias("coverage"),
            count_if(known_occurrences == 0).alias("blind_rows"),
        )

    return (
        vocabulary_counts(test_df, terms)
        .withColumns({f"known_{size}": count_known_occurrences(size) for size in sizes})
        .agg(array(*map(build_coverage_stats, sizes)).alias("reports"))
        .select(inline("reports"))
    )


def hash_collision_report(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = HASH_WIDTHS
) -> DataFrame:
    """Report the distinct term count and most frequent term per slot at each hash width."""
    terms_df = count_term_occurrences(
        extract_review_terms(read_rated_reviews(spark, data_dir), data_dir)
    )
    for width in widths:
        terms_df = with_slot(terms_df, width, f"slot_{width}")
    slot_by_width = map_from_arrays(
        lit(list(widths)), array(*(f"slot_{w}" for w in widths))
    )
    return (
        terms_df.select(
            "term", "occurrences", explode(slot_by_width).alias("width", "slot")
        )
        .groupBy("width", "slot")
        .agg(
            count("*").alias("n_terms"),
            F.sum("occurrences").alias("occurrences"),
            most_frequent_term().alias("top_term"),
            (F.max("occurrences") / F.sum("occurrences")).alias("top_share"),
        )
    )


def best_split_per_slot(
    spark: SparkSession, data_dir: str, width: int = DEFAULT_SETTINGS.num_features
) -> DataFrame:
    """Screen hashed features by finding each slot's best single split and its residual variance."""
    reviews_df = extract_review_terms(read_rated_reviews(spark, data_dir), data_dir)
    return find_best_split_per_slot(hashed_counts(reviews_df, width))


def _split_examples(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return build_examples(
        extract_review_terms(read_rated_reviews(spark, data_dir), data_dir),
        split_side_by_id(settings),
    )


def _write_and_explode_vectors(
    counts_df: DataFrame, weights: np.ndarray, output: str | None, index_col: str
) -> DataFrame:
    """Write one MLlib vector per row to ``<output>/features`` and return one row per entry."""
    vectors_df = with_tfidf(counts_df, weights).select(
        col("row_key").alias("record_no"), "side", "label", "features"
    )
    output = resolve_output_folder(counts_df.sparkSession, output, "features")
    entries = arrays_zip(vector_slots("features"), vector_values("features"))
    stored_df = store_table(vectors_df, output, "features", by=["side"])
    return stored_df.select(
        "record_no", "side", inline(entries).alias(index_col, "weight")
    )
