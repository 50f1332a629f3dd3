"""Approximate aggregations with error bounds, using mergeable sketches and bootstrap resampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from stargrove.functions.draws import times_drawn, uniform
from stargrove.functions.metrics import absolute_error, squared_error
from stargrove.functions.utc import utc_month
from stargrove.operators.skew import number_duplicates, task_count
from stargrove.operators.terms import explode_terms
from stargrove.plans.inputs import extract_review_terms
from stargrove.settings import DEFAULT_SETTINGS
from stargrove.sources.tables import (
    RUN_AND_MODEL,
    read_valid_predictions,
    read_reviews_with_text,
)

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
HLL_PRECISION = 14
# A frequent-items sketch with M counters has an error of at most 3.5 / M of all occurrences.
FREQUENT_ITEMS_ERROR = 3.5
# Per-task sketches are merged into this many groups before the final merge.
SKETCH_GROUPS = 256
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct unigrams and bigrams to size the feature space."""
    terms_by_kind = create_map(lit("unigram"), "unigrams", lit("bigram"), "bigrams")
    reviews = extract_review_terms(
        read_reviews_with_text(spark, data_dir), data_dir
    ).select(
        utc_month("received_at").alias("received_month"),
        explode(terms_by_kind).alias("kind", "terms"),
    )
    # Hash the terms first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("term"), HLL_PRECISION)
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("kind").orderBy("received_month")
    )
    return (
        explode_terms(reviews, "kind", "received_month")
        .groupBy("kind", "received_month")
        .agg(count("*").alias("occurrences"), sketch.alias("sketch"))
        .withColumn("distinct_terms", hll_sketch_estimate("sketch"))
        .withColumn("distinct_so_far", hll_sketch_estimate(cumulative_sketch))
        .drop("sketch")
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, share: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Find all terms with a relative frequency of at least ``share`` using a frequent-items sketch.

    Counts are never underestimated, and are overestimated by at most ``error`` times the total.
    """
    num_counters = math.ceil(FREQUENT_ITEMS_ERROR / error)
    max_terms = math.ceil(1 / (share - error))
    sketch_group = (spark_partition_id() % SKETCH_GROUPS).alias("sketch_group")
    reviews = extract_review_terms(
        read_reviews_with_text(spark, data_dir), data_dir
    ).select("terms", sketch_group)
    top_terms = inline(expr(f"approx_top_k_estimate(sketch, {max_terms})"))
    return (
        explode_terms(reviews, "sketch_group")
        .groupBy("sketch_group")
        .agg(
            count("*").alias("occurrences"),
            expr(f"approx_top_k_accumulate(term, {num_counters})").alias("sketch"),
        )
        # approx_top_k_combine fails on empty input. Grouping by a constant yields no rows instead.
        .groupBy(lit(True))
        .agg(
            F.sum("occurrences").alias("total_occurrences"),
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
        .select(top_terms.alias("term", "estimate"), "total_occurrences")
        .filter(col("estimate") >= share * col("total_occurrences"))
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the absolute error per run and model."""
    probabilities = [percentile / 100 for percentile in percentiles]
    error_quantiles = percentile_approx(
        absolute_error(), probabilities, QUANTILE_ACCURACY
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "errors")
    return (
        read_valid_predictions(spark, data_dir)
        .groupBy(*RUN_AND_MODEL)
        .agg(count("*").alias("n_rows"), error_quantiles.alias("errors"))
        .select(
            *RUN_AND_MODEL, "n_rows", explode(by_percentile).alias("pct", "abs_error")
        )
        .select(*RUN_AND_MODEL, "pct", "n_rows", "abs_error")
    )


def bootstrap_metric_intervals(
    spark: SparkSession,
    data_dir: str,
    resamples: int = 300,
    least_rows: int = 30,
    seed: int = DEFAULT_SETTINGS.seed,
) -> DataFrame:
    """Compute a 95% Poisson bootstrap confidence interval for the RMSE per run and model.

    Each row gets a Poisson weight per resample, derived from a hash of its values and its index
    among duplicate rows. With partial aggregation, each task shuffles only one row per group and
    resample. Resample 0 gives every row a weight of 1 and yields the point estimate.
    """
    predictions = read_valid_predictions(spark, data_dir)
    errors = predictions.select(*RUN_AND_MODEL, squared_error().alias("square"))
    is_original = col("resample") == 0
    weighted_mse = try_divide(F.sum(col("times") * col("square")), F.sum("times"))
    resample_metrics = (
        number_duplicates(errors, task_count(predictions))
        .withColumn("row_key", xxhash64(*errors.columns, "copy_no"))
        .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumn("draw", uniform(seed, "row_key", "resample"))
        .withColumn("times", when(is_original, 1).otherwise(times_drawn("draw")))
        .groupBy(*RUN_AND_MODEL, "resample")
        .agg(count("*").alias("n_rows"), sqrt(weighted_mse).alias("rmse"))
    )
    bootstrap_rmse = when(~is_original, col("rmse"))
    return (
        resample_metrics.filter(col("n_rows") >= least_rows)
        .groupBy(*RUN_AND_MODEL, "n_rows")
        .agg(
            F.max(when(is_original, col("rmse"))).alias("rmse"),
            F.percentile(bootstrap_rmse, 0.025).alias("rmse_low"),
            F.percentile(bootstrap_rmse, 0.975).alias("rmse_high"),
        )
    )
