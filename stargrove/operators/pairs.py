"""Pairwise comparison of decision tree and random forest predictions on the same reviews.

A pair is a ``dt`` row and an ``rf`` row of a prediction log joined on run and review, so duplicate
keys produce a Cartesian product. Only :func:`pair_predictions` enumerates all pairs. The reports
compute exact results for hot keys without the full join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, greatest, isnotnull, lit

from stargrove.functions.metrics import absolute_error, squared_error
from stargrove.functions.stars import STARS, rounded_stars
from stargrove.operators.joins import join_non_skewed_keys, skew_aware_join, skew_join
from stargrove.operators.ranking import top_n_per_group, with_cumulative_counts
from stargrove.operators.skew import count_duplicates
from stargrove.settings import FOREST, REGRESSORS, TREE

PAIR_KEYS = ("run_id", "review_id")
SAMPLE_SIZE = 20


def pair_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row per pair, with ``pred_dt``, ``pred_rf`` and the tree row's ``actual``."""
    return skew_join(*_split_by_model(predictions), PAIR_KEYS)


def with_rounded_predictions(pairs: DataFrame) -> DataFrame:
    """Add ``pred_dt_rounded`` and ``pred_rf_rounded``."""
    return pairs.withColumns(
        {f"pred_{m}_rounded": rounded_stars(f"pred_{m}") for m in REGRESSORS}
    )


def order_by_forest_error_desc() -> list[Column | str]:
    """Return sort keys for descending absolute forest error, with deterministic tie-breaking."""
    return [
        absolute_error("actual", "pred_rf").desc(),
        "review_id",
        "actual",
        "pred_dt",
        "pred_rf",
    ]


def get_worst_pairs(predictions: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    """Return the ``n`` pairs with the largest forest error per run, ranked by ``place``."""
    candidates, skewed_dfs = join_non_skewed_keys(
        *_split_by_model(predictions), PAIR_KEYS
    )
    if skewed_dfs is not None:
        tree_df, forest_df = skewed_dfs

        def join_top_n(actual_order: Column, forest_order: Column) -> DataFrame:
            top_tree_df = top_n_per_group(
                tree_df, PAIR_KEYS, [actual_order, "pred_dt"], n
            )
            top_forest_df = top_n_per_group(forest_df, PAIR_KEYS, [forest_order], n)
            return top_tree_df.join(top_forest_df, list(PAIR_KEYS)).select(
                *candidates.columns
            )

        # The largest errors pair the lowest ratings with the highest predictions, or vice versa.
        is_overpredicted = col("pred_rf") >= col("actual")
        overpredicted_df = join_top_n(asc("actual"), desc("pred_rf")).filter(
            is_overpredicted
        )
        underpredicted_df = join_top_n(desc("actual"), asc("pred_rf")).filter(
            ~is_overpredicted
        )
        candidates = candidates.union(overpredicted_df).union(underpredicted_df)
    return top_n_per_group(candidates, ["run_id"], order_by_forest_error_desc(), n)


def aggregate_pair_metrics(predictions: DataFrame) -> DataFrame:
    """Sum pairs, wins, agreements, and the squared errors of both models and their blend per run."""
    pairs, skewed_dfs = join_non_skewed_keys(*_split_by_model(predictions), PAIR_KEYS)
    tree_error, forest_error = (
        absolute_error("actual", f"pred_{m}") for m in REGRESSORS
    )
    blend = (col("pred_dt") + col("pred_rf")) / 2
    metrics_df = pairs.select(
        "run_id",
        lit(1).alias("n_pairs"),
        (tree_error < forest_error).cast("int").alias("dt_wins"),
        (forest_error < tree_error).cast("int").alias("rf_wins"),
        (rounded_stars("pred_dt") == rounded_stars("pred_rf"))
        .cast("int")
        .alias("agreements"),
        squared_error("actual", "pred_dt").alias("dt_squares"),
        squared_error("actual", "pred_rf").alias("rf_squares"),
        squared_error("actual", blend).alias("blend_squares"),
    )
    agg_exprs = [
        F.sum(name).alias(name) for name in metrics_df.columns if name != "run_id"
    ]
    if skewed_dfs is not None:
        combined_df = _union_models_by_actual(*skewed_dfs)
        for partial_df in (
            _totals_from_moments(combined_df),
            _count_wins_from_ranks(combined_df),
        ):
            metrics_df = metrics_df.unionByName(partial_df, allowMissingColumns=True)
    return metrics_df.groupBy("run_id").agg(*agg_exprs).filter(col("n_pairs") > 0)


def _split_by_model(predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    def select_model_rows(model: str, *extra_cols: str) -> DataFrame:
        model_df = predictions.filter((col("model") == model) & isnotnull("review_id"))
        return model_df.select(
            *PAIR_KEYS, *extra_cols, col("prediction").alias(f"pred_{model}")
        )

    return select_model_rows(TREE, "actual"), select_model_rows(FOREST)


def _union_models_by_actual(tree_df: DataFrame, forest_df: DataFrame) -> DataFrame:
    """Union both models' rows, replicating forest rows for each distinct label of their review."""
    group_keys = [*PAIR_KEYS, "actual"]
    labelled_df = skew_aware_join(
        count_duplicates(forest_df), tree_df.select(*group_keys).distinct(), PAIR_KEYS
    )
    return (
        tree_df.select(*group_keys, "pred_dt", lit(1), lit(0))
        .union(labelled_df.select(*group_keys, "pred_rf", lit(0), "copies"))
        .toDF(*group_keys, "prediction", "dt_rows", "rf_rows")
    )


def _totals_from_moments(combined_df: DataFrame) -> DataFrame:
    """Compute pair totals from per-model sums, using sum(a_i * b_j) = sum(a_i) * sum(b_j)."""

    def sum_over_pairs(tree_term: Column | int, forest_term: Column | int) -> Column:
        return F.sum(col("dt_rows") * tree_term) * F.sum(col("rf_rows") * forest_term)

    error = col("prediction") - col("actual")
    star_indicators = [
        (rounded_stars("prediction") == star).cast("int") for star in STARS
    ]
    tree_sse = sum_over_pairs(error * error, 1)
    forest_sse = sum_over_pairs(1, error * error)
    blend_sse = (tree_sse + forest_sse + 2 * sum_over_pairs(error, error)) / 4
    totals = combined_df.groupBy(*PAIR_KEYS, "actual").agg(
        sum_over_pairs(1, 1).alias("n_pairs"),
        sum(sum_over_pairs(flag, flag) for flag in star_indicators).alias("agreements"),
        tree_sse.alias("dt_squares"),
        forest_sse.alias("rf_squares"),
        greatest(blend_sse, lit(0.0)).alias("blend_squares"),
    )
    return totals.drop("review_id", "actual")


def _count_wins_from_ranks(combined_df: DataFrame) -> DataFrame:
    """Count each model's wins from error ranks; the row with the lower error wins a pair."""
    group_keys = [*PAIR_KEYS, "actual"]
    error_counts = combined_df.groupBy(
        *group_keys, absolute_error().alias("error")
    ).agg(F.sum("dt_rows").alias("dt_rows"), F.sum("rf_rows").alias("rf_rows"))
    rows_above = col("group_rows") - col("rows_below") - col("rf_rows")
    return with_cumulative_counts(error_counts, group_keys, "error", "rf_rows").select(
        "run_id",
        (col("dt_rows") * rows_above).alias("dt_wins"),
        (col("dt_rows") * col("rows_below")).alias("rf_wins"),
    )
