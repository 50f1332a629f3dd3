"""DuckDB SQL for evaluating logged predictions."""

from stargrove.plans.shared_sql import (
    VALID_PREDICTIONS,
    sentiment_bucket_sql,
    metric_aggregates_sql,
    round_stars_sql,
)

SCORE_PREDICTION_ROWS = f"""
SELECT run_id, model, review_id, scored_at, rounded, (rounded = stars)::DOUBLE AS correct,
       (abs(rounded - stars) <= 1)::DOUBLE AS within1,
       ({sentiment_bucket_sql("rounded")} = {sentiment_bucket_sql("stars")})::DOUBLE AS bucket_ok
FROM (SELECT *, if(isfinite(prediction), {round_stars_sql("prediction")}, NULL) AS rounded,
             if(isfinite(actual), actual, NULL) AS stars
      FROM predictions)
"""

REGRESSION_METRICS = f"""
SELECT run_id, model, count(*) AS n_rows, {metric_aggregates_sql()} FROM {VALID_PREDICTIONS} GROUP BY run_id, model
"""

CLASSIFIER_ACCURACY = f"""
SELECT run_id, model, count(*) AS n_rows, count(DISTINCT actual)::INT AS n_classes,
       avg(hit) AS accuracy, sum(hit / class_rows) / n_classes AS balanced_accuracy,
       max(class_rows) / n_rows AS majority_accuracy
FROM (SELECT *, (prediction = actual)::INT AS hit,
             count(*) OVER (PARTITION BY run_id, model, actual) AS class_rows
      FROM {VALID_PREDICTIONS} WHERE model IN ('dt_class', 'rf_class') AND actual IN (1, 2, 3, 4, 5))
GROUP BY run_id, model
"""

STAR_CONFUSION_MATRIX = f"""
SELECT run_id, model, (cell // 5 + 1)::INT AS actual, (cell % 5 + 1)::INT AS predicted,
       count(*) FILTER (stars = cell // 5 + 1 AND guess = cell % 5 + 1) AS n_rows,
       n_rows / nullif(count(*) FILTER (stars = cell // 5 + 1), 0) AS share
FROM (SELECT run_id, model, actual AS stars, {round_stars_sql("prediction")} AS guess,
             unnest(range(25)) AS cell
      FROM {VALID_PREDICTIONS} WHERE actual IN (1, 2, 3, 4, 5))
GROUP BY run_id, model, cell
"""

BUCKET_PRECISION_RECALL = f"""
SELECT run_id, model, bucket,
       count(*) FILTER (truth = bucket) AS actual_rows,
       count(*) FILTER (guess = bucket) AS predicted_rows,
       count(*) FILTER (truth = bucket AND guess = bucket) AS hits,
       hits / nullif(predicted_rows, 0) AS bucket_precision,
       hits / nullif(actual_rows, 0) AS bucket_recall,
       2 * hits / nullif(actual_rows + predicted_rows, 0) AS f1
FROM (SELECT run_id, model, {sentiment_bucket_sql("actual")} AS truth, {sentiment_bucket_sql(round_stars_sql("prediction"))} AS guess,
             unnest([0, 1, 2]) AS bucket
      FROM {VALID_PREDICTIONS})
GROUP BY run_id, model, bucket
"""

EXPORT_PREDICTIONS = f"""
SELECT run_id, model, review_id, actual, prediction, {round_stars_sql("prediction")} AS prediction_rounded
FROM {VALID_PREDICTIONS}
"""

UPSERT_LATEST_PREDICTIONS = f"""
SELECT model, review_id, run_id, scored_at, prediction,
       {round_stars_sql("prediction")} AS prediction_rounded
FROM predictions WHERE review_id IS NOT NULL AND isfinite(prediction)
QUALIFY row_number() OVER (PARTITION BY model, review_id
                           ORDER BY scored_at DESC, run_id DESC, prediction DESC) = 1
"""
