"""DuckDB SQL for the reports that join logged predictions to reviews."""

from stargrove.plans.shared_sql import (
    VALID_PREDICTIONS,
    WORD_COUNT,
    metric_aggregates_sql,
    round_stars_sql,
    term_ctes,
)

_LATEST_REVIEWS = """(
    SELECT * FROM reviews QUALIFY record_no = max(record_no) OVER (PARTITION BY review_id)
)"""
_MATCHED_PREDICTIONS = (
    f"(SELECT * FROM {VALID_PREDICTIONS} JOIN {_LATEST_REVIEWS} USING (review_id))"
)
_LATEST_FOREST_PREDICTIONS = f"""(
    SELECT * FROM {_MATCHED_PREDICTIONS} WHERE model = 'rf'
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY scored_at DESC, run_id DESC,
                                                               prediction DESC, actual DESC) = 1
)"""
_SUMMARY_AGGREGATES = """count(*) AS n_reviews, avg(actual) AS mean_actual,
       avg(prediction) AS mean_prediction, avg(abs(actual - prediction)) AS mae"""

WORST_ERRORS_PER_BUSINESS = f"""
SELECT business_id,
       row_number() OVER (PARTITION BY business_id
                          ORDER BY abs(actual - prediction) DESC, review_id)::INT AS place,
       review_id, actual, prediction, abs(actual - prediction) AS abs_error, text
FROM {_LATEST_FOREST_PREDICTIONS} WHERE business_id IS NOT NULL QUALIFY place <= 3
"""

BUSINESS_RATING_ESTIMATES = f"""
SELECT business_id, {_SUMMARY_AGGREGATES},
       count(*) FILTER ({round_stars_sql("prediction")} <= 2) AS predicted_negative
FROM {_LATEST_FOREST_PREDICTIONS} WHERE business_id IS NOT NULL GROUP BY business_id
"""

TERMS_BEHIND_ERRORS = f"""
WITH {term_ctes(f"{_LATEST_FOREST_PREDICTIONS} WHERE text IS NOT NULL")}
SELECT term, {_SUMMARY_AGGREGATES}
FROM (SELECT DISTINCT * FROM occurrences) JOIN used USING (record_no)
GROUP BY term HAVING count(*) >= 10
"""

ERROR_BY_REVIEW_LENGTH = f"""
SELECT model,
       list_max(list_filter([0, 10, 25, 50, 100, 200, 400], lambda m: m <= n_words)) AS min_words,
       count(*) AS n_rows, {metric_aggregates_sql()}
FROM (SELECT *, {WORD_COUNT} AS n_words FROM {_MATCHED_PREDICTIONS} WHERE text IS NOT NULL) GROUP BY 1, 2
"""

MONTHLY_ERROR_DRIFT = f"""
WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(posted_at)))::DATE AS posted_month
    FROM {_MATCHED_PREDICTIONS} WHERE posted_at IS NOT NULL
)
SELECT model, posted_month, count(*) AS n_rows, avg(actual) AS mean_actual,
       avg(prediction) AS mean_prediction, sqrt(avg(pow(actual - prediction, 2))) AS rmse,
       (SELECT sqrt(avg(pow(earlier.actual - earlier.prediction, 2))) FROM dated earlier
        WHERE earlier.model = dated.model
          AND date_diff('month', earlier.posted_month, dated.posted_month) BETWEEN 1 AND 3
       ) AS prior_rmse
FROM dated GROUP BY model, posted_month
"""

PREDICTION_LOG_AUDIT = f"""
SELECT run_id, count(*) AS n_rows,
       count(*) - count(*) FILTER (isfinite(actual) AND isfinite(prediction)) AS unusable,
       count(*) FILTER (isfinite(prediction) AND prediction NOT BETWEEN 1 AND 5) AS off_scale,
       count(*) - count(review_id) AS no_id,
       count(review_id) - count(DISTINCT (model, review_id)) FILTER (review_id IS NOT NULL)
           AS surplus,
       2 * count(DISTINCT review_id) FILTER (model IN ('dt', 'rf'))
           - count(DISTINCT review_id) FILTER (model = 'dt')
           - count(DISTINCT review_id) FILTER (model = 'rf') AS unpaired,
       count(review_id) - count(record_no) AS unknown_id,
       count(*) FILTER (isfinite(actual) AND isfinite(stars) AND actual <> stars) AS stale_label
FROM predictions LEFT JOIN {_LATEST_REVIEWS} USING (review_id) GROUP BY run_id
"""
