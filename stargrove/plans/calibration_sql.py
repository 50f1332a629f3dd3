"""DuckDB reference queries for regressor calibration."""

from stargrove.plans.shared_sql import SPLIT_BY_ID, VALID_PREDICTIONS, round_stars_sql

PREDICTION_CALIBRATION = f"""
SELECT run_id, model, decile, count(*) AS n_rows,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       avg(prediction) AS mean_prediction, avg(actual) AS mean_actual
FROM (SELECT *, (1 + 10 * (rank() OVER (PARTITION BY run_id, model ORDER BY prediction) - 1)
                     // count(*) OVER (PARTITION BY run_id, model))::INT AS decile
      FROM {VALID_PREDICTIONS} WHERE model IN ('dt', 'rf'))
GROUP BY run_id, model, decile
"""

LEARN_STAR_CUT_POINTS = f"""
WITH used AS (
    SELECT *, {SPLIT_BY_ID} AS side, floor(greatest(1, least(5, prediction)) * 20) AS step,
           unnest([2, 3, 4, 5]) AS stars
    FROM {VALID_PREDICTIONS} WHERE model IN ('dt', 'rf') AND actual IN (1, 2, 3, 4, 5)
),
tried AS (
    SELECT *, (step >= cut) <> (actual >= stars) AS cut_misses,
           ({round_stars_sql("prediction")} >= stars) <> (actual >= stars) AS misrounded
    FROM (SELECT *, unnest(generate_series(20, 101)) AS cut FROM used)
)
SELECT run_id, model, stars, cut / 20 AS cut_point, count(*) FILTER (side = 'test') AS test_rows,
       count(*) FILTER (side = 'test' AND misrounded) AS rounding_misses,
       count(*) FILTER (side = 'test' AND cut_misses) AS cut_point_misses
FROM tried GROUP BY run_id, model, stars, cut
QUALIFY row_number() OVER (PARTITION BY run_id, model, stars
                           ORDER BY count(*) FILTER (side = 'train' AND cut_misses),
                                    abs(cut - (stars * 20 - 10)), cut) = 1
"""
