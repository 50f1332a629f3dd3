"""DuckDB SQL for model and run comparisons."""

from stargrove.plans.shared_sql import VALID_PREDICTIONS, round_stars_sql

PAIR_MODEL_PREDICTIONS = f"""
SELECT run_id, review_id, dt.actual, dt.prediction AS pred_dt, rf.prediction AS pred_rf,
       {round_stars_sql("pred_dt")} AS pred_dt_rounded, {round_stars_sql("pred_rf")} AS pred_rf_rounded
FROM {VALID_PREDICTIONS} dt JOIN {VALID_PREDICTIONS} rf USING (run_id, review_id)
WHERE dt.model = 'dt' AND rf.model = 'rf'
"""

WORST_ERROR_SAMPLE = f"""
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY abs(actual - pred_rf) DESC, review_id,
                                                       actual, pred_dt, pred_rf)::INT AS place,
       * EXCLUDE (run_id)
FROM ({PAIR_MODEL_PREDICTIONS}) QUALIFY place <= 20
"""

TREE_VERSUS_FOREST = f"""
SELECT run_id, count(*) AS n_pairs,
       count(*) FILTER (abs(actual - pred_dt) < abs(actual - pred_rf)) AS dt_wins,
       count(*) FILTER (abs(actual - pred_dt) > abs(actual - pred_rf)) AS rf_wins,
       count(*) FILTER (abs(actual - pred_dt) = abs(actual - pred_rf)) AS ties,
       avg((pred_dt_rounded = pred_rf_rounded)::INT) AS agreement,
       sqrt(avg(pow(actual - pred_dt, 2))) AS dt_rmse,
       sqrt(avg(pow(actual - pred_rf, 2))) AS rf_rmse,
       sqrt(avg(pow(actual - (pred_dt + pred_rf) / 2, 2))) AS blend_rmse
FROM ({PAIR_MODEL_PREDICTIONS}) GROUP BY run_id
"""

RUN_TO_RUN_CHANGES = f"""
WITH final AS (
    SELECT * FROM {VALID_PREDICTIONS} JOIN runs USING (run_id) WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, model, review_id
                               ORDER BY scored_at DESC, prediction DESC, actual DESC) = 1
),
compared AS (
    SELECT *, abs(actual - prediction) AS miss, lag(run_id) OVER history AS earlier_run_id,
           lag(prediction) OVER history AS earlier,
           lag(abs(actual - prediction)) OVER history AS earlier_miss
    FROM final WINDOW history AS (PARTITION BY model, review_id ORDER BY submitted_at, run_id)
)
SELECT model, earlier_run_id, run_id, count(*) AS n_reviews,
       avg(abs(prediction - earlier)) AS mean_shift,
       count(*) FILTER ({round_stars_sql("prediction")} <> {round_stars_sql("earlier")}) AS star_changed,
       count(*) FILTER (miss < earlier_miss) AS improved,
       count(*) FILTER (miss > earlier_miss) AS worsened
FROM compared WHERE earlier_run_id IS NOT NULL GROUP BY ALL
"""
