"""DuckDB SQL for the saved random forest's prediction intervals."""

from stargrove.plans.saved_models_sql import SCORE_WITH_SAVED_MODELS
from stargrove.plans.shared_sql import SPLIT_BY_ID

RATING_PREDICTION_INTERVALS = f"""
WITH scored AS MATERIALIZED (
    SELECT record_no, pred_rf, pred_rf_rounded, abs(stars - pred_rf) AS miss,
           if(isfinite(stars), if({SPLIT_BY_ID} = 'train', 'calibration', 'test'), 'unrated') AS role
    FROM ({SCORE_WITH_SAVED_MODELS}) JOIN reviews USING (record_no)
),
margins AS (
    SELECT pred_rf_rounded, count(*) AS peers,
           list(miss ORDER BY miss)[(9 * (count(*) + 1) + 9) // 10] AS margin
    FROM scored WHERE role = 'calibration' GROUP BY pred_rf_rounded
)
SELECT record_no, role, pred_rf, pred_rf_rounded, coalesce(peers, 0) AS peers, margin,
       if(margin IS NULL, 1, greatest(1, least(5, pred_rf - margin))) AS stars_low,
       if(margin IS NULL, 5, greatest(1, least(5, pred_rf + margin))) AS stars_high
FROM scored LEFT JOIN margins USING (pred_rf_rounded)
"""
