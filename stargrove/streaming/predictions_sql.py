"""DuckDB reference SQL for the streaming prediction jobs' results once all input is processed."""

from stargrove.plans.shared_sql import (
    VALID_PREDICTIONS,
    metric_aggregates_sql,
    round_stars_sql,
)

STREAM_HOURLY_METRICS = f"""
SELECT model, to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS hour_start,
       count(*) AS n_rows, {metric_aggregates_sql()}
FROM {VALID_PREDICTIONS} GROUP BY 1, 2
"""

STREAM_WORST_ERRORS = f"""
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY abs_error DESC, review_id)::INT AS place,
       review_id, abs_error
FROM (SELECT run_id, review_id, max(abs(actual - prediction)) AS abs_error
      FROM {VALID_PREDICTIONS} WHERE model = 'rf' AND review_id IS NOT NULL GROUP BY ALL)
QUALIFY place <= 20
"""

STREAM_PAIR_PREDICTIONS = f"""
SELECT run_id, review_id, dt.prediction AS pred_dt, rf.prediction AS pred_rf,
       greatest(dt.scored_at, rf.scored_at) AS paired_at,
       abs({round_stars_sql("pred_dt")} - {round_stars_sql("pred_rf")}) > 1 AS disagree
FROM predictions dt JOIN predictions rf USING (run_id, review_id)
WHERE dt.model = 'dt' AND rf.model = 'rf' AND isfinite(pred_dt) AND isfinite(pred_rf)
  AND abs(epoch_us(dt.scored_at) - epoch_us(rf.scored_at)) <= 3600000000
"""
