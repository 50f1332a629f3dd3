"""DuckDB SQL for the expected output of the streaming review jobs after all input is processed."""

from stargrove.plans.ingest_sql import INGEST_REVIEW_LINES
from stargrove.plans.saved_models_sql import SCORE_WITH_SAVED_MODELS
from stargrove.plans.shared_sql import RATED_REVIEWS, idf_sql

STREAM_INGEST_REVIEWS = f"SELECT DISTINCT * FROM ({INGEST_REVIEW_LINES})"

STREAM_SCORE_REVIEWS = f"""
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, count(*) AS n_rows,
       avg(pred_rf) AS mean_prediction, count(*) FILTER (isfinite(stars)) AS rated,
       sqrt(avg(pow(stars - pred_rf, 2)) FILTER (isfinite(stars))) AS rmse
FROM ({SCORE_WITH_SAVED_MODELS}) JOIN reviews USING (record_no) GROUP BY 1
"""

STREAM_SLOT_IDF = idf_sql(RATED_REVIEWS)
