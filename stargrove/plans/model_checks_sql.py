"""DuckDB SQL for monitoring saved models."""

from stargrove.plans.ingest_sql import DELIVERED_REVIEWS
from stargrove.plans.shared_sql import (
    RATED_REVIEWS,
    metric_aggregates_sql,
    slot_count_ctes,
    tree_traversal_ctes,
)

EVALUATE_DELIVERY = f"""
WITH RECURSIVE {tree_traversal_ctes(DELIVERED_REVIEWS)},
scores AS (
    SELECT record_no, model, avg(node_value) AS prediction
    FROM walks WHERE slot IS NULL GROUP BY ALL
)
SELECT file_name, model, count(*) AS n_rows, {metric_aggregates_sql("stars")}
FROM scores JOIN used USING (record_no) GROUP BY file_name, model
"""


def _doc_freq_sql(reviews_sql: str, alias: str) -> str:
    return f"(WITH {slot_count_ctes(reviews_sql)} SELECT slot, count(*) AS {alias} FROM slot_counts GROUP BY 1)"


DELIVERY_FEATURE_DRIFT = f"""
WITH counts AS (
    SELECT slot::INT AS slot, n_splits, coalesce(held_before, 0) AS a, coalesce(held_now, 0) AS d,
           (SELECT nullif(count(*), 0) FROM {RATED_REVIEWS}) AS a_rows,
           (SELECT nullif(count(*), 0) FROM {DELIVERED_REVIEWS}) AS d_rows
    FROM (SELECT slot, count(*) AS n_splits FROM model_nodes
          WHERE model = 'rf' AND slot IS NOT NULL GROUP BY slot)
    LEFT JOIN {_doc_freq_sql(RATED_REVIEWS, "held_before")} USING (slot)
    LEFT JOIN {_doc_freq_sql(DELIVERED_REVIEWS, "held_now")} USING (slot)
)
SELECT slot, n_splits, a / a_rows AS archive_share, d / d_rows AS delivery_share,
       (delivery_share - archive_share)
       / nullif(sqrt(pooled * (1 - pooled) * (1 / a_rows + 1 / d_rows)), 0) AS z_score
FROM (SELECT *, (a + d) / (a_rows + d_rows) AS pooled FROM counts)
"""

ERROR_BY_TREE_SPREAD = f"""
WITH RECURSIVE {tree_traversal_ctes(RATED_REVIEWS)},
scores AS (
    SELECT record_no, avg(node_value) AS prediction, round(stddev_pop(node_value), 12) AS spread
    FROM walks WHERE model = 'rf' AND slot IS NULL GROUP BY record_no
)
SELECT floor(spread * 4) / 4 AS min_spread, count(*) AS n_rows, {metric_aggregates_sql("stars")}
FROM scores JOIN used USING (record_no) GROUP BY 1
"""
