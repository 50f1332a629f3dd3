"""DuckDB SQL for the queries that traverse the saved trees."""

from stargrove.plans.shared_sql import (
    RATED_REVIEWS,
    REVIEWS_WITH_TEXT,
    round_stars_sql,
    tree_traversal_ctes,
)

SCORE_WITH_SAVED_MODELS = f"""
WITH RECURSIVE {tree_traversal_ctes(REVIEWS_WITH_TEXT)}
SELECT record_no,
       avg(node_value) FILTER (model = 'dt') AS pred_dt,
       avg(node_value) FILTER (model = 'rf') AS pred_rf,
       {round_stars_sql("pred_dt")} AS pred_dt_rounded, {round_stars_sql("pred_rf")} AS pred_rf_rounded
FROM walks WHERE slot IS NULL GROUP BY record_no
"""

FOREST_SIZE_DEPTH_CURVE = f"""
WITH RECURSIVE {tree_traversal_ctes(RATED_REVIEWS)},
stops AS (
    SELECT record_no, tree_no, node_value,
           unnest(generate_series(depth, if(slot IS NULL, 8, depth))) AS max_depth
    FROM walks WHERE model = 'rf'
),
errors AS (
    SELECT max_depth, row_number() OVER so_far AS num_trees,
           avg(node_value) OVER so_far - stars AS miss
    FROM stops JOIN used USING (record_no)
    WINDOW so_far AS (PARTITION BY record_no, max_depth ORDER BY tree_no)
),
shapes AS (
    SELECT num_trees, unnest(range(9)) AS max_depth
    FROM (SELECT row_number() OVER () AS num_trees FROM model_nodes
          WHERE model = 'rf' AND node_no = 1)
)
SELECT num_trees::INT AS num_trees, max_depth::INT AS max_depth, count(miss) AS n_rows,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM shapes LEFT JOIN errors USING (num_trees, max_depth) GROUP BY ALL
"""

REFRESH_SAVED_MODEL_NODES = f"""
WITH RECURSIVE {tree_traversal_ctes(RATED_REVIEWS)}
SELECT model, tree_no, node_no, count(stars) AS n_rows, node.node_value AS old_value,
       coalesce(avg(stars), node.node_value) AS new_value
FROM model_nodes node LEFT JOIN (walks JOIN used USING (record_no)) USING (model, tree_no, node_no)
GROUP BY model, tree_no, node_no, node.node_value
"""

EXPLAIN_FOREST_PREDICTIONS = f"""
WITH RECURSIVE {tree_traversal_ctes(REVIEWS_WITH_TEXT)},
credits AS (
    SELECT record_no, parent.slot,
           sum(child.node_value - parent.node_value)
           / (SELECT count(DISTINCT tree_no) FROM model_nodes WHERE model = 'rf') AS contribution
    FROM walks parent JOIN walks child USING (record_no, model, tree_no)
    WHERE model = 'rf' AND child.depth = parent.depth + 1 GROUP BY record_no, parent.slot
),
slot_terms AS (
    SELECT record_no, hash % 2048 AS slot, first(term ORDER BY n DESC, term) AS term
    FROM (SELECT record_no, term, count(*) AS n FROM occurrences GROUP BY ALL)
    JOIN hashes USING (term) GROUP BY ALL
)
SELECT record_no,
       row_number() OVER (PARTITION BY record_no
                          ORDER BY round(abs(contribution), 12) DESC, slot)::INT AS place,
       slot::INT AS slot, term, contribution
FROM credits JOIN slot_terms USING (record_no, slot)
WHERE abs(contribution) > 1e-6 QUALIFY place <= 3
"""
