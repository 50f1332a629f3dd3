"""DuckDB SQL for the reports on submitted runs."""

from stargrove.plans.shared_sql import parse_decimal_sql

# Defines the ``files`` CTE: one map per run, from each metrics file key to its last value.
_METRICS_FILE_CTES = """
entries AS (
    SELECT run_id, split_part(line, '=', 1) AS key,
           arg_max(line[strpos(line, '=') + 1:], line_pos) AS value
    FROM run_metric_lines WHERE contains(line, '=') GROUP BY ALL
),
files AS (SELECT run_id, map_from_entries(list((key, value))) AS file FROM entries GROUP BY run_id)
"""


def _numeric_metric_sql(key: str) -> str:
    return parse_decimal_sql(f"file['{key}']")


def _integer_argument_sql(position: int, default: int, data_type: str) -> str:
    arg_sql = f"coalesce(args[{position}], '{default}')"
    return f"if(regexp_full_match({arg_sql}, '[+-]?[0-9]+'), try_cast({arg_sql} AS {data_type}), NULL)"


COLLECT_RUN_METRICS = f"""
WITH {_METRICS_FILE_CTES},
typed AS (
    SELECT run_id, file['input'] AS input_path,
           if(regexp_full_match(file['reviews'], '[0-9]+'), try_cast(file['reviews'] AS BIGINT),
              NULL) AS reviews,
           {_numeric_metric_sql("dt_rmse")} AS dt_rmse, {_numeric_metric_sql("rf_rmse")} AS rf_rmse,
           {_numeric_metric_sql("dt_train_seconds")} AS dt_train_seconds,
           {_numeric_metric_sql("rf_train_seconds")} AS rf_train_seconds,
           {_numeric_metric_sql("total_seconds")} AS total_seconds
    FROM runs LEFT JOIN files USING (run_id)
)
SELECT run_id,
       CASE WHEN run_id NOT IN (SELECT run_id FROM run_metric_lines) THEN 'missing'
            WHEN input_path IS NULL OR reviews + dt_rmse + rf_rmse + dt_train_seconds
                                       + rf_train_seconds + total_seconds IS NULL THEN 'incomplete'
            ELSE 'complete' END AS status,
       * EXCLUDE (run_id)
FROM typed
"""

UNFINISHED_RUNS = f"""
WITH unfinished AS (
    SELECT * FROM runs WHERE run_id NOT IN (
        SELECT run_id FROM run_metric_lines WHERE starts_with(line, 'total_seconds='))
),
valid AS (
    SELECT run_id, args[1] AS input_path, args[2] AS output_path,
           {_integer_argument_sql(3, 2048, "INT")} AS num_features,
           {parse_decimal_sql("coalesce(args[4], '0.8')")} AS train_fraction,
           {_integer_argument_sql(5, 8, "INT")} AS max_depth, {_integer_argument_sql(6, 20, "INT")} AS num_trees,
           {_integer_argument_sql(7, 42, "BIGINT")} AS seed
    FROM unfinished
    WHERE len(args) BETWEEN 2 AND 7 AND list_count(args) = len(args)
      AND num_features >= 1 AND train_fraction > 0 AND train_fraction < 1
      AND max_depth BETWEEN 0 AND 30 AND num_trees >= 1 AND seed IS NOT NULL
)
SELECT run_id,
       CASE WHEN len(args) NOT BETWEEN 2 AND 7 THEN 'usage'
            WHEN seed IS NULL THEN 'bad_value' ELSE 'retry' END AS verdict,
       valid.* EXCLUDE (run_id)
FROM unfinished LEFT JOIN valid USING (run_id)
"""

CLUSTER_SPEEDUP_REPORT = f"""
WITH {_METRICS_FILE_CTES},
medians AS (
    SELECT file['input'] AS input_path, file['numFeatures'] AS num_features,
           file['trainFraction'] AS train_fraction, file['maxDepth'] AS max_depth,
           file['numTrees'] AS num_trees, workers, count(*) AS n_runs,
           median({_numeric_metric_sql("total_seconds")}) AS median_seconds
    FROM runs JOIN files USING (run_id)
    WHERE workers > 0 AND {_numeric_metric_sql("total_seconds")} > 0 GROUP BY ALL
)
SELECT *, arg_min(median_seconds, workers) OVER alike / median_seconds AS speedup,
       speedup * min(workers) OVER alike / workers AS efficiency
FROM medians WHERE COLUMNS(*) IS NOT NULL
WINDOW alike AS (PARTITION BY input_path, num_features, train_fraction, max_depth, num_trees)
"""

BEST_RUNS_PER_INPUT = f"""
WITH {_METRICS_FILE_CTES},
entrants AS (
    SELECT *, file['input'] AS input_path, {parse_decimal_sql("file[model || '_rmse']")} AS rmse
    FROM (SELECT *, unnest(['dt', 'rf']) AS model FROM files)
)
SELECT input_path, model,
       row_number() OVER (PARTITION BY input_path, model ORDER BY rmse, run_id)::INT AS place,
       run_id, rmse, file['numFeatures'] AS num_features, file['maxDepth'] AS max_depth,
       file['numTrees'] AS num_trees
FROM entrants WHERE input_path IS NOT NULL AND rmse IS NOT NULL QUALIFY place <= 3
"""
