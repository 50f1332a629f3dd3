"""DuckDB SQL for the regression tree on unhashed terms."""

from stargrove.plans.shared_sql import RATED_REVIEWS, term_ctes

_DEPTH = 8


def _level_ctes(depth: int) -> str:
    """Build the CTEs for one tree level: node statistics, best splits and child node assignments."""
    return f"""
    nodes_{depth} AS MATERIALIZED (
        SELECT node_no, count(*) AS n_rows, sum(stars) AS total FROM placed_{depth} GROUP BY node_no
    ),
    gains_{depth} AS (
        SELECT node_no, term,
               count(*) * (n_rows - count(*)) / n_rows
               * pow(avg(stars) - (total - sum(stars)) / (n_rows - count(*)), 2) AS gain
        FROM placed_{depth} JOIN held USING (record_no) JOIN nodes_{depth} USING (node_no)
        WHERE {depth} < {_DEPTH} GROUP BY node_no, n_rows, total, term HAVING count(*) < n_rows
    ),
    splits_{depth} AS MATERIALIZED (
        SELECT node_no, min(term) AS term
        FROM (SELECT *, max(gain) OVER (PARTITION BY node_no) AS best FROM gains_{depth})
        WHERE best > 1e-6 AND gain >= best * (1 - 1e-9) GROUP BY node_no
    ),
    placed_{depth + 1} AS MATERIALIZED (
        SELECT record_no, stars, 2 * node_no + (held.record_no IS NOT NULL)::INT AS node_no
        FROM placed_{depth} JOIN splits_{depth} USING (node_no)
        LEFT JOIN held USING (record_no, term)
    )"""


def _select_nodes_sql(depth: int) -> str:
    return f"""
    SELECT node_no, {depth} AS depth, n_rows, total / n_rows AS mean_stars, term AS split_term
    FROM nodes_{depth} LEFT JOIN splits_{depth} USING (node_no)"""


GROW_REGRESSION_TREE = f"""
WITH {term_ctes(RATED_REVIEWS)},
held AS MATERIALIZED (SELECT DISTINCT * FROM occurrences),
placed_0 AS (SELECT record_no, stars, 1 AS node_no FROM used),
{",".join(map(_level_ctes, range(_DEPTH + 1)))}
{" UNION ALL ".join(map(_select_nodes_sql, range(_DEPTH + 1)))}
"""
