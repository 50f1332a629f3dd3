"""L2-regularised offsets for two crossed factors, such as authors and businesses.

The normal equations have one unknown per id and couple only ids that co-occur in a row. They are
solved by the conjugate gradient method, with the unknowns in a DataFrame; each iteration is a join
and two aggregations. Unknowns and edges are indexed and bucketed once, so iterations shuffle only
partial sums.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    stack,
    zeroifnull,
)

from stargrove.operators.joins import ROWS_PER_SALT, skew_aware_join
from stargrove.operators.skew import find_hot_keys, task_count
from stargrove.runtime.buckets import MAX_BUCKETS, materialize_bucketed
from stargrove.runtime.session import session_settings
from stargrove.runtime.storage import scratch_table

MAX_ITERATIONS = 500


class _Links(NamedTuple):
    """Edges from ``unknown`` to ``partner``, weighted by the co-occurrence count ``n_rows``.

    Edges are bucketed by partner, except those of hot partners, which stay unbucketed to avoid skew.
    """

    ordinary: DataFrame
    hot: DataFrame | None
    hot_partners: DataFrame

    @classmethod
    def stored(cls, edges: DataFrame, num_buckets: int) -> "_Links":
        hot_partners = find_hot_keys(edges, ["partner"], ROWS_PER_SALT)
        non_skewed_df = edges.join(hot_partners, "partner", "anti").repartition(
            num_buckets, "partner"
        )
        skewed_df = (
            None
            if hot_partners.isEmpty()
            else scratch_table(edges.join(hot_partners, "partner", "semi"))
        )
        return cls(
            materialize_bucketed(non_skewed_df, "partner", num_buckets),
            skewed_df,
            hot_partners,
        )

    def joined(self, partner_df: DataFrame) -> DataFrame:
        non_skewed_df = self.ordinary.join(partner_df.hint("merge"), "partner")
        if self.hot is None:
            return non_skewed_df
        broadcast_df = broadcast(partner_df.join(self.hot_partners, "partner", "semi"))
        return non_skewed_df.unionByName(self.hot.join(broadcast_df, "partner"))


def fit_offsets(
    df: DataFrame,
    id_cols: Sequence[str],
    error_col: str,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Fit an ``offset`` for each ``id`` in the two id columns; ``kind`` names the source column.

    Minimises the sum of squared residuals after subtracting each row's two offsets from
    ``error_col``, plus ``penalty`` times the sum of squared offsets. Each offset is within
    ``tolerance`` of the exact solution. Null ids get no offset.
    """
    pairs = df.groupBy(*id_cols).agg(
        count("*").alias("n_rows"), F.sum(error_col).alias("error")
    )
    pairs = scratch_table(pairs)
    equations = _build_equations(pairs, id_cols, penalty)
    num_buckets = min(task_count(pairs), MAX_BUCKETS)
    edges = _Links.stored(_build_indexed_edges(pairs, equations, id_cols), num_buckets)
    initial_state = equations.select(
        *("unknown", "diagonal", "residual"),
        lit(0.0).alias("offset"),
        (col("residual") / col("diagonal")).alias("direction"),
    )
    # Match the bucket count so the aggregated sums are co-partitioned with the unknowns.
    with session_settings(
        df.sparkSession, {"spark.sql.shuffle.partitions": str(num_buckets)}
    ):
        # The matrix is diagonally dominant by a margin of the penalty, which bounds the error.
        solution = _solve_conjugate_gradient(
            initial_state, edges, num_buckets, penalty * tolerance
        )
        return scratch_table(
            equations.join(solution, "unknown").select("kind", "id", "offset")
        )


def _build_equations(
    pairs: DataFrame, id_cols: Sequence[str], penalty: float
) -> DataFrame:
    """Build one equation per ``kind`` and ``id``, with a unique numeric index in ``unknown``."""
    stacked_ids = stack(
        lit(2), *(expr for id_col in id_cols for expr in (lit(id_col), col(id_col)))
    )
    return scratch_table(
        pairs.select(stacked_ids.alias("kind", "id"), "n_rows", "error")
        .filter(isnotnull("id"))
        .groupBy("kind", "id")
        .agg(
            (F.sum("n_rows") + penalty).alias("diagonal"),
            F.sum("error").alias("residual"),
        )
        .withColumn("unknown", monotonically_increasing_id())
    )


def _build_indexed_edges(
    pairs: DataFrame, equations: DataFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Map pairs of non-null ids to their indices and emit an edge in each direction."""
    pairs = pairs.filter(isnotnull(id_cols[0]) & isnotnull(id_cols[1])).drop("error")
    for id_col, index_col in zip(id_cols, ("unknown", "partner"), strict=True):
        index_df = (
            equations.filter(col("kind") == id_col)
            .select("id", "unknown")
            .toDF(id_col, index_col)
        )
        pairs = scratch_table(skew_aware_join(pairs, index_df, [id_col]).drop(id_col))
    symmetric_edges = stack(lit(2), "unknown", "partner", "partner", "unknown")
    return pairs.select(symmetric_edges.alias("unknown", "partner"), "n_rows")


def _solve_conjugate_gradient(
    initial_state: DataFrame, edges: _Links, num_buckets: int, max_residual: float
) -> DataFrame:
    """Return the ``offset`` per ``unknown`` once no absolute residual exceeds ``max_residual``."""
    state = materialize_bucketed(
        initial_state.repartition(num_buckets, "unknown"), "unknown", num_buckets
    )
    for _ in range(MAX_ITERATIONS):
        state = materialize_bucketed(
            _with_matrix_vector_product(state, edges), "unknown", num_buckets
        )
        stats = state.agg(*_inner_products()).first()
        if (stats.worst or 0.0) <= max_residual:
            return state.select("unknown", "offset")
        alpha = stats.rr / stats.dq
        beta = (stats.rr - 2 * alpha * stats.rq + alpha * alpha * stats.qq) / stats.rr
        residual = col("residual") - alpha * col("image")
        updates = {
            "offset": col("offset") + alpha * col("direction"),
            "residual": residual,
            "direction": residual / col("diagonal") + beta * col("direction"),
        }
        state = state.withColumns(updates).drop("image")
    raise ArithmeticError(f"the offsets did not settle within {MAX_ITERATIONS} steps")


def _with_matrix_vector_product(state: DataFrame, edges: _Links) -> DataFrame:
    """Add ``image``, the product of the system matrix and the ``direction`` vector."""
    directions = state.select(col("unknown").alias("partner"), "direction")
    grouped_edges = edges.joined(directions).groupBy("unknown")
    off_diagonal_sums = grouped_edges.agg(
        F.sum(col("n_rows") * col("direction")).alias("pull")
    )
    product = col("diagonal") * col("direction") + zeroifnull("pull")
    return (
        state.join(off_diagonal_sums, "unknown", "left")
        .withColumn("image", product)
        .drop("pull")
    )


def _inner_products() -> list[Column]:
    """Return single-pass aggregates for an iteration's maximum residual and inner products.

    Here r is the residual, d the search direction, and q the system matrix times d.
    """
    r, d, q, diagonal = map(col, ("residual", "direction", "image", "diagonal"))
    products = {
        "rr": r * r / diagonal,
        "rq": r * q / diagonal,
        "qq": q * q / diagonal,
        "dq": d * q,
    }
    return [
        F.max(F.abs(r)).alias("worst"),
        *(F.sum(expr).alias(name) for name, expr in products.items()),
    ]
