"""Score reviews with trained trees.

The trees are broadcast and traversal is vectorized over each Arrow batch of ``counts``, so scoring
is a narrow transformation that also works on streams.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, unwrap_udt

from stargrove.trees.blocks import CountBlock, iter_chunk_slices, pieces
from stargrove.trees.model import Forest
from stargrove.trees.slot_terms import most_frequent_terms

# Round so that values differing only by floating-point summation order compare as equal.
_COMPARED_DECIMALS = 12


def with_predictions(df: DataFrame, models: Mapping[str, Forest]) -> DataFrame:
    """Replace ``counts`` with one prediction column per model; null for a model without trees."""
    models = dict(models)

    def predict(block: CountBlock) -> pa.Array:
        columns = [
            pa.array(forest.predict(block), from_pandas=True)
            for forest in models.values()
        ]
        return pa.StructArray.from_arrays(columns, list(models))

    predictions = _apply_row_udf(
        predict, ", ".join(f"`{name}` double" for name in models)
    )
    passthrough_cols = [name for name in df.columns if name != "counts"]
    return df.withColumn("predictions", predictions).select(
        *passthrough_cols, "predictions.*"
    )


def predict_by_part(
    models: Mapping[int, Mapping[str, Forest]], names: Sequence[str]
) -> Column:
    """Return a struct of predictions from the named models for each row's ``part``.

    The predictions are null if that part has no models.
    """

    def predict(vectors: pa.Array, parts: pa.Array) -> pa.Array:
        parts, columns = parts.to_numpy(), np.full((len(names), len(parts)), np.nan)
        for part in models.keys() & set(parts.tolist()):
            mask = parts == part
            blocks = [CountBlock.of(chunk) for chunk in pieces(vectors.filter(mask))]
            for column, name in zip(columns, names):
                column[mask] = np.concatenate(
                    [models[part][name].predict(block) for block in blocks]
                )
        return pa.StructArray.from_arrays(
            [pa.array(c, from_pandas=True) for c in columns], names
        )

    return_type = ", ".join(f"`{name}` double" for name in names)
    return arrow_udf(predict, return_type)(unwrap_udt("counts"), "part")


def prediction_column(forest: Forest) -> Column:
    """Return one model's prediction from ``counts``, or null if it has no trees."""
    return _apply_row_udf(
        lambda block: pa.array(forest.predict(block), from_pandas=True), "double"
    )


def predict_with_stddev(forest: Forest) -> Column:
    """Return a regression forest's ``prediction`` and its trees' standard deviation (``spread``)."""

    def compute_stats(block: CountBlock) -> pa.Array:
        values = [
            tree.value[tree.leaves(block, forest.weights), 0] for tree in forest.trees
        ]
        columns = np.mean(values, axis=0), np.std(values, axis=0).round(
            _COMPARED_DECIMALS
        )
        return pa.StructArray.from_arrays(columns, ["prediction", "spread"])

    return _apply_row_udf(compute_stats, "prediction double, spread double")


def slot_contributions(forest: Forest, top_k: int, threshold: float) -> Column:
    """Return ``slot``, ``term`` and ``contribution`` for up to ``top_k`` top contributors per row.

    Each split on a slot present in the row attributes the change in node value to that slot,
    averaged over the trees. Slots are ranked by absolute contribution, which must exceed
    ``threshold``, and ties go to the lower slot. Each slot is labeled with the most frequent of
    the row's ``terms`` that hash to it.
    """

    def explain(vectors: pa.Array, terms: pa.Array) -> pa.Array:
        slices = iter_chunk_slices(vectors)
        return pa.concat_arrays(
            [explain_block(vectors[chunk], terms[chunk]) for chunk in slices]
        )

    def explain_block(vectors: pa.Array, terms: pa.Array) -> pa.Array:
        block = CountBlock.of(vectors)
        keys = [np.empty(0, np.int64)]
        deltas = [np.empty(0)]
        for tree in forest.trees:
            for before, after, matched_rows in tree.moves(block, forest.weights):
                parent = before[matched_rows]
                child = after[matched_rows]
                keys.append(matched_rows * len(forest.weights) + tree.slot[parent])
                deltas.append(tree.value[child, 0] - tree.value[parent, 0])
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        row, slot = np.divmod(unique_keys, len(forest.weights))
        contribution = np.bincount(inverse, np.concatenate(deltas)) / max(
            len(forest.trees), 1
        )

        order = np.lexsort((-np.abs(contribution).round(_COMPARED_DECIMALS), row))
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        top = order[(rank < top_k) & (np.abs(contribution[order]) > threshold)]
        offsets = np.searchsorted(row[top], np.arange(block.size + 1))
        top_terms = most_frequent_terms(terms, row[top], slot[top], len(forest.weights))
        columns = [slot[top].astype(np.int32), top_terms, contribution[top]]
        entries = pa.StructArray.from_arrays(columns, ["slot", "term", "contribution"])
        return pa.ListArray.from_arrays(offsets, entries)

    return_type = "array<struct<slot: int, term: string, contribution: double>>"
    return arrow_udf(explain, return_type)(unwrap_udt("counts"), "terms")


def aggregate_leaf_totals(df: DataFrame, models: Mapping[str, Forest]) -> DataFrame:
    """Aggregate ``n_rows`` and ``label_sum`` by model, tree and leaf, omitting empty leaves."""
    models = dict(models)

    def aggregate_block(block: CountBlock, labels: np.ndarray) -> Iterator[dict]:
        for name, forest in models.items():
            for tree in forest.trees:
                leaves = tree.leaves(block, forest.weights)
                n_rows = np.bincount(leaves)
                nonempty_leaves = np.flatnonzero(n_rows)
                yield {
                    "model": [name] * len(nonempty_leaves),
                    "tree_no": np.full(len(nonempty_leaves), tree.tree_no, np.int32),
                    "node_no": tree.node_no[nonempty_leaves].astype(np.int32),
                    "n_rows": n_rows[nonempty_leaves],
                    "label_sum": np.bincount(leaves, labels)[nonempty_leaves],
                }

    schema = "model string, tree_no int, node_no int, n_rows bigint, label_sum double"
    return _sum_by_keys(
        _map_blocks(df, aggregate_block, schema), ["model", "tree_no", "node_no"]
    )


def sum_errors_by_forest_size(
    df: DataFrame, forest: Forest, max_depth: int
) -> DataFrame:
    """Sum the prediction errors for every prefix of the trees at every depth up to ``max_depth``."""

    def compute_errors(block: CountBlock, labels: np.ndarray) -> Iterator[dict]:
        total = np.zeros((max_depth + 1, block.size))
        for num_trees, tree in enumerate(forest.trees, 1):
            node_indices = np.zeros(total.shape, np.intp)
            for depth, step in enumerate(
                tree.pruned(max_depth).moves(block, forest.weights), 1
            ):
                node_indices[depth:] = step.after
            total += tree.value[:, 0].take(node_indices)
            error = total / num_trees - labels
            yield {
                "num_trees": np.full(len(total), num_trees, np.int32),
                "max_depth": np.arange(len(total), dtype=np.int32),
                "n_rows": np.full(len(total), block.size),
                "squared_error": np.square(error).sum(axis=1),
                "absolute_error": np.abs(error).sum(axis=1),
            }

    schema = "num_trees int, max_depth int, n_rows bigint, squared_error double, absolute_error double"
    return _sum_by_keys(
        _map_blocks(df, compute_errors, schema), ["num_trees", "max_depth"]
    )


def _apply_row_udf(
    block_fn: Callable[[CountBlock], pa.Array], return_type: str
) -> Column:
    def score_vectors(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [block_fn(CountBlock.of(chunk)) for chunk in pieces(vectors)]
        )

    return arrow_udf(score_vectors, return_type)(unwrap_udt("counts"))


def _map_blocks(
    df: DataFrame,
    block_fn: Callable[[CountBlock, np.ndarray], Iterator[dict]],
    schema: str,
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in pieces(batch)):
            block = CountBlock.of(chunk["counts"])
            labels = chunk["label"].to_numpy()
            yield from map(pa.record_batch, block_fn(block, labels))

    vectors_df = df.select("label", unwrap_udt("counts").alias("counts"))
    return vectors_df.mapInArrow(process_batches, schema)


def _sum_by_keys(partial_df: DataFrame, keys: list[str]) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in partial_df.columns if name not in keys
    ]
    return partial_df.groupBy(*keys).agg(*sum_exprs)
