"""Train models with MLlib's built-in estimators, for teams that require them.

The results are ordinary :class:`Forest` objects, so scoring, saving and explaining work the same.
Time and memory grow with the number of features, and a forest depends on the input partitioning.
"""

import math
import time
from collections import defaultdict
from collections.abc import Iterator, Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from stargrove.functions.stars import LOWEST, STARS, is_whole_star
from stargrove.operators.features import with_tfidf
from stargrove.runtime.storage import create_scratch_folder
from stargrove.trees.model import MOST_NODES, FitResult, Forest, Node, Tree
from stargrove.trees.spec import ModelSpec

# MLlib caches one integer per row and slot, and each task scans its whole partition on every pass.
DENSE_BYTES_PER_TASK = 256 * 2**20

_BYTES_PER_SLOT = 4


def fit_with_mllib(
    rows: DataFrame, specs: Mapping[str, ModelSpec]
) -> dict[str, FitResult]:
    """Train the named models sequentially. Accepts the same input as ``fit_sparse``."""
    results = {}
    for name, spec in specs.items():
        start_time = time.monotonic()
        train_df = _prepare_examples(rows, spec)
        trees = []
        if not train_df.isEmpty():
            model = _estimator(spec).fit(
                with_tfidf(_repartition_if_oversized(train_df, spec), spec.weights)
            )
            trees = _extract_trees(rows.sparkSession, model, spec)
        results[name] = FitResult(
            Forest(trees, spec.weights), time.monotonic() - start_time
        )
    return results


def _prepare_examples(rows: DataFrame, spec: ModelSpec) -> DataFrame:
    if spec.parts is not None:
        rows = rows.filter(col("part").isin(*spec.parts))
    if spec.class_weights is not None:
        class_idx = col("label").cast("int") - LOWEST
        weight = lit([spec.class_weights.get(star, 0.0) for star in STARS])[class_idx]
        rows = rows.filter(is_whole_star("label")).withColumns(
            {"weight": weight, "label": class_idx}
        )
    return rows


def _repartition_if_oversized(rows: DataFrame, spec: ModelSpec) -> DataFrame:
    """Repartition if MLlib's dense copy of any partition would exceed the per-task memory budget."""
    partition_sizes = rows.groupBy(spark_partition_id()).count()
    total_rows, largest_size = partition_sizes.agg(
        F.sum("count"), F.max("count")
    ).first()
    row_limit = max(DENSE_BYTES_PER_TASK // (_BYTES_PER_SLOT * len(spec.weights)), 1)
    if largest_size <= row_limit:
        return rows
    # Sort because bootstrap samples depend on row order, which is nondeterministic after a shuffle.
    return rows.repartition(math.ceil(total_rows / row_limit)).sortWithinPartitions(
        "row_key"
    )


def _estimator(spec: ModelSpec) -> Estimator:
    params = {"maxDepth": spec.settings.max_depth, "seed": spec.settings.seed}
    tree_cls = DecisionTreeRegressor
    forest_cls = RandomForestRegressor
    if spec.class_weights is not None:
        tree_cls = DecisionTreeClassifier
        forest_cls = RandomForestClassifier
        params["weightCol"] = "weight"
    if spec.random_forest:
        return forest_cls(numTrees=spec.settings.num_trees, **params)
    return tree_cls(**params)


def _extract_trees(spark: SparkSession, model: Model, spec: ModelSpec) -> list[Tree]:
    """Save the model and read its nodes back, as MLlib has no other public way to list them."""
    path = f"{create_scratch_folder(spark, 'mllib')}/model"
    model.save(path)
    nodes_df = spark.read.parquet(f"{path}/data")
    columns = ["treeID", "nodeData"] if spec.random_forest else [lit(0), struct("*")]
    if nodes_df.count() > MOST_NODES:
        raise ValueError(
            f"the model exceeds {MOST_NODES:,} nodes; lower maxDepth or numTrees"
        )
    nodes_by_tree = defaultdict(dict)
    for tree_no, node in nodes_df.select(*columns).collect():
        nodes_by_tree[tree_no][node.id] = node
    return [
        Tree.of(no, _nodes(nodes, 0, 1, spec))
        for no, nodes in sorted(nodes_by_tree.items())
    ]


def _nodes(
    nodes_by_id: Mapping[int, Row], node_id: int, node_no: int, spec: ModelSpec
) -> Iterator[Node]:
    node = nodes_by_id[node_id]
    value = [node.prediction]
    if spec.class_weights is not None:
        probabilities = [
            weight / sum(node.impurityStats) for weight in node.impurityStats
        ]
        value = probabilities + [0.0] * (len(STARS) - len(probabilities))
    if node.leftChild < 0:
        yield Node(node_no, value)
        return
    threshold = node.split.leftCategoriesOrThreshold[0]
    yield Node(
        node_no, value, node.split.featureIndex, threshold, node.gain * node.rawCount
    )
    yield from _nodes(nodes_by_id, node.leftChild, 2 * node_no, spec)
    yield from _nodes(nodes_by_id, node.rightChild, 2 * node_no + 1, spec)
