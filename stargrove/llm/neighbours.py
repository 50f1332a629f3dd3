"""Approximate nearest neighbour search by cosine similarity, using a recall-calibrated k-means tree.

The top of the tree is fitted on a bounded sample, and every row is assigned to a leaf. Tasks then
fit a subtree for each oversized leaf, so the tree scales with the data. Brute-force search on a
sample of queries determines how many leaves must be probed to reach the target recall. All queries
then traverse the tree in best-bin-first order and are routed to the rows in their probed leaves.

Leaves are concatenated and split into equal-sized tiles. This spreads a skewed leaf across many
tasks, and a query that probes many small leaves in one tile is sent to that tile only once.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stargrove.functions.draws import uniform
from stargrove.functions.numbers import is_finite
from stargrove.llm.batches import lengths_to_offsets
from stargrove.llm.cosine import Matches, Vectors, find_top_k
from stargrove.llm.kmeans_tree import KMeansTree
from stargrove.operators.joins import skew_aware_join
from stargrove.operators.ranking import top_n_per_group
from stargrove.operators.skew import get_core_count, get_shuffle_partitions
from stargrove.runtime.bounded import collect_at_most
from stargrove.runtime.storage import scratch_table

logger = logging.getLogger(__name__)

# Size limits (vectors x dimensions) for a sample, all subtree centroids, and one side of a tile.
MAX_SAMPLE_VALUES = 2**24
MAX_SUBTREE_VALUES = 2**23
MOST_TILE_VALUES = 2**21

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SUBTREE_SCHEMA = "leaf bigint, centres binary, child_counts array<bigint>"
_PROBES_PER_BATCH = 2**20


@dataclass(frozen=True)
class SearchConfig:
    """The number of neighbours, target recall and tree parameters.

    The tree is fitted on at most ``sample_rows`` rows, with about ``leaf_rows`` of them per leaf.
    A leaf assigned more than ``crowded_rows`` rows gets a subtree, fitted on its own sample with
    the same size limit. At most ``calibration_queries`` queries are answered by brute force.
    """

    k: int = 5
    recall: float = 0.95
    branching: int = 16
    leaf_rows: int = 64
    sample_rows: int = 32768
    calibration_queries: int = 400
    seed: int = 42
    crowded_rows: int = 2048


class Calibration(NamedTuple):
    """The number of leaves to probe per query, the total leaf count and the measured recall."""

    visits: int
    leaves: int
    recall: float


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, settings: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the approximate k nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id``, the
    exact cosine ``score``, and the recall measured during calibration as ``calibrated_recall``.
    Rows with the query's own id are excluded, and ties go to the smaller id.

    A row is skipped if its id is null, or its vector is null, empty, all zeros or contains a null
    or non-finite value. Short vectors are zero-padded. Duplicate candidate ids keep their best
    score, and duplicate query ids keep their smallest vector. Other columns are ignored. The result
    is empty if there are no queries or no candidates.
    """
    rows = scratch_table(_filter_valid_vectors(rows))
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    queries = scratch_table(queries)
    dimensions = rows.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 1
    index = TreeIndex(rows, dimensions, settings)
    calibration = index.calibrate(queries)
    logger.info("visiting %d of %d leaves gives a recall of %.3f", *calibration)
    neighbours = index.search(queries, calibration.visits)
    return neighbours.withColumn("calibrated_recall", lit(calibration.recall))


class TreeIndex:
    """A k-means tree index over valid vectors, each stored with its assigned ``leaf``."""

    def __init__(
        self, rows: DataFrame, dimensions: int, settings: SearchConfig
    ) -> None:
        self.dimensions = dimensions
        self.settings = settings
        sample = self._sample(rows, settings.sample_rows).units()
        base_tree = KMeansTree.fit(
            sample, settings.branching, settings.leaf_rows, settings.seed
        )
        self._file(rows, base_tree)
        if self.leaf_sizes.max() > settings.crowded_rows and (
            subtrees := self._subtrees()
        ):
            self._file(rows, base_tree.grafted(subtrees))

    def calibrate(self, queries: DataFrame) -> Calibration:
        """Increase the probe count until recall minus two standard errors reaches the target."""
        sample = self._sample(queries, self.settings.calibration_queries)
        ground_truth = self._true_leaves(sample)
        required_visits = []
        for query_id, query in zip(sample.ids.tolist(), sample.units()):
            required_visits.extend(
                _count_probes_to_reach(
                    ground_truth.get(query_id, []), self.tree.best_bins(query)
                )
            )

        visits, num_leaves = 1, self.tree.leaf_count
        while visits < num_leaves and required_visits:
            recall = float(np.mean(np.array(required_visits) <= visits))
            if (
                recall - 2 * math.sqrt(recall * (1 - recall) / len(required_visits))
                >= self.settings.recall
            ):
                return Calibration(visits, num_leaves, recall)
            visits = math.ceil(1.05 * visits)
        return Calibration(num_leaves, num_leaves, 1.0)

    def search(self, queries: DataFrame, visits: int) -> DataFrame:
        """Return each valid query's ranked nearest neighbours from its first ``visits`` leaves."""
        spark = queries.sparkSession
        dimensions = self.dimensions
        k = self.settings.k
        max_rows = max(MOST_TILE_VALUES // max(dimensions, 128), 1)
        tile_rows = min(
            max_rows, int(self.leaf_sizes.sum()) // get_core_count(spark) + 1
        )
        probes = scratch_table(self._probes(queries, visits, tile_rows))

        # Salt each tile's queries into bounded groups and replicate its rows to every group.
        group_counts = probes.groupBy("tile").agg(
            ceil(count("*") / max_rows).alias("groups")
        )
        group_counts = scratch_table(group_counts)
        tiled = self._tiled(tile_rows)
        salt = pmod(xxhash64("vec_id"), col("groups")).alias("group")
        all_salts = explode(sequence(lit(0), col("groups") - 1)).alias("group")
        salted_queries = skew_aware_join(probes, group_counts, ["tile"]).select(
            *probes.columns, salt
        )
        replicated_rows = skew_aware_join(tiled, group_counts, ["tile"]).select(
            *tiled.columns, all_salts
        )

        def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            return _search_tile(query_table, candidate_table, dimensions, k).to_arrow()

        tiles = salted_queries.groupBy("tile", "group").cogroup(
            replicated_rows.groupBy("tile", "group")
        )
        return _rank_top_k(tiles.applyInArrow(search_tile, _MATCH_SCHEMA), k)

    def _file(self, rows: DataFrame, tree: KMeansTree) -> None:
        """Assign every row to a leaf, materialize the result and count the rows per leaf."""
        self.tree, self.rows = tree, scratch_table(
            _with_leaf(rows, tree, self.dimensions)
        )
        leaf_counts = collect_at_most(
            self.rows.groupBy("leaf").count(), tree.leaf_count, "leaves"
        )
        self.leaf_sizes = np.zeros(len(tree.children), np.int64)
        self.leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts[
            "count"
        ].to_numpy()

    def _subtrees(self) -> dict[int, KMeansTree]:
        """Fit a subtree for each splittable oversized leaf, dividing the node budget by leaf size."""
        dimensions = self.dimensions
        settings = self.settings
        leaf_sizes = self.leaf_sizes
        rows_per_node = int(leaf_sizes.sum()) * dimensions / MAX_SUBTREE_VALUES
        # Raise the target leaf size if the node budget would run out, so branches split evenly.
        target_leaf_size = max(settings.crowded_rows, 3 * rows_per_node)
        max_sample_rows = min(settings.sample_rows, MAX_SAMPLE_VALUES // dimensions)
        fraction = least(
            lit(settings.leaf_rows / target_leaf_size),
            max_sample_rows / col("leaf_size"),
        )

        def fit_subtree(rows: pa.Table) -> pa.Table:
            leaf = rows["leaf"][0].as_py()
            sample = Vectors.of(rows.sort_by("draw"), dimensions)
            tree_params = (settings.branching, settings.leaf_rows, settings.seed)
            tree = KMeansTree.fit(
                sample.units(), *tree_params, leaf_sizes[leaf] / rows_per_node
            )
            nodes = {
                "centres": tree.centres.tobytes(),
                "child_counts": [*map(len, tree.children)],
            }
            return pa.Table.from_pylist([{"leaf": leaf, **nodes}])

        subtrees = (
            self.rows.join(self._stretches(), "leaf")
            .withColumn("draw", uniform(settings.seed, "vec_id", "embedding"))
            .filter(
                when(col("leaf_size") > settings.crowded_rows, col("draw") < fraction)
            )
            .select("leaf", "draw", "vec_id", "embedding")
            # Duplicate rows get the same random value and would otherwise all be sampled together.
            .distinct()
            .repartition(get_shuffle_partitions(self.rows.sparkSession), "leaf")
            .groupBy("leaf")
            .applyInArrow(fit_subtree, _SUBTREE_SCHEMA)
            .filter(F.size("child_counts") > 1)
        )
        columns = (
            collect_at_most(subtrees, self.tree.leaf_count, "subtrees")
            .to_pydict()
            .values()
        )
        return {
            leaf: KMeansTree.from_levels(
                np.frombuffer(centroids).reshape(-1, dimensions), child_counts
            )
            for leaf, centroids, child_counts in zip(*columns)
        }

    def _sample(self, rows: DataFrame, size: int) -> Vectors:
        size = max(min(size, MAX_SAMPLE_VALUES // self.dimensions), 1)
        randomized = rows.withColumn(
            "draw", uniform(self.settings.seed, "vec_id", "embedding")
        )
        candidates = randomized.filter(col("draw") * rows.count() < 1.2 * size + 30)
        table = collect_at_most(
            candidates.orderBy("draw").limit(size), size, "sampled vectors"
        )
        return Vectors.of(table.sort_by("draw"), self.dimensions)

    def _true_leaves(self, queries: Vectors) -> dict[int, list[int]]:
        """Return the leaves containing each query's exact neighbours, using a single full scan."""
        dimensions, k = self.dimensions, self.settings.k

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = Matches.best_of(
                    find_top_k(queries, Vectors.of(batch, dimensions), k), k
                )
                leaf_by_id = dict(
                    zip(batch["vec_id"].to_pylist(), batch["leaf"].to_pylist())
                )
                leaves = pa.array(
                    map(leaf_by_id.get, matches.vec_id.tolist()), pa.int32()
                )
                yield from matches.to_arrow().append_column("leaf", leaves).to_batches()

        candidates = self.rows.mapInArrow(
            brute_force_search, f"{_MATCH_SCHEMA}, leaf int"
        )
        top_k = top_n_per_group(candidates, ["query_id"], _nearest_first(), k)
        leaves = top_k.groupBy("query_id").agg(collect_list("leaf").alias("leaves"))
        return dict(
            zip(
                *collect_at_most(leaves, len(queries.ids), "queries")
                .to_pydict()
                .values()
            )
        )

    def _stretches(self) -> DataFrame:
        """Return a broadcast lookup of each leaf's size and offset in the concatenated leaves."""
        columns = {
            "leaf": np.arange(len(self.leaf_sizes), dtype=np.int32),
            "leaf_start": lengths_to_offsets(self.leaf_sizes)[:-1],
            "leaf_size": self.leaf_sizes,
        }
        return broadcast(self.rows.sparkSession.createDataFrame(pa.table(columns)))

    def _tiled(self, tile_rows: int) -> DataFrame:
        """Assign each row a ``tile`` by hashing its id to an offset within its leaf's range."""
        offset = col("leaf_start") + pmod(xxhash64("vec_id"), col("leaf_size"))
        tile = floor(offset / tile_rows).alias("tile")
        return self.rows.join(self._stretches(), "leaf").select(
            *self.rows.columns, tile
        )

    def _probes(self, queries: DataFrame, visits: int, tile_rows: int) -> DataFrame:
        """Return one row per query and probed ``tile``, with the ``leaves`` to search in that tile.

        Traversal continues past ``visits`` leaves until there are enough candidates for k results.
        """
        tree = self.tree
        dimensions = self.dimensions
        k = self.settings.k
        offsets = lengths_to_offsets(self.leaf_sizes).tolist()

        def route_query(query: np.ndarray) -> list[tuple[int, list[int]]]:
            leaves_by_tile, num_candidates = {}, 0
            for num_visited, leaf in enumerate(tree.best_bins(query)):
                if num_visited >= visits and num_candidates > k:
                    break
                num_candidates += offsets[leaf + 1] - offsets[leaf]
                for tile in range(
                    offsets[leaf] // tile_rows, -(-offsets[leaf + 1] // tile_rows)
                ):
                    leaves_by_tile.setdefault(tile, []).append(leaf)
            return list(leaves_by_tile.items())

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk_size = max(
                _PROBES_PER_BATCH // (visits + offsets[-1] // tile_rows), 1
            )
            for batch in batches:
                for chunk in (
                    batch.slice(start, chunk_size)
                    for start in range(0, len(batch), chunk_size)
                ):
                    routes = map(route_query, Vectors.of(chunk, dimensions).units())
                    routes = pa.array(routes, pa.map_(pa.int64(), pa.list_(pa.int32())))
                    yield chunk.append_column("route", routes)

        schema = f"{queries.schema.toDDL()}, route map<bigint, array<int>>"
        routed_queries = queries.mapInArrow(route_batches, schema)
        return routed_queries.select(
            *queries.columns, explode("route").alias("tile", "leaves")
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    vectors = rows.select(col("vec_id").cast("bigint"), "embedding")
    return vectors.filter(isnotnull("vec_id") & is_valid)


def _with_leaf(rows: DataFrame, tree: KMeansTree, dimensions: int) -> DataFrame:
    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaves_of(Vectors.of(batch, dimensions).units())
            yield batch.append_column("leaf", pa.array(leaves))

    return rows.mapInArrow(assign_leaves, f"{rows.schema.toDDL()}, leaf int")


def _count_probes_to_reach(
    target_leaves: list[int], traversal: Iterator[int]
) -> list[int]:
    """Return the number of probes needed to reach each target leaf, stopping once all are found."""
    probes_by_leaf, remaining = {}, set(target_leaves)
    while remaining:
        leaf = next(traversal)
        probes_by_leaf[leaf] = len(probes_by_leaf) + 1
        remaining.discard(leaf)
    return [probes_by_leaf[leaf] for leaf in target_leaves]


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, dimensions: int, k: int
) -> Matches:
    """Find a tile's top-k matches, scoring each leaf only against the queries that probe it."""
    queries = Vectors.of(query_table, dimensions)
    candidates = Vectors.of(candidate_table, dimensions)
    routes = query_table["leaves"].combine_chunks()
    candidate_leaves = candidate_table["leaf"].to_numpy()
    query_indices = routes.value_parent_indices().to_numpy()
    probed_leaves = routes.flatten().to_numpy()
    matches = []
    for leaf in np.intersect1d(candidate_leaves, probed_leaves):
        leaf_queries = queries.take(query_indices[probed_leaves == leaf])
        matches.extend(
            find_top_k(leaf_queries, candidates.take(candidate_leaves == leaf), k)
        )
        if sum(len(chunk.score) for chunk in matches) > _PROBES_PER_BATCH:
            matches = [Matches.best_of(matches, k)]
    return Matches.best_of(matches, k)


def _nearest_first() -> list[Column | str]:
    return [desc("score"), "vec_id"]


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k = top_n_per_group(deduplicated, ["query_id"], _nearest_first(), k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")
