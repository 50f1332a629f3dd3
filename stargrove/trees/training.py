"""Level-wise tree training, with one aggregation over the cached reviews per level.

Each task sums labels by node, feature slot and term count. These partial histograms are shuffled
by tree and slot band, and only each node's best split is collected. All trees in a fit share these
passes. On large inputs, histograms are persisted for one level, so only the smaller child of each
split is aggregated and its sibling is derived by histogram subtraction.

MLlib's learners work the same way but first densify every row to one integer per slot, which is
32 KB for a 300-byte review at 8,192 slots. Here the cost scales with the terms in each review.
"""

import math
import time
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    unwrap_udt,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stargrove.operators.skew import get_core_count
from stargrove.runtime.session import session_settings
from stargrove.runtime.storage import get_shared_folder, staging_folder
from stargrove.trees.growth import ForestBuilder
from stargrove.trees.histograms import (
    Frontier,
    Histogram,
    HistogramAccumulator,
    find_best_splits,
    filter_sampled_cells,
    compute_partial_histograms,
    add_siblings_by_subtraction,
)
from stargrove.trees.kept_level import LevelHistogramStore
from stargrove.trees.model import LEAF, FitResult, Forest
from stargrove.trees.packing import (
    BLOCK_SCHEMA,
    BYTES_PER_ENTRY,
    HISTOGRAM_PARTS,
    HISTOGRAM_SCHEMA,
    slice_histogram_band,
    pack_histogram_bands,
    pack_blocks,
    pack_histogram,
    unpack_histogram_bands,
    unpack_blocks,
    replace_block_labels,
)
from stargrove.trees.spec import ModelSpec

# Maximum number of input partitions that a task aggregates before the shuffle.
PARTITIONS_PER_TASK = 16
# Repartition blocks if a task exceeds the mean load by both this fraction and this many entries.
UNEVEN_FROM_PART = 0.15
UNEVEN_FROM_ENTRIES = 2**22
# A level whose histograms would not fit in task memory is processed in multiple passes.
CELLS_PER_PASS = 16_000_000
# Use one reducer per core, and add more if each would receive more than this many bytes.
BYTES_PER_REDUCER = 2**30
# Histograms get denser as the input grows, so reduce them in bands of about this many cells.
CELLS_PER_BAND = 2**18
# Minimum nonzero entries scanned per task, in total and per slot, to justify persisting histograms.
KEEP_FROM_VISITS = 2**25
KEEP_FROM_ENTRIES_PER_SLOT = 256

_BYTES_PER_CELL = 10
_COUNTS_PER_SLOT = 4
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33
# Each block or histogram is one large row, so limit Arrow batches by bytes rather than row count.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}
_VALUES_TYPE = pa.list_(pa.float64())
_SPLIT_TYPE = pa.struct(
    {
        "node_no": pa.int64(),
        "weight": pa.float64(),
        "value": _VALUES_TYPE,
        "gain": pa.float32(),
        "slot": pa.int64(),
        "threshold": pa.float64(),
        "left": _VALUES_TYPE,
        "right": _VALUES_TYPE,
        "right_is_larger": pa.bool_(),
    }
)
_REDUCED_SCHEMA = pa.schema(
    {"frontier": pa.int64(), "band": pa.int64(), "splits": pa.list_(_SPLIT_TYPE)}
    | dict.fromkeys(HISTOGRAM_PARTS, pa.binary())
)


def fit_sparse(rows: DataFrame, specs: Mapping[str, ModelSpec]) -> dict[str, FitResult]:
    """Train the named models sequentially and time each fit; see :func:`training_set`."""
    results = {}
    with training_set(rows) as dataset:
        for name, spec in specs.items():
            start = time.monotonic()
            results[name] = FitResult(
                dataset.fit({name: spec})[name], time.monotonic() - start
            )
    return results


@contextmanager
def training_set(rows: DataFrame) -> Iterator["TrainingSet"]:
    """Cache rows with ``row_key``, ``label``, ``counts`` and optionally ``part`` for training.

    Bootstrap sampling is deterministic per row key, so the models are independent of partitioning
    and row order, and blocks can be safely recomputed after an executor is lost.
    """
    num_partitions = rows.rdd.getNumPartitions()
    num_cores = get_core_count(rows.sparkSession)
    num_waves = math.ceil(num_partitions / (PARTITIONS_PER_TASK * num_cores))
    num_tasks = max(min(num_partitions, num_waves * num_cores), 1)
    part_col = col("part") if "part" in rows.columns else lit(0)
    blocks = (
        rows.select(
            xxhash64("row_key").alias("row_keys"),
            col("label").cast("double").alias("labels"),
            part_col.cast("int").alias("parts"),
            unwrap_udt("counts").alias("counts"),
        )
        .coalesce(num_tasks)
        .mapInArrow(pack_blocks, BLOCK_SCHEMA)
    )
    with session_settings(rows.sparkSession, _SMALL_BATCH_CONF), ExitStack() as cleanup:
        cleanup.callback(blocks.unpersist)
        total_entries, max_entries = _materialize_cache(blocks)
        mean_entries = total_entries / max(num_tasks, num_cores)
        if max_entries - mean_entries > max(
            UNEVEN_FROM_PART * mean_entries, UNEVEN_FROM_ENTRIES
        ):
            skewed_blocks, num_tasks = blocks, max(num_tasks, num_cores)
            blocks = _repartition_round_robin(skewed_blocks, num_tasks)
            cleanup.callback(blocks.unpersist)
            _materialize_cache(blocks)
            skewed_blocks.unpersist()
        yield TrainingSet(blocks, total_entries / num_tasks, num_tasks)


def _materialize_cache(blocks: DataFrame) -> tuple[float, float]:
    """Cache the blocks and return the nonzero entry count overall and in the largest partition."""
    partition_sizes_df = (
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        .groupBy(spark_partition_id())
        .agg((F.sum(length("rows")) / BYTES_PER_ENTRY).alias("entries"))
    )
    return partition_sizes_df.agg(
        zeroifnull(F.sum("entries")), zeroifnull(F.max("entries"))
    ).first()


def _repartition_round_robin(blocks: DataFrame, tasks: int) -> DataFrame:
    """Distribute each partition's blocks round-robin, as every pass waits for its slowest task."""
    position = (
        spark_partition_id() + monotonically_increasing_id() % _ROWS_PER_PARTITION
    )
    assigned_df = blocks.withColumn("task", (position % tasks).cast("int"))
    return assigned_df.repartitionById(tasks, "task").drop("task")


@dataclass(frozen=True)
class TrainingSet:
    """Cached review blocks, with the mean number of nonzero entries per task and the task count."""

    blocks: DataFrame
    entries_per_task: float
    tasks: int

    def fit(self, specs: Mapping[str, ModelSpec]) -> dict[str, Forest]:
        """Train the models together, sharing passes over the data."""
        builder = ForestBuilder(specs)
        spark = self.blocks.sparkSession
        with staging_folder(spark, get_shared_folder(spark)) as folder:
            level_store = LevelHistogramStore(folder)
            while level := builder.take_frontiers():
                parent_store, level_store = level_store, LevelHistogramStore(
                    f"{folder}/depth-{level[0].tree.depth}"
                )
                for frontiers in self._passes(list(self._planned(level, parent_store))):
                    for split in self._find_splits(
                        frontiers, parent_store, level_store
                    ):
                        builder.apply(frontiers[split.frontier], split)
        return {name: builder.forest(name) for name in specs}

    @contextmanager
    def errors_of(self, forest: Forest) -> Iterator["TrainingSet"]:
        """Yield a cached training set whose labels are the residuals of a regression forest."""

        def compute_residuals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in unpack_blocks(batches):
                yield replace_block_labels(
                    block, block.labels - forest.predict(block.counts)
                )

        blocks = self.blocks.mapInArrow(compute_residuals, BLOCK_SCHEMA)
        try:
            yield replace(
                self, blocks=blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            )
        finally:
            blocks.unpersist()

    def out_of_bag(self, spec: ModelSpec, forest: Forest) -> DataFrame:
        """Return each row's ``label`` and mean ``prediction`` from trees that did not sample it."""

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in unpack_blocks(batches):
                sums, tree_counts = np.zeros((2, block.counts.size))
                for tree in forest.trees:
                    oob_mask = (
                        spec.times_drawn(tree.tree_no, block.row_keys, block.parts) == 0
                    )
                    sums += (
                        oob_mask
                        * tree.value[tree.leaves(block.counts, forest.weights), 0]
                    )
                    tree_counts += oob_mask
                predictions = pa.array(
                    sums / np.maximum(tree_counts, 1), mask=tree_counts == 0
                )
                yield pa.record_batch(
                    {"label": block.labels, "prediction": predictions}
                )

        return self.blocks.mapInArrow(predict, "label double, prediction double")

    def reducers(self, cells_per_task: float) -> int:
        """Return the number of reduce tasks used to merge the histograms of a pass."""
        reducers_by_size = math.ceil(
            self.tasks * cells_per_task * _BYTES_PER_CELL / BYTES_PER_REDUCER
        )
        return max(
            min(self.tasks, get_core_count(self.blocks.sparkSession)), reducers_by_size
        )

    def bands(self, frontiers: Sequence[Frontier], reducers: int) -> int:
        """Return the number of slot bands needed to use all reducers and limit their memory use."""
        max_cells = max(self._cells(frontier, self.tasks) for frontier in frontiers)
        return math.ceil(max(reducers / len(frontiers), max_cells / CELLS_PER_BAND))

    def _planned(
        self, level: Sequence[Frontier], parent_store: LevelHistogramStore
    ) -> Iterator[Frontier]:
        """Yield the frontiers, enabling full histograms and subtraction where that is cheaper."""
        frontiers_per_tree = Counter(frontier.tree_key for frontier in level)
        for frontier in level:
            spec = frontier.spec
            parents = parent_store.parents_of(frontier)
            use_subtraction = (
                self.entries_per_task * len(level) >= KEEP_FROM_VISITS
                and self.entries_per_task
                >= KEEP_FROM_ENTRIES_PER_SLOT * len(spec.weights)
                and 3 * spec.slots_per_split() >= np.count_nonzero(spec.weights)
                and frontiers_per_tree[frontier.tree_key] == 1
                and (parents is not None or _can_split_children(frontier))
            )
            yield (
                frontier._replace(every_slot=True, parents=parents)
                if use_subtraction
                else frontier
            )

    def _passes(self, level: Sequence[Frontier]) -> Iterable[list[Frontier]]:
        """Group the frontiers into passes whose estimated histogram size fits in task memory."""
        passes, total_cells = defaultdict(list), 0.0
        for frontier in level:
            passes[total_cells // CELLS_PER_PASS].append(frontier)
            total_cells += self._cells(frontier)
        return passes.values()

    def _cells(self, frontier: Frontier, tasks: int = 1) -> float:
        """Estimate the cell count of a frontier's histogram merged across ``tasks`` tasks."""
        entries_per_slot = tasks * self.entries_per_task / len(frontier.spec.weights)
        cells_per_slot = min(len(frontier.node_no) * _COUNTS_PER_SLOT, entries_per_slot)
        return frontier.spec.slots_per_split() * cells_per_slot

    def _find_splits(
        self,
        frontiers: Sequence[Frontier],
        parent_store: LevelHistogramStore,
        level_store: LevelHistogramStore,
    ) -> Iterable[Row]:
        """Find the best split for every frontier node in a single pass over the blocks."""
        num_reducers = self.reducers(sum(map(self._cells, frontiers)))
        num_bands = self.bands(frontiers, num_reducers)

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for frontier_idx, partial in compute_partial_histograms(
                unpack_blocks(batches), frontiers
            ):
                yield from pack_histogram_bands(
                    frontier_idx, frontiers[frontier_idx], partial, num_bands
                )

        def find_band_splits(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            _, frontier_idx, band = (scalar.as_py() for scalar in key)
            frontier = frontiers[frontier_idx]
            histogram = _reduce_histogram_band(batches, frontier, band, num_bands)
            sampled = (
                filter_sampled_cells(histogram, frontier)
                if frontier.every_slot
                else histogram
            )
            columns = {
                "node_no": frontier.node_no,
                **find_best_splits(sampled, frontier.spec),
            }
            # Band 0 emits every node; other bands emit only the nodes they can split.
            emit_mask = (columns["slot"] != LEAF) | (band == 0)
            splits = list(
                zip(*(columns[field.name][emit_mask].tolist() for field in _SPLIT_TYPE))
            )
            row = {"frontier": frontier_idx, "band": band, "splits": splits}
            if frontier.every_slot and _can_split_children(frontier):
                row |= pack_histogram(histogram)
            yield pa.RecordBatch.from_pylist([row], _REDUCED_SCHEMA)

        histograms_df = self.blocks.mapInArrow(build_histograms, HISTOGRAM_SCHEMA)
        histograms_df = histograms_df.withColumn("of_parents", lit(False))
        for parent_df in parent_store.rows_for(frontiers, num_bands):
            histograms_df = histograms_df.unionByName(
                parent_df.drop("splits").withColumn("of_parents", lit(True))
            )
        # Assign round-robin: hash partitioning so few groups would leave a third of reducers idle.
        reducer_id = ((col("frontier") * num_bands + col("band")) % num_reducers).cast(
            "int"
        )
        reduced_df = (
            histograms_df.withColumn("reducer", reducer_id)
            .repartitionById(num_reducers, "reducer")
            .groupBy("reducer", "frontier", "band")
            .applyInArrow(find_band_splits, from_arrow_schema(_REDUCED_SCHEMA))
        )
        if any(
            frontier.every_slot and _can_split_children(frontier)
            for frontier in frontiers
        ):
            reduced_df = level_store.store(reduced_df, frontiers, num_bands)
        candidates = reduced_df.select("frontier", inline("splits")).collect()
        splits_by_gain = sorted(candidates, key=lambda split: (split.gain, -split.slot))
        return {
            (split.frontier, split.node_no): split for split in splits_by_gain
        }.values()


def _can_split_children(frontier: Frontier) -> bool:
    """Return whether ``max_depth`` allows splitting the children of the frontier's nodes."""
    return frontier.tree.depth + 1 < frontier.spec.settings.max_depth


def _reduce_histogram_band(
    batches: Iterator[pa.RecordBatch], frontier: Frontier, band: int, num_bands: int
) -> Histogram:
    """Merge one band's partial histograms, deriving siblings from parent histograms if present."""
    partial_acc = HistogramAccumulator()
    parent_acc = HistogramAccumulator()
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        if row["of_parents"][0].as_py():
            (histogram,) = unpack_histogram_bands([row], len(frontier.parents))
            parent_acc.add(
                slice_histogram_band(
                    histogram, len(frontier.spec.weights), band, num_bands
                )
            )
        else:
            partial_acc.add(*unpack_histogram_bands([row], len(frontier.node_no)))
    if frontier.parents is None:
        return partial_acc.total()
    return add_siblings_by_subtraction(
        partial_acc.total(), parent_acc.total(), frontier
    )
