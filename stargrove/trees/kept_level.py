"""Storage for one tree level's histograms, used for histogram subtraction at the next level."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from stargrove.trees.histograms import Frontier


class _LevelPass(NamedTuple):
    table: DataFrame
    trees: list[tuple[str, int]]
    bands: int


class LevelHistogramStore:
    """Stores a level's reduced histograms as one Parquet table per pass."""

    def __init__(self, folder: str) -> None:
        self._folder = folder
        self._passes: list[_LevelPass] = []
        self._nodes: dict[tuple[str, int], np.ndarray] = {}

    def store(
        self, reduced_df: DataFrame, frontiers: Sequence[Frontier], num_bands: int
    ) -> DataFrame:
        """Write a pass's rows, one per ``frontier`` and ``band``, to Parquet and read them back."""
        path = f"{self._folder}/pass-{len(self._passes)}"
        reduced_df.write.parquet(path)
        stored_df = reduced_df.sparkSession.read.schema(reduced_df.schema).parquet(path)
        self._passes.append(
            _LevelPass(
                stored_df, [frontier.tree_key for frontier in frontiers], num_bands
            )
        )
        self._nodes |= {
            frontier.tree_key: frontier.node_no
            for frontier in frontiers
            if frontier.every_slot
        }
        return stored_df

    def parents_of(self, frontier: Frontier) -> np.ndarray | None:
        """Return this level's nodes for the frontier's tree, or None if no histogram was stored."""
        return self._nodes.get(frontier.tree_key)

    def rows_for(
        self, frontiers: Sequence[Frontier], num_bands: int
    ) -> Iterator[DataFrame]:
        """Yield stored rows remapped to their child ``frontier`` and each overlapping ``band``."""
        child_idx_by_tree = {
            frontier.tree_key: i
            for i, frontier in enumerate(frontiers)
            if frontier.parents is not None
        }
        for stored_df, tree_keys, num_stored_bands in self._passes:
            if child_idx_by_tree.keys().isdisjoint(tree_keys):
                continue
            child_idx_sql = ", ".join(
                str(child_idx_by_tree.get(tree_key, -1)) for tree_key in tree_keys
            )
            first_band = f"band * {num_bands} DIV {num_stored_bands}"
            last_band = f"((band + 1) * {num_bands} - 1) DIV {num_stored_bands}"
            yield (
                stored_df.withColumn(
                    "frontier", expr(f"array({child_idx_sql})[int(frontier)]")
                )
                .filter(col("frontier") >= 0)
                .withColumn(
                    "band", explode(expr(f"sequence({first_band}, {last_band})"))
                )
            )
