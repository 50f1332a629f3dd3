"""Nested subsets of the input, for running the training job at increasing sizes."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stargrove.operators.ranking import nth_smallest
from stargrove.runtime.storage import exists
from stargrove.sources.reports import replace_folder
from stargrove.sources.review_lines import read_lines

logger = logging.getLogger(__name__)

DEFAULT_SUBSET_SIZES = (1_000, 10_000, 100_000, 1_000_000)


class Subset(NamedTuple):
    """The first ``size`` lines. ``last_line_no`` is None if the input has fewer lines."""

    size: int
    last_line_no: int | None

    @property
    def name(self) -> str:
        """The subset's directory name, e.g. ``reviews_10k`` for 10,000 lines."""
        for unit, suffix in ((1_000_000, "m"), (1_000, "k")):
            if self.size % unit == 0:
                return f"reviews_{self.size // unit}{suffix}"
        return f"reviews_{self.size}"

    def holds_line(self) -> Column:
        """Return a filter for this subset of ``review_lines`` that supports predicate pushdown."""
        return (
            lit(True)
            if self.last_line_no is None
            else col("line_no") <= self.last_line_no
        )


def plan_subsets(
    lines: DataFrame, sizes: Sequence[int] = DEFAULT_SUBSET_SIZES
) -> list[Subset]:
    """Compute each subset's upper bound in ascending size order, reading only line numbers."""
    sizes = sorted(sizes)
    return list(map(Subset, sizes, nth_smallest(lines, "line_no", sizes)))


def write_subset(lines: DataFrame, subset: Subset, output: str) -> str:
    """Write the subset's raw lines in order, unless it is already complete, and return its path."""
    spark = lines.sparkSession
    path = f"{output}/{subset.name}"
    if exists(spark, path) and read_lines(spark, path).count() >= subset.size:
        logger.info("%s is complete and stays as it is", path)
    else:
        sorted_lines = (
            lines.filter(subset.holds_line()).orderBy("line_no").select("line")
        )
        replace_folder(sorted_lines, output, subset.name, "text")
    return path
