"""Merge-on-read tables where the cost of an upsert depends only on the batch size.

An upsert appends its rows as a new version of ``changes``. Readers merge those changes with the
base snapshot, which is the first version until a compaction writes a new one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from stargrove.operators.ranking import latest_per_key
from stargrove.runtime.bounded import is_auto_broadcastable
from stargrove.sources.versions import VersionedTable

_DEFAULT_ORDER_COLUMNS = ("version",)


class UpsertTable:
    """A table of the latest row per key according to ``order_by``. Defaults to last write wins."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        order_by: Sequence[str] = _DEFAULT_ORDER_COLUMNS,
    ) -> None:
        self.keys = list(keys)
        self.newest = tuple(order_by)
        self._changes, self._compacted = (
            VersionedTable(spark, f"{folder}/{name}", f"{schema}, version int")
            for name in ("changes", "compacted")
        )

    def count(self) -> int:
        """Return the number of committed batches."""
        return max(self._changes.count(), self._compacted.count())

    def add(self, batch_df: DataFrame) -> None:
        """Upsert a batch with at most one row per key. It is visible only once committed."""
        version = self.count()
        self._changes.write(batch_df.withColumn("version", lit(version)), version)

    def current(self) -> DataFrame:
        """Return the current row for each key, with the ``version`` that wrote it."""
        base_df, changes_df = self._layers()
        changed_keys_df = changes_df.select(*self.keys)
        if self.newest != _DEFAULT_ORDER_COLUMNS:
            # A base row can take precedence over a change only with a custom ordering.
            candidates_df = base_df.join(
                changed_keys_df, self.keys, "semi"
            ).unionByName(changes_df)
            latest_df = latest_per_key(candidates_df, self.keys, self.newest)
        elif self._batches_over_base() > 1:
            latest_df = latest_per_key(changes_df, self.keys, self.newest)
        else:
            latest_df = changes_df
        return base_df.join(changed_keys_df, self.keys, "anti").unionByName(latest_df)

    def current_for(self, lookup_df: DataFrame, *columns: str) -> DataFrame:
        """Return one ``lookup_df`` row per key, with its current ``columns`` in a ``held`` struct.

        The struct is null for keys missing from the table. Unneeded columns are not read.
        """
        base_df, changes_df = self._layers()
        recency = struct(*self.newest).alias("recency")
        stored = struct(*columns).alias("held")
        projected_df = base_df.union(changes_df).select(*self.keys, recency, stored)
        if is_auto_broadcastable(keys_df := lookup_df.select(*self.keys)):
            # Filter by a small key set before the shuffle. A large one would just be read twice.
            projected_df = projected_df.join(keys_df, self.keys, "semi")
        joined_df = lookup_df.join(projected_df, self.keys, "left")
        return latest_per_key(joined_df, self.keys, ["recency"]).drop("recency")

    def compact(self) -> None:
        """Compact pending changes into a new base snapshot so that readers can skip them."""
        if self._batches_over_base() > 0:
            self._compacted.write(self.current(), self.count() - 1)

    def _batches_over_base(self) -> int:
        return self.count() - max(self._compacted.count(), 1)

    def _layers(self) -> tuple[DataFrame, DataFrame]:
        num_compacted = self._compacted.count()
        base_df = (
            self._compacted.latest()
            if num_compacted
            else self._changes.log(min(self.count(), 1))
        )
        return base_df, self._changes.log(since=max(num_compacted, 1))
