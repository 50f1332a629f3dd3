"""Versioned folders and tables whose versions become visible only once committed.

Each change is written as the next version and then marked complete, so a failure at any point
leaves the previous version readable. Streaming sinks use the batch number as the version, which
makes batch replay idempotent. Assumes a single writer at a time.
"""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stargrove.runtime.bounded import create_local_dataframe
from stargrove.runtime.storage import is_complete, mark_complete, list_folder
from stargrove.sources.reports import replace_folder


class VersionedFolder:
    """A base path with one subfolder per version: ``v0``, ``v1``, ..."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, version: int) -> str:
        """Return the path of a version, whether or not it exists yet."""
        return f"{self.folder}/v{version}"

    def has(self, version: int) -> bool:
        """Return whether the version is committed."""
        return is_complete(self.spark, self.path(version))

    def count(self) -> int:
        """Return the number of committed versions, including older ones that were since deleted."""
        names = list_folder(self.spark, self.folder)
        versions = sorted(
            int(name[1:]) for name in names if re.fullmatch(r"v[0-9]+", name)
        )
        return next(filter(self.has, reversed(versions)), -1) + 1

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield the path of a version (the next by default) and commit it on successful exit."""
        path = self.path(self.count() if version is None else version)
        yield path
        mark_complete(self.spark, path)


class VersionedTable(VersionedFolder):
    """A Parquet table whose versions are either full snapshots or batches of an append-only log."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, folder)
        self.schema = schema

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Write the rows as a version (the next by default), overwriting any partial write."""
        with self.writing(version) as path:
            replace_folder(rows, *posixpath.split(path))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding ``before``; empty if there is none."""
        end = self.count() if before is None else before
        return self._read(range(end)[-1:])

    def log(self, before: int | None = None, since: int = 0) -> DataFrame:
        """Read the batches with versions in ``[since, before)``, by default all of them."""
        return self._read(range(since, self.count() if before is None else before))

    def _read(self, versions: range) -> DataFrame:
        if not versions:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.path, versions))
