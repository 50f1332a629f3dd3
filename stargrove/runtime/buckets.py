"""Bucketed Parquet tables that can be joined on their bucket keys without a shuffle."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stargrove.runtime.session import session_settings
from stargrove.runtime.storage import SHUFFLE_CLEANUP_CONF, create_scratch_folder

# Matches Spark's default limit.
MAX_BUCKETS = 100_000
# Avoids shuffling a bucketed table when the join keys are a superset of its bucket keys.
BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class BucketSpec:
    """Layout of a bucketed table: its schema, bucket and sort keys, and number of buckets."""

    schema: str
    keys: Sequence[str]
    buckets: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write the DataFrame to a new path. Each task writes one file per bucket in its data."""
        writer = df.write.bucketBy(self.buckets, *self.keys).sortBy(*self.keys)
        spark = df.sparkSession
        with _temporary_table_name(spark) as table_name, session_settings(
            spark, SHUFFLE_CLEANUP_CONF
        ):
            writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at ``path``, exposing its bucketing metadata to the planner."""
        keys = ", ".join(self.keys)
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet CLUSTERED BY ({keys}) "
                f"SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{escaped_path}'"
            )
            return spark.table(table_name)


def materialize_bucketed(df: DataFrame, bucket_key: str, num_buckets: int) -> DataFrame:
    """Materialize a DataFrame as a bucketed table in the shared folder."""
    spec = BucketSpec(
        df.schema.toNullable().toDDL(), [bucket_key], min(num_buckets, MAX_BUCKETS)
    )
    path = f"{create_scratch_folder(df.sparkSession, 'buckets')}/rows"
    spec.write(df, path)
    return spec.read(df.sparkSession, path)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Bucketing can only be declared through the catalog. Dropping the table keeps its files.
    """
    table_name = f"stargrove_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
