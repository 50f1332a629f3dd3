"""Helpers for reading corpus tables and joining operator results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from stargrove.operators.skew import get_core_count
from stargrove.runtime.bounded import broadcast_if_small
from stargrove.runtime.storage import get_size_bytes, scratch_table
from stargrove.sources.tables import table_path

DOC_KEY = "doc_key"
# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning it if it is small and would use at most half the cores."""
    path = table_path(data_dir, table_name)
    n_cores = get_core_count(spark)
    df = spark.read.parquet(path)
    if get_size_bytes(spark, path) > n_cores * _ROW_GROUP_BYTES:
        return df
    # Counting non-empty partitions reads only the Parquet footers.
    n_partitions = df.select(spark_partition_id()).distinct().count()
    return df.repartition(n_cores, df.columns[0]) if 2 * n_partitions <= n_cores else df


def document_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias(DOC_KEY)


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def utf8_bytes(col_name: str = "text") -> Column:
    """Return the column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def join_document_results(
    docs: DataFrame, results_df: DataFrame, how: str
) -> DataFrame:
    """Join documents with operator results, which must have at most one row per document key.

    Document columns are nested in a ``row`` struct to avoid name collisions. Small results are
    broadcast. Otherwise, a shuffle hash join shuffles the documents once by key, without sorting.
    """
    results_df = scratch_table(results_df)
    keyed_df = docs.select(document_key(), struct("*").alias("row"))
    return keyed_df.join(
        broadcast_if_small(results_df) or results_df.hint("shuffle_hash"), DOC_KEY, how
    )


def without_documents(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Drop documents whose key appears in ``unwanted``, preserving all columns."""
    return join_document_results(
        docs, unwanted.select(DOC_KEY).distinct(), "anti"
    ).select("row.*")
