"""Tests for reading corpus tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from stargrove.llm import queries
from stargrove.llm.documents import read_corpus
from stargrove.runtime.session import session_settings
from tests.helpers import physical_plan, read_table_rows
from tests.llm.frames import random_text


@pytest.mark.parametrize("group_rows, is_dealt_out", [(400, True), (10, False)])
def test_read_corpus_uses_all_cores_for_any_row_group_size(
    spark, tmp_path, group_rows, is_dealt_out
):
    table = pa.table(
        {"doc_id": range(400), "text": [random_text(i, 50) for i in range(400)]}
    )
    pq.write_table(table, tmp_path / "documents.parquet", row_group_size=group_rows)
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        docs_df = read_corpus(spark, str(tmp_path), "documents")
        assert ("Exchange" in physical_plan(docs_df)) == is_dealt_out
        partition_sizes = [
            size for _, size in docs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (len(partition_sizes), sum(partition_sizes)) == (
        spark.sparkContext.defaultParallelism,
        400,
    )


@pytest.mark.parametrize("query", [queries.repeated_lines, queries.secret_spans])
def test_query_uses_only_builtin_dataframe_functions(spark, tiny, monkeypatch, query):
    def fail_if_called(*args):
        raise AssertionError("the query has left the DataFrame API")

    for name in ("rdd", "toArrow", "toPandas", "mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(spark.range(0)), name, property(fail_if_called))
    monkeypatch.setattr(SparkSession, "createDataFrame", fail_if_called)
    for name in ("udf", "arrow_udf", "pandas_udf"):
        monkeypatch.setattr(F, name, fail_if_called)
    assert len(query(spark, tiny).collect()) == len(read_table_rows(tiny, "documents"))
