"""Helpers for creating small DataFrames and for size-limited collects and broadcasts."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 32 * 2**20


def collect_at_most(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect the rows as an Arrow table, raising ``ValueError`` if they exceed ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return table


def broadcast_if_small(rows: DataFrame) -> DataFrame | None:
    """Return the DataFrame with a broadcast hint, or None if it exceeds the row or byte limit.

    Rows are measured as JSON on the executors, so none are transferred before their size is known.
    """
    row_sizes = rows.select(octet_length(to_json(struct("*"))).alias("bytes"))
    row_count, total_bytes = (
        row_sizes.limit(BROADCAST_ROWS + 1).agg(count("*"), F.sum("bytes")).first()
    )
    return (
        broadcast(rows)
        if row_count <= BROADCAST_ROWS and (total_bytes or 0) <= BROADCAST_BYTES
        else None
    )


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Check the planner's size estimate against the auto-broadcast threshold, reading no rows."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
