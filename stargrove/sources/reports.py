"""Readers and writers for job outputs: tables, metrics, worst errors and prediction exports.

Each writer owns one named subfolder of the output folder and overwrites only that subfolder.
"""

import math
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from stargrove.functions.stars import rounded_stars
from stargrove.operators.skew import get_core_count, task_count
from stargrove.runtime.bounded import collect_at_most, create_local_dataframe
from stargrove.runtime.session import session_settings
from stargrove.runtime.storage import claim, exists, publish, staging_folder

METRICS_FOLDER = "metrics"
SAMPLE_FOLDER = "sample_predictions"

# Format strings for the numeric columns of a worst-error sample.
SAMPLE_FORMATS = {
    "actual": "%.1f",
    "pred_dt": "%.3f",
    "pred_rf": "%.3f",
    "pred_dt_rounded": "%.0f",
    "pred_rf_rounded": "%.0f",
}
EXPORT_SCHEMA = (
    "review_id string, actual double, prediction double, prediction_rounded double"
)

MAX_METRIC_LINES = 10_000

# Multiline CSV files are not splittable, so cap the size that a single task has to read.
_ROWS_PER_CSV_FILE = 2_000_000
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark assumes a 4 MiB open cost per file, so this many splits of small files hold at most one
# full split of data.
_SPLITS_PER_TASK = 32
_SMALL_FILE_BYTES = 4 * 2**20 // _SPLITS_PER_TASK
# By default, Spark launches one task per folder during partition discovery.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def replace_folder(
    rows: DataFrame,
    output: str,
    name: str,
    file_format: str = "parquet",
    by: Sequence[str] = (),
    **options: str | int | bool,
) -> str:
    """Overwrite ``<output>/<name>``, partitioned on the ``by`` columns, and return its path.

    Existing output stays in place until the new write completes, and is then moved to
    ``<output>/_replaced``.
    """
    spark = rows.sparkSession
    folder = claim(spark, output, name)
    writer = rows.write.format(file_format).options(**options).partitionBy(list(by))
    if exists(spark, folder):
        with staging_folder(spark, output) as staging:
            writer.save(f"{staging}/rows")
            publish(spark, f"{staging}/rows", folder)
    else:
        writer.save(folder)
    return folder


def store_table(
    rows: DataFrame, output: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows as Parquet to ``<output>/<name>`` and return the stored table."""
    path = replace_folder(rows, output, name, by=by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_metrics(
    spark: SparkSession, metrics: Mapping[str, object], output: str
) -> None:
    """Write metrics to a single file of ``key=value`` lines. ``None`` values are left empty."""
    lines = [
        (f"{key}={'' if value is None else value}",) for key, value in metrics.items()
    ]
    lines_df = create_local_dataframe(spark, lines, "line string").coalesce(1)
    replace_folder(lines_df, output, METRICS_FOLDER, "text")


def read_metrics(spark: SparkSession, output: str) -> dict[str, str]:
    """Return the metrics written by :func:`write_metrics`, or an empty dict if there are none."""
    path = f"{output}/{METRICS_FOLDER}"
    if not exists(spark, path):
        return {}
    lines = collect_at_most(spark.read.text(path), MAX_METRIC_LINES, "lines of metrics")
    return dict(
        line.split("=", 1) for line in lines["value"].to_pylist() if "=" in line
    )


def write_sample(sample_df: DataFrame, output: str, by: Sequence[str] = ()) -> None:
    """Write the worst errors sorted by rank (``place``), as one TSV file per group."""
    partitioned_df = sample_df.repartition(*by) if by else sample_df.coalesce(1)
    formatted_cols = [
        format_string(fmt, name).alias(name) for name, fmt in SAMPLE_FORMATS.items()
    ]
    report_df = partitioned_df.sortWithinPartitions(*by, "place").select(
        *by, "review_id", *formatted_cols
    )
    replace_folder(
        report_df, output, SAMPLE_FOLDER, "csv", by, sep="\t", **_CSV_OPTIONS
    )


def write_predictions(
    rows: DataFrame, output: str, name: str, by: Sequence[str] = ()
) -> None:
    """Export predictions as CSV with a header. Each task writes its own files."""
    rounded = rounded_stars("prediction").alias("prediction_rounded")
    export_df = rows.select(*by, "review_id", "actual", "prediction", rounded)
    if by:
        # Rebalance to write one file per small group and split skewed groups across tasks.
        export_df = export_df.hint("rebalance", *by)
    replace_folder(
        export_df,
        output,
        name,
        "csv",
        by,
        maxRecordsPerFile=_ROWS_PER_CSV_FILE,
        **_CSV_OPTIONS,
    )


def read_predictions(
    spark: SparkSession, output: str, name: str, partition_schema: str | None = None
) -> DataFrame:
    """Read a prediction export losslessly. ``partition_schema`` declares its partition columns."""
    schema = (
        f"{EXPORT_SCHEMA}, {partition_schema}" if partition_schema else EXPORT_SCHEMA
    )
    # With a null marker that never occurs, an unquoted empty field is read as null and a quoted
    # one as an empty string.
    reader = spark.read.options(
        multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )
    with session_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(get_core_count(spark))}
    ):
        # The parser would otherwise allocate a 2 MiB buffer for every file, however small.
        export_df = reader.option("inputBufferSize", 2**16).csv(
            f"{output}/{name}", schema
        )
    return _coalesce_small_files(export_df)


def _coalesce_small_files(scan_df: DataFrame) -> DataFrame:
    """Coalesce a scan's small files into fewer partitions. Each file is still opened only once.

    Large files keep their splits: they are ordered first, so coalescing would put them in one task.
    """
    is_small = col("_metadata.file_size") < _SMALL_FILE_BYTES
    small_files_df = scan_df.filter(is_small)
    large_files_df = scan_df.filter(~is_small)
    num_tasks = max(
        math.ceil(task_count(small_files_df) / _SPLITS_PER_TASK),
        get_core_count(scan_df.sparkSession),
    )
    return large_files_df.union(small_files_df.coalesce(num_tasks))
