"""Streaming jobs over predictions. None uses a watermark, because late data is always included."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from stargrove.functions.metrics import METRICS, absolute_error, metrics
from stargrove.functions.numbers import is_finite
from stargrove.functions.stars import rounded_stars
from stargrove.functions.utc import utc_hour
from stargrove.operators.joins import skew_join
from stargrove.operators.pairs import PAIR_KEYS, SAMPLE_SIZE
from stargrove.operators.ranking import top_n_per_group
from stargrove.runtime.bounded import broadcast_if_small, collect_at_most
from stargrove.runtime.session import session_settings
from stargrove.runtime.storage import (
    claim,
    materialize,
    list_folder,
    resolve_output_folder,
    publish,
    staging_folder,
)
from stargrove.settings import FOREST, REGRESSORS, TREE
from stargrove.sources.tables import read_table
from stargrove.sources.versions import VersionedTable
from stargrove.streaming.backfill import FileReplaySource, backfill
from stargrove.streaming.sinks import SMALL_STATE_CONF, write_versions

# Two predictions are paired if they were scored at most one hour apart.
PAIRING_WINDOW_MICROS = 3600 * 10**6
# Limit on the distinct days collected to the driver per batch. Exceeds the full calendar range.
MAX_DAYS = 4_000_000

_DAY_MICROS = 24 * 3600 * 10**6


def hourly_metrics(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of evaluation metrics per model and UTC hour."""
    metric_fields = ", ".join(f"{name} double" for name in METRICS)
    schema = f"model string, hour_start timestamp, n_rows bigint, {metric_fields}"
    return VersionedTable(spark, f"{output}/hourly_metrics", schema)


def start_hourly_metrics(
    predictions_df: DataFrame, output: str
) -> list[StreamingQuery]:
    """Write all hourly metrics after each batch. The state is a few sums per model and hour."""
    hourly_df = (
        predictions_df.filter(is_finite("actual") & is_finite("prediction"))
        .groupBy("model", utc_hour("scored_at").alias("hour_start"))
        .agg(count("*").alias("n_rows"), *metrics())
    )
    with session_settings(predictions_df.sparkSession, SMALL_STATE_CONF):
        return [
            write_versions(
                hourly_df,
                hourly_metrics(predictions_df.sparkSession, output),
                mode="complete",
            )
        ]


def stream_hourly_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill and return hourly metrics per model. Late rows update their event-time hour."""
    output = resolve_output_folder(spark, output, "stream-metrics")
    source = FileReplaySource(
        read_table(spark, data_dir, "predictions"), f"{output}/input"
    )
    backfill(lambda stream: start_hourly_metrics(stream, output), source)
    return hourly_metrics(spark, output).latest()


def worst_errors(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of reviews with the largest absolute random forest error per run."""
    schema = "run_id bigint, place int, review_id string, abs_error double"
    return VersionedTable(spark, f"{output}/worst_errors", schema)


def start_worst_errors(
    predictions_df: DataFrame, output: str, size: int = SAMPLE_SIZE
) -> list[StreamingQuery]:
    """Write the top ``size`` random forest errors per run after each batch.

    The previous snapshot is the only state: a review's maximum error never decreases, so a review
    that drops out of the top N can re-enter only through a new row.
    """
    table = worst_errors(predictions_df.sparkSession, output)
    is_valid = is_finite("actual") & is_finite("prediction") & isnotnull("review_id")
    errors_df = predictions_df.filter(is_valid & (col("model") == FOREST)).select(
        "run_id", "review_id", absolute_error().alias("abs_error")
    )

    def merge_worst_errors(batch_df: DataFrame, batch_no: int) -> DataFrame:
        max_errors_df = (
            batch_df.unionByName(table.latest(before=batch_no).drop("place"))
            .groupBy("run_id", "review_id")
            .agg(F.max("abs_error").alias("abs_error"))
        )
        return top_n_per_group(
            max_errors_df, ["run_id"], [desc("abs_error"), "review_id"], size
        )

    return [write_versions(errors_df, table, merge_worst_errors)]


def stream_worst_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay predictions as a stream and return each run's largest random forest errors."""
    output = resolve_output_folder(spark, output, "stream-worst")
    source = FileReplaySource(
        read_table(spark, data_dir, "predictions"), f"{output}/input"
    )
    backfill(lambda stream: start_worst_errors(stream, output), source)
    return worst_errors(spark, output).latest()


def prediction_pairs_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the append-only table of matched decision tree and random forest predictions."""
    schema = (
        "run_id bigint, review_id string, pred_dt double, pred_rf double, paired_at timestamp, "
        "disagree boolean"
    )
    return VersionedTable(spark, f"{output}/pairs", schema)


def start_pairing(
    tree_df: DataFrame, forest_df: DataFrame, output: str
) -> list[StreamingQuery]:
    """Join the two prediction streams, appending each pair when its second row arrives.

    A stream-stream join without a watermark would have unbounded state and send all rows for a hot
    key to one task. State is instead stored in ``<output>/seen``, partitioned by UTC day, and each
    batch lists and reads only the partitions within its rows' pairing windows.
    """
    spark = tree_df.sparkSession
    state_path = claim(spark, output, "seen")
    predictions_df = (
        tree_df.unionByName(forest_df)
        .filter(is_finite("prediction") & isnotnull("review_id"))
        .select(
            *PAIR_KEYS, "model", "prediction", unix_micros("scored_at").alias("micros")
        )
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> DataFrame:
        new_df = materialize(batch_df)
        state_df = _read_state_in_window(new_df, state_path, batch_no)
        _write_batch_state(new_df, state_path, batch_no)
        return _join_incremental_pairs(new_df, state_df)

    return [
        write_versions(
            predictions_df, prediction_pairs_table(spark, output), process_batch
        )
    ]


def stream_pair_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join tree and forest prediction streams, flagging pairs over one rounded star apart."""
    output = resolve_output_folder(spark, output, "stream-pairs")
    predictions_df = read_table(spark, data_dir, "predictions")
    sources = [
        FileReplaySource(
            predictions_df.filter(col("model") == m), f"{output}/input_{m}"
        )
        for m in REGRESSORS
    ]
    backfill(
        lambda tree_df, forest_df: start_pairing(tree_df, forest_df, output), *sources
    )
    return prediction_pairs_table(spark, output).log()


def _epoch_day(offset_micros: int = 0) -> Column:
    return floor((col("micros") + offset_micros) / _DAY_MICROS)


def _write_batch_state(new_df: DataFrame, state_path: str, batch_no: int) -> None:
    """Write a batch partitioned by day. A replayed batch overwrites only its own subpartitions."""
    spark = new_df.sparkSession
    partitioned_df = new_df.withColumn("day", _epoch_day()).hint("rebalance", "day")
    with staging_folder(spark, state_path) as staging:
        partitioned_df.write.parquet(f"{staging}/rows", partitionBy="day")
        for name in list_folder(spark, f"{staging}/rows"):
            if name.startswith("day="):
                publish(
                    spark,
                    f"{staging}/rows/{name}",
                    f"{state_path}/{name}/batch_no={batch_no}",
                )


def _read_state_in_window(
    new_df: DataFrame, state_path: str, batch_no: int
) -> DataFrame:
    spark = new_df.sparkSession
    window_days = explode(
        array(_epoch_day(-PAIRING_WINDOW_MICROS), _epoch_day(PAIRING_WINDOW_MICROS))
    )
    days = collect_at_most(new_df.select(window_days).distinct(), MAX_DAYS, "days")[
        0
    ].to_pylist()
    partitions = {f"day={day}" for day in days} & set(list_folder(spark, state_path))
    if not partitions:
        return new_df.limit(0)
    reader = spark.read.schema(f"{new_df.schema.toDDL()}, day bigint, batch_no bigint")
    state_df = reader.option("basePath", state_path).parquet(
        *(f"{state_path}/{name}" for name in sorted(partitions))
    )
    state_df = state_df.filter(col("batch_no") < batch_no)
    # For a small batch, broadcast its keys to filter the state during the scan and reduce shuffle.
    if (keys_df := broadcast_if_small(new_df.select(*PAIR_KEYS))) is not None:
        state_df = state_df.join(keys_df, list(PAIR_KEYS), "semi")
    return state_df.select(*new_df.columns)


def _join_incremental_pairs(new_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return the prediction pairs within the pairing window that include at least one new row.

    The two-hour time bucket (``period``) and ``is_new`` are join keys, so rows that are both old or
    far apart are never compared. A forest row is keyed by its own bucket and flag. A tree row is
    exploded over the two buckets its window overlaps. In each it matches new forest rows and, if it
    is new itself, old ones too.
    """
    combined_df = new_df.withColumn("is_new", lit(True)).union(
        state_df.withColumn("is_new", lit(False))
    )
    micros = col("micros")
    bucket_micros = 2 * PAIRING_WINDOW_MICROS
    first_bucket = floor((micros - PAIRING_WINDOW_MICROS) / bucket_micros)
    tree_df = (
        combined_df.filter(col("model") == TREE)
        .withColumn("period", explode(array(first_bucket, first_bucket + 1)))
        .withColumn("is_new", explode(array_distinct(array(lit(True), ~col("is_new")))))
        .withColumnsRenamed({"prediction": "pred_dt", "micros": "dt_micros"})
    )
    forest_df = (
        combined_df.filter(col("model") == FOREST)
        .withColumn("period", floor(micros / bucket_micros))
        .withColumnsRenamed({"prediction": "pred_rf", "micros": "rf_micros"})
    )
    return (
        skew_join(
            tree_df.drop("model"),
            forest_df.drop("model"),
            [*PAIR_KEYS, "period", "is_new"],
        )
        .filter(F.abs(col("dt_micros") - col("rf_micros")) <= PAIRING_WINDOW_MICROS)
        .select(
            *PAIR_KEYS,
            "pred_dt",
            "pred_rf",
            timestamp_micros(greatest("dt_micros", "rf_micros")).alias("paired_at"),
            (F.abs(rounded_stars("pred_dt") - rounded_stars("pred_rf")) > 1).alias(
                "disagree"
            ),
        )
    )
