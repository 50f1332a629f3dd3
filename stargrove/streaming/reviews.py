"""Streaming jobs for review ingestion, scoring and incremental IDF updates."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, count, isnotnull, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from stargrove.functions.metrics import rmse
from stargrove.functions.numbers import finite_or_null, is_finite
from stargrove.functions.text import fingerprint
from stargrove.functions.utc import utc_day
from stargrove.operators.features import hashed_counts, slot_frequencies, slot_weights
from stargrove.operators.skew import get_shuffle_partitions, task_count
from stargrove.operators.terms import with_terms
from stargrove.runtime.session import session_settings
from stargrove.runtime.storage import resolve_output_folder
from stargrove.settings import DEFAULT_SETTINGS, FOREST
from stargrove.sources.review_lines import (
    select_valid_reviews,
    prepare_lines_for_write,
    parse_lines,
    select_rejected_lines,
)
from stargrove.sources.tables import read_stop_words, read_table
from stargrove.sources.versions import VersionedTable
from stargrove.streaming.backfill import (
    FileReplaySource,
    backfill,
    create_review_replay_source,
)
from stargrove.streaming.sinks import (
    SMALL_STATE_CONF,
    ROCKSDB_STATE_CONF,
    append_to_files,
    write_versions,
)
from stargrove.trees.model import Forest
from stargrove.trees.scoring import with_predictions
from stargrove.trees.store import load_models

INGESTED_SCHEMA = "review_id string, text string, label double"
SCORES_SCHEMA = (
    "record_no bigint, received_at timestamp, stars double, prediction double"
)


def start_ingest(lines_df: DataFrame, output: str) -> list[StreamingQuery]:
    """Append new reviews to ``<output>/reviews`` and invalid lines to ``<output>/quarantine``.

    Deduplication uses no watermark, so duplicates are dropped however late they arrive. The state
    store holds one 32-byte fingerprint per review.
    """
    parsed_df = parse_lines(lines_df)
    # Adding zero normalizes -0.0 to 0.0, so equal labels serialize identically.
    review_json = to_json(struct("review_id", "text", col("label") + 0.0))
    reviews = select_valid_reviews(parsed_df).withColumn(
        "fingerprint", fingerprint(review_json)
    )
    # Deduplicate each Arrow batch first. Streaming deduplication shuffles every row, so a heavily
    # repeated line would skew one partition.
    is_first = arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()(
        "fingerprint"
    )
    deduplicated_df = (
        reviews.filter(is_first).dropDuplicates(["fingerprint"]).drop("fingerprint")
    )
    with session_settings(lines_df.sparkSession, ROCKSDB_STATE_CONF):
        return [
            append_to_files(deduplicated_df, output, "reviews"),
            append_to_files(
                select_rejected_lines(parsed_df).select("line"),
                output,
                "quarantine",
                "text",
            ),
        ]


def stream_ingest_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest a stream of JSON Lines files, keeping edited reviews and dropping exact duplicates."""
    output = resolve_output_folder(spark, output, "stream-ingest")
    lines_df = read_table(spark, data_dir, "review_lines")
    source = FileReplaySource(
        prepare_lines_for_write(lines_df), f"{output}/input", "text"
    )
    num_state_partitions = min(task_count(lines_df), get_shuffle_partitions(spark))
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_state_partitions)}
    ):
        backfill(lambda stream: start_ingest(stream, output), source)
    return spark.read.schema(INGESTED_SCHEMA).parquet(f"{output}/reviews")


def daily_scores_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of mean predicted rating and running RMSE per UTC arrival date."""
    schema = "received_day date, n_rows bigint, mean_prediction double, rated bigint, rmse double"
    return VersionedTable(spark, f"{output}/daily", schema)


def start_scoring(
    reviews: DataFrame, forest: Forest, stop_words: Sequence[str], output: str
) -> list[StreamingQuery]:
    """Append review predictions to ``<output>/scores`` and aggregate them into daily metrics."""
    spark = reviews.sparkSession
    tokenized_df = with_terms(reviews.filter(isnotnull("text")), stop_words)
    projected_df = tokenized_df.select("record_no", "received_at", "stars", "terms")
    scores_df = with_predictions(
        hashed_counts(projected_df, len(forest.weights)), {"prediction": forest}
    )
    scoring_query = append_to_files(scores_df, output, "scores")

    stars = finite_or_null("stars")
    daily_df = (
        spark.readStream.schema(SCORES_SCHEMA)
        .parquet(f"{output}/scores")
        .groupBy(utc_day("received_at").alias("received_day"))
        .agg(
            count("*").alias("n_rows"),
            avg("prediction").alias("mean_prediction"),
            count(stars).alias("rated"),
            rmse(stars).alias("rmse"),
        )
    )
    with session_settings(spark, SMALL_STATE_CONF):
        return [
            scoring_query,
            write_versions(
                daily_df, daily_scores_table(spark, output), mode="complete"
            ),
        ]


def stream_score_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the review stream with the saved forest and return daily rating and error metrics."""
    output = resolve_output_folder(spark, output, "stream-scores")
    forest = load_models(spark, data_dir)[FOREST]
    stop_words = read_stop_words(spark, data_dir)
    source = create_review_replay_source(spark, data_dir, output)
    backfill(lambda stream: start_scoring(stream, forest, stop_words, output), source)
    return daily_scores_table(spark, output).latest()


def idf_weights_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of cumulative document frequency and IDF per feature slot."""
    return VersionedTable(
        spark, f"{output}/weights", "slot int, doc_freq bigint, idf double"
    )


def start_idf(
    reviews: DataFrame, stop_words: Sequence[str], width: int, output: str
) -> list[StreamingQuery]:
    """Publish updated IDF weights after each micro-batch. The state is one counter per slot."""
    spark = reviews.sparkSession
    rated_df = with_terms(
        reviews.filter(isnotnull("text") & is_finite("stars")), stop_words
    )
    with session_settings(spark, SMALL_STATE_CONF):
        query = write_versions(
            slot_frequencies(hashed_counts(rated_df, width)),
            idf_weights_table(spark, output),
            lambda frequencies_df, _: slot_weights(frequencies_df, width),
            mode="complete",
        )
    return [query]


def stream_slot_idf(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    width: int = DEFAULT_SETTINGS.num_features,
) -> DataFrame:
    """Update IDF weights incrementally from the review stream, without rereading old reviews."""
    output = resolve_output_folder(spark, output, "stream-idf")
    stop_words = read_stop_words(spark, data_dir)
    source = create_review_replay_source(spark, data_dir, output)
    backfill(lambda stream: start_idf(stream, stop_words, width, output), source)
    idf_table = idf_weights_table(spark, output)
    return (
        idf_table.latest()
        if idf_table.count()
        else slot_weights(idf_table.log().drop("idf"), width)
    )


def _is_first_in_batch(values: pa.Array) -> pa.Array:
    return pc.equal(pc.index_in(values, values), np.arange(len(values)))
