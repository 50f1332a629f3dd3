"""Tables maintained by incremental batch upserts.

Each merge writes only its own rows, as a new version. An interrupted merge therefore leaves the
table readable, and replaying a batch does not change any values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from stargrove.functions.numbers import is_finite
from stargrove.functions.stars import rounded_stars
from stargrove.functions.text import fingerprint
from stargrove.operators.ranking import latest_per_key
from stargrove.runtime.session import session_settings
from stargrove.runtime.storage import scratch_table
from stargrove.sources.merged_tables import UpsertTable
from stargrove.sources.review_lines import KEPT, parse_lines, write_quarantine

# Allow more concurrent writers than outcomes, so tasks don't have to sort by the partition column.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Read one file per task. Parsed lines compress well, so packing files together would make each task
# sort the text of several input splits.
_TASK_PER_FILE_CONF = {"spark.sql.files.openCostInBytes": "1g"}


def review_store(spark: SparkSession, output: str) -> UpsertTable:
    """Return the training table. Merges compare digests, so they never read the stored text."""
    schema = (
        "review_id string, text string, label double, digest binary, outcome string"
    )
    return UpsertTable(spark, f"{output}/training_table", schema, ["review_id"])


def read_stored_reviews(store: UpsertTable) -> DataFrame:
    """Return each review's current text and label, with its ``outcome`` in the latest merge."""
    outcome = when(col("version") == store.count() - 1, col("outcome")).otherwise(
        "kept"
    )
    return store.current().select(
        "review_id", "text", "label", outcome.alias("outcome")
    )


def initialize_review_store(store: UpsertTable, rated_reviews: DataFrame) -> None:
    """Initialize the training table with the latest rated record of each review in the archive."""
    records = rated_reviews.filter(isnotnull("review_id")).withColumnRenamed(
        "stars", "label"
    )
    store.add(
        _get_latest_versions(records, "record_no").withColumn(
            "outcome", lit("inserted")
        )
    )


def upsert_reviews(store: UpsertTable, lines: DataFrame, output: str) -> None:
    """Upsert the last valid line of each incoming review into the training table.

    Lines that are invalid or have no id go to ``<output>/quarantine``. Nothing is deleted.
    """
    parsed = _parse_and_partition_by_outcome(lines)
    write_quarantine(parsed, output)

    incoming = _get_latest_versions(parsed.filter(col("outcome") == KEPT), "line_no")
    joined = store.current_for(incoming, "digest", "label")
    old_values = col("held")
    new_values = struct("digest", "label")
    change_type = (
        when(old_values.isNull(), "inserted")
        .when(old_values == new_values, "unchanged")
        .otherwise("updated")
    )
    with session_settings(lines.sparkSession, _TASK_PER_FILE_CONF):
        store.add(joined.withColumn("outcome", change_type).drop("held"))


def prediction_store(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table that holds the latest prediction per model and review."""
    schema = (
        "model string, review_id string, run_id bigint, scored_at timestamp, prediction double, "
        "prediction_rounded double"
    )
    keys = ["model", "review_id"]
    order_cols = ["scored_at", "run_id", "prediction"]
    return UpsertTable(spark, f"{output}/latest_predictions", schema, keys, order_cols)


def merge_predictions(store: UpsertTable, batch: DataFrame) -> None:
    """Upsert a batch of the prediction log. Batches may arrive out of order or be replayed."""
    valid = batch.filter(isnotnull("review_id") & is_finite("prediction"))
    latest = latest_per_key(
        valid.select(*store.keys, *store.newest), store.keys, store.newest
    )
    store.add(latest.withColumn("prediction_rounded", rounded_stars("prediction")))


def _parse_and_partition_by_outcome(lines: DataFrame) -> DataFrame:
    """Parse once and materialize, partitioned by outcome. Only rejected rows retain ``line``."""
    outcome = col("outcome")
    is_missing_id = (outcome == KEPT) & isnull("review_id")
    parsed = parse_lines(lines).withColumn(
        "outcome", when(is_missing_id, "no_id").otherwise(outcome)
    )
    rejected_line = when(outcome != KEPT, col("line")).alias("line")
    projected = parsed.select(
        "line_no", "review_id", "text", "label", "outcome", rejected_line
    )
    with session_settings(lines.sparkSession, _CONCURRENT_WRITERS_CONF):
        return scratch_table(projected, by=["outcome"])


def _get_latest_versions(reviews: DataFrame, order_col: str) -> DataFrame:
    versions = reviews.select("review_id", "text", "label", order_col)
    latest = latest_per_key(versions, ["review_id"], [order_col]).drop(order_col)
    return latest.withColumn("digest", fingerprint("text"))
