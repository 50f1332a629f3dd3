"""Backfill a streaming job by replaying a stored table."""

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stargrove.functions.draws import random_group
from stargrove.operators.skew import spread
from stargrove.runtime.storage import (
    exists,
    is_complete,
    make_folder,
    mark_complete,
    move,
)
from stargrove.settings import DEFAULT_SETTINGS
from stargrove.sources.reports import replace_folder
from stargrove.sources.tables import read_table
from stargrove.streaming.sinks import process_all_available, running

NUM_DELIVERIES = 3
DELIVERIES_PER_START = 2


class FileReplaySource:
    """A file source that replays a table's rows out of order, in batches of files (deliveries)."""

    def __init__(
        self, rows: DataFrame, folder: str, file_format: str = "parquet"
    ) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._format = file_format
        self._waiting = f"{folder}/waiting"
        self._arrived = f"{folder}/arrived"
        if not is_complete(self._spark, self._waiting):
            delivery_no = random_group(
                NUM_DELIVERIES, DEFAULT_SETTINGS.seed, *rows.columns
            )
            deliveries_df = rows.withColumn("delivery", delivery_no)
            replace_folder(
                deliveries_df, folder, "waiting", file_format, by=["delivery"]
            )
            mark_complete(self._spark, self._waiting)
        make_folder(self._spark, self._arrived)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the delivered rows, using the table's schema."""
        reader = self._spark.readStream.option("recursiveFileLookup", True)
        return reader.load(self._arrived, self._format, self._schema)

    def deliver(self, delivery_no: int) -> None:
        """Move a delivery into the watched folder. No-op if it is empty or already delivered."""
        partition_path = f"{self._waiting}/delivery={delivery_no}"
        if exists(self._spark, partition_path):
            move(self._spark, partition_path, f"{self._arrived}/{delivery_no}")


def create_review_replay_source(
    spark: SparkSession, data_dir: str, output: str
) -> FileReplaySource:
    """Create a replay source for the reviews table, with the columns the streaming jobs need."""
    reviews_df = spread(read_table(spark, data_dir, "reviews"), "record_no")
    projected_df = reviews_df.select(
        "record_no", "review_id", "stars", "text", "received_at"
    )
    return FileReplaySource(projected_df, f"{output}/input")


def backfill(
    start_job: Callable[..., Sequence[StreamingQuery]], *sources: FileReplaySource
) -> None:
    """Run ``start_job(*streams)`` until all deliveries are processed, one per micro-batch.

    The job is stopped after every few deliveries and restarted from its checkpoints, as a
    scheduled job would be.
    """
    for delivery_numbers in batched(range(NUM_DELIVERIES), DELIVERIES_PER_START):
        with running(start_job(*(source.stream() for source in sources))) as queries:
            for delivery_no in delivery_numbers:
                for source in sources:
                    source.deliver(delivery_no)
                process_all_available(queries)
