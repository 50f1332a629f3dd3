"""Registry and runner for streaming jobs that read new files from a watched folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from stargrove.operators.skew import get_core_count
from stargrove.settings import DEFAULT_SETTINGS, FOREST, REGRESSORS
from stargrove.sources.tables import SCHEMAS, read_stop_words
from stargrove.streaming.predictions import (
    start_hourly_metrics,
    start_pairing,
    start_worst_errors,
)
from stargrove.streaming.retraining import start_retraining
from stargrove.streaming.reviews import start_idf, start_ingest, start_scoring
from stargrove.streaming.sinks import process_all_available, running
from stargrove.trees.model import Forest
from stargrove.trees.store import load_models


@dataclass(frozen=True)
class LiveSource:
    """Streaming job inputs: a watched folder, and a data folder with stop words and saved models.

    A backlog is processed in micro-batches of ``batch_bytes``, by default 1 GiB per core.
    """

    spark: SparkSession
    folder: str
    data_dir: str
    batch_bytes: int | None = None

    def lines(self) -> DataFrame:
        """Stream incoming text files as a single ``line`` column."""
        return self._reader().text(self.folder).select(col("value").alias("line"))

    def rows(self, table_name: str) -> DataFrame:
        """Stream incoming Parquet files using the given table's schema."""
        return self._reader().schema(SCHEMAS[table_name]).parquet(self.folder)

    def predictions_by(self, model: str) -> DataFrame:
        """Stream incoming predictions, filtered to one model."""
        return self.rows("predictions").filter(col("model") == model)

    def stop_words(self) -> list[str]:
        """Read the stop words from the data folder."""
        return read_stop_words(self.spark, self.data_dir)

    def forest(self) -> Forest:
        """Load the saved random forest from the data folder."""
        return load_models(self.spark, self.data_dir)[FOREST]

    def _reader(self) -> DataStreamReader:
        max_bytes = self.batch_bytes or 2**30 * get_core_count(self.spark)
        return self.spark.readStream.option("maxBytesPerTrigger", max_bytes)


LIVE_JOBS: dict[str, Callable[[LiveSource, str], list[StreamingQuery]]] = {
    "ingest": lambda source, output: start_ingest(source.lines(), output),
    "score": lambda source, output: start_scoring(
        source.rows("reviews"), source.forest(), source.stop_words(), output
    ),
    "idf": lambda source, output: start_idf(
        source.rows("reviews"),
        source.stop_words(),
        DEFAULT_SETTINGS.num_features,
        output,
    ),
    "retrain": lambda source, output: start_retraining(
        source.rows("reviews"), source.forest(), source.stop_words(), output
    ),
    "hourly-metrics": lambda source, output: start_hourly_metrics(
        source.rows("predictions"), output
    ),
    "worst-errors": lambda source, output: start_worst_errors(
        source.rows("predictions"), output
    ),
    "pairs": lambda source, output: start_pairing(
        *map(source.predictions_by, REGRESSORS), output
    ),
}


def follow(job: str, arrivals: LiveSource, output: str, once: bool = False) -> None:
    """Run a job until any query terminates. With ``once``, process the available data and stop."""
    streams = arrivals.spark.streams
    streams.resetTerminated()
    with running(LIVE_JOBS[job](arrivals, output)) as queries:
        if once:
            process_all_available(queries)
        else:
            streams.awaitAnyTermination()
