"""Restart-safe streaming sinks. Checkpoints are stored in ``<output>/checkpoints``."""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stargrove.sources.versions import VersionedTable

TRIGGER_INTERVAL_KEY = "spark.stargrove.triggerInterval"

# Keep unbounded state on executor disks instead of the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# State bounded by the number of days or features needs only a few state store partitions.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


def append_to_files(
    df: DataFrame, output: str, name: str, file_format: str = "parquet"
) -> StreamingQuery:
    """Append every row exactly once to ``<output>/<name>``."""
    return (
        _create_stream_writer(df, output, name)
        .format(file_format)
        .start(f"{output}/{name}")
    )


def write_versions(
    df: DataFrame,
    table: VersionedTable,
    transform: Callable[[DataFrame, int], DataFrame] = lambda batch_df, _: batch_df,
    mode: str = "append",
) -> StreamingQuery:
    """Idempotently write ``transform(batch_df, batch_id)`` as table version ``batch_id``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A batch replayed after a restart must still run so that its state is committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.write(transform(batch_df, batch_id), batch_id)

    output, name = posixpath.split(table.folder)
    return (
        _create_stream_writer(df, output, name)
        .outputMode(mode)
        .foreachBatch(write_batch)
        .start()
    )


@contextmanager
def running(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Stop all queries when the context exits, even if one of them has failed."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Wait for each query to process all available input, in order, as one may feed the next."""
    for query in queries:
        query.processAllAvailable()


def _create_stream_writer(df: DataFrame, output: str, name: str) -> DataStreamWriter:
    interval = df.sparkSession.conf.get(TRIGGER_INTERVAL_KEY, "0 seconds")
    writer = df.writeStream.trigger(processingTime=interval)
    return writer.option("checkpointLocation", f"{output}/checkpoints/{name}")
