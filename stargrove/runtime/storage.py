"""Hadoop file system helpers and shared storage for intermediate results."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stargrove.runtime.session import session_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
COMPLETE_MARKER = "_COMPLETE"
# Spark's readers skip folders whose names begin with an underscore.
REPLACED_FOLDER = "_replaced"

# Delete a query's shuffle files when it finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="stargrove-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output`` if given, otherwise a unique path in the shared folder."""
    return output or f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    folder = resolve_output_folder(spark, None, purpose)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def scratch_table(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder, partitioned on the ``by`` columns.

    Unlike a checkpoint, the table is compressed and supports column pruning and predicate pushdown.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, partitionBy=list(by) or None, compression="zstd")
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return saved_df.select(*rows.columns) if by else saved_df


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's files and subfolders, or an empty list if it is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def claim(spark: SparkSession, output: str, name: str) -> str:
    """Mark ``<output>/<name>`` as a folder that jobs may overwrite, and return its path.

    Raises ``FileExistsError`` for a non-empty folder without the ownership marker, so a wrong
    ``output`` cannot overwrite unrelated data.
    """
    folder = f"{output}/{name}"
    marker = f"{output}/.{name}.stargrove"
    if not exists(spark, marker):
        if list_folder(spark, folder):
            raise FileExistsError(
                f"{folder} was not written by stargrove; choose another output"
            )
        _touch(spark, marker)
    return folder


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging folder and delete it on exit."""
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def publish(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, backing up any existing target in a sibling ``_replaced``."""
    parent, name = posixpath.split(target)
    make_folder(spark, parent)
    if exists(spark, target):
        backup_folder = f"{parent}/{REPLACED_FOLDER}/{name}"
        make_folder(spark, backup_folder)
        move(spark, target, f"{backup_folder}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}")
    move(spark, source, target)
    spark.catalog.refreshByPath(target)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a marker file indicating that the folder has been fully written."""
    _touch(spark, f"{folder}/{COMPLETE_MARKER}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether :func:`mark_complete` has been called for the folder."""
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, for which PySpark has no wrapper."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
