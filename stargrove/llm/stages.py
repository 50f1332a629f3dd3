"""Checkpoint pipeline stages so an interrupted job can resume after the last completed stage."""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from stargrove.llm.documents import read_corpus
from stargrove.runtime.storage import exists, move
from stargrove.sources.tables import table_path

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]
INPUT_TABLES = ("documents", "benchmark")


def run_with_checkpoints(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Apply the stages to the documents, saving each result as Parquet under ``checkpoint_dir``.

    Each checkpoint is committed by a rename once fully written. It is reused only if the input
    files and the stage names up to that point are unchanged, so changing a stage's code requires a
    new checkpoint directory. Nothing is ever cleaned up.
    """
    docs = None
    stage_dir = f"{checkpoint_dir}/input-{_input_version(spark, data_dir)}"
    for name, stage in stages:
        stage_dir = f"{stage_dir}/{name}"
        if not exists(spark, f"{stage_dir}/rows"):
            attempt_dir = f"{stage_dir}/attempt-{uuid.uuid4().hex}"
            input_docs = docs or read_corpus(spark, data_dir, "documents")
            stage(spark, input_docs, data_dir).write.parquet(
                attempt_dir, compression="zstd"
            )
            move(spark, attempt_dir, f"{stage_dir}/rows")
        docs = spark.read.parquet(f"{stage_dir}/rows")
        logger.info("%s leaves %d rows in %s/rows", name, docs.count(), stage_dir)
    return docs or read_corpus(spark, data_dir, "documents")


def _input_version(spark: SparkSession, data_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files without opening them."""
    paths = [table_path(data_dir, name) for name in INPUT_TABLES]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]
