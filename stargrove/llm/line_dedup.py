"""Cross-document line deduplication using only built-in DataFrame functions.

Hashes of previously seen lines are stored in sorted runs. Each batch is sort-merge anti-joined
against those runs, and its unmatched hashes become a new run. Once a level has ``fan_in`` runs they
are compacted into one at the next level, so a batch joins against a logarithmic number of runs.
All runs share one bucket spec, so neither joins nor compactions shuffle stored data.
"""

import re
import string
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from stargrove.llm.documents import (
    DOC_KEY,
    document_key,
    join_document_results,
    text_or_empty,
)
from stargrove.operators.skew import get_shuffle_partitions
from stargrove.runtime.buckets import BucketSpec
from stargrove.runtime.session import session_settings
from stargrove.runtime.storage import (
    exists,
    move,
    list_folder,
    create_scratch_folder,
    scratch_table,
)

MIN_KEY_LENGTH = 10
BATCHES = 4
FAN_IN = 3

_WHITE_SPACE = " \t\n\x0b\x0c\r"
# 128 bits, so that even a trillion distinct lines are unlikely to collide.
_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = "hash_high bigint, hash_low bigint, owner bigint"
_VECTORIZED_READER = "spark.sql.parquet.enableVectorizedReader"
_RUN_NAME = re.compile(r"batches-\d+-(?P<end>\d+)-in-(?P<buckets>\d+)-buckets")


class SortedRun(NamedTuple):
    """Identifies the run of hashes added by batches ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int


def plan_sorted_runs(num_batches: int, fan_in: int) -> list[SortedRun]:
    """Return the runs covering ``num_batches`` batches. A level-n run spans ``fan_in ** n``."""
    runs, start = [], 0
    while start < num_batches:
        span = 1
        while start + span * fan_in <= num_batches:
            span *= fan_in
        runs.append(SortedRun(start, start + span))
        start += span
    return runs


class LineIndex:
    """An index from line hash to owning document, stored as sorted runs in a folder.

    Each run is committed by a rename once fully written, so an interruption leaves the index
    usable. ``buckets`` applies only to a new index. Assumes a single writer. Runs superseded by
    compaction are left in place, and can be deleted once none of their batches will be replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fan_in: int = FAN_IN,
    ) -> None:
        if fan_in < 2:
            raise ValueError("a compaction must merge at least two runs")
        self.spark = spark
        self.folder = folder
        self.fan_in = fan_in
        existing_buckets = (int(match["buckets"]) for match in self._run_names())
        self._layout = BucketSpec(
            _RUN_SCHEMA,
            _HASH_COLUMNS,
            next(existing_buckets, buckets or get_shuffle_partitions(spark)),
        )

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        return max((int(match["end"]) for match in self._run_names()), default=0)

    def deduplicate(self, docs: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Index a batch and return it deduplicated, as in :func:`deduplicate_lines`.

        ``batch_id`` defaults to the next batch. Earlier batches take precedence regardless of
        ``doc_id``. Replaying a batch with the same id is idempotent, which suits ``foreachBatch``.
        """
        lines = scratch_table(_hash_lines(docs, MIN_KEY_LENGTH))
        return _drop_duplicate_lines(docs, lines, self.claim(lines, batch_id))

    def claim(self, lines: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Write a batch's new line hashes as a run, unless already committed, and return it."""
        next_batch_id = self.batch_count()
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id > next_batch_id:
            raise ValueError(
                f"batch {batch_id} cannot be added before batch {next_batch_id}"
            )
        run = SortedRun(batch_id, batch_id + 1)
        if batch_id == next_batch_id:
            self._write(self.unseen(lines), run)
        return self._read(run)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the line hashes not yet indexed, each with its smallest ``doc_id`` as ``owner``."""
        new_hashes = lines.groupBy(*_HASH_COLUMNS).agg(
            F.min(f"{DOC_KEY}.doc_id").alias("owner")
        )
        for run in plan_sorted_runs(self.batch_count(), self.fan_in):
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), _HASH_COLUMNS, "anti"
            )
        return new_hashes

    def _read(self, run: SortedRun) -> DataFrame:
        """Read a run, lazily compacting it from the level below on first access."""
        span = (run.end - run.first) // self.fan_in
        if span and not exists(self.spark, self._path(run)):
            child_runs = [
                self._read(SortedRun(start, start + span))
                for start in range(run.first, run.end, span)
            ]
            # Spark only unions matching buckets in one task when the vectorized reader is off.
            with session_settings(self.spark, {_VECTORIZED_READER: "false"}):
                self._write(reduce(DataFrame.union, child_runs), run)
        return self._layout.read(self.spark, self._path(run))

    def _write(self, hashes: DataFrame, run: SortedRun) -> None:
        # One task per bucket writes one file per bucket; sort-merge joins rely on its sort order.
        settings = {
            "spark.sql.shuffle.partitions": str(self._layout.buckets),
            "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
            "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        }
        staging_path = f"{self.folder}/attempt-{uuid.uuid4().hex}"
        with session_settings(self.spark, settings):
            self._layout.write(hashes, staging_path)
        move(self.spark, staging_path, self._path(run))

    def _path(self, run: SortedRun) -> str:
        return f"{self.folder}/batches-{run.first}-{run.end}-in-{self._layout.buckets}-buckets"

    def _run_names(self) -> list[re.Match]:
        return list(
            filter(None, map(_RUN_NAME.fullmatch, list_folder(self.spark, self.folder)))
        )


def deduplicate_lines(
    docs: DataFrame, num_batches: int = BATCHES, min_key_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Remove lines that already appear in a document with a smaller ``doc_id``.

    Returns each document as the struct ``row``, with ``kept_text``, ``n_lines`` and ``n_dropped``.

    Text is split on line feeds. The deduplication key is the line with ASCII whitespace trimmed and
    A-Z lowercased. A key of at least ``min_key_length`` code points is kept only in the smallest
    ``doc_id`` containing it, including any repeats there. Documents are added to a new index in
    ``num_batches`` ascending id ranges; the number of batches does not affect the result.

    A null or empty text counts as one empty line and is unchanged. Rows that share an id count as
    one document, as do rows with a null id, which sort last. Every row is returned regardless of
    text length, with other columns unchanged. Empty input gives empty output.
    """
    spark = docs.sparkSession
    bounds = _compute_batch_bounds(docs, num_batches)
    batch_expr = lit(len(bounds))
    for batch_id, bound in reversed(list(enumerate(bounds))):
        batch_expr = when(col(f"{DOC_KEY}.doc_id") <= bound, batch_id).otherwise(
            batch_expr
        )
    hashed_lines = _hash_lines(docs, min_key_length).withColumn("batch", batch_expr)
    lines = scratch_table(hashed_lines, by=["batch"])

    index = LineIndex(spark, create_scratch_folder(spark, "line-index"))
    runs = [
        index.claim(lines.filter(col("batch") == batch_id))
        for batch_id in range(len(bounds) + 1)
    ]
    return _drop_duplicate_lines(docs, lines, reduce(DataFrame.union, runs))


def _compute_batch_bounds(docs: DataFrame, num_batches: int) -> list[int]:
    """Return inclusive ``doc_id`` upper bounds for similarly sized batches, omitting the last."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        docs.agg(percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    return sorted(set(bounds or []))


def _hash_lines(docs: DataFrame, min_key_length: int) -> DataFrame:
    """Return the document key, ``line_no`` and hash of each line long enough to deduplicate."""
    exploded_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    return (
        docs.select(document_key(), text_or_empty().alias("text"))
        .select(DOC_KEY, exploded_lines)
        .withColumn("line", btrim("line", lit(_WHITE_SPACE)))
        .filter(length("line") >= min_key_length)
        .withColumn("line", _lower_ascii(col("line")))
        .withColumns(
            {
                name: xxhash64(lit(seed), "line")
                for seed, name in enumerate(_HASH_COLUMNS)
            }
        )
        .drop("line")
    )


def _lower_ascii(line: Column) -> Column:
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(line) == length(line), lower(line)).otherwise(translated)


def _drop_duplicate_lines(
    docs: DataFrame, lines: DataFrame, owners: DataFrame
) -> DataFrame:
    # Include the document id in the join key to avoid skew on very common lines.
    keyed_lines = lines.withColumn(
        "holder", struct(col(f"{DOC_KEY}.doc_id").alias("owner"))
    )
    owner_keys = owners.select(*_HASH_COLUMNS, struct("owner").alias("holder"))
    duplicate_lines = keyed_lines.join(owner_keys, [*_HASH_COLUMNS, "holder"], "anti")
    duplicates_by_doc = duplicate_lines.groupBy(DOC_KEY).agg(
        collect_set("line_no").alias("dropped")
    )

    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduplicated_text = array_join(
        transform(kept_indices, lambda i: get("lines", i)), "\n"
    )
    return (
        join_document_results(docs, duplicates_by_doc, "left")
        .withColumn("lines", split(text_or_empty("row.text"), "\n"))
        .select(
            "row",
            when(isnull("dropped"), col("row.text"))
            .otherwise(deduplicated_text)
            .alias("kept_text"),
            size("lines").cast("bigint").alias("n_lines"),
            coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
        )
    )
