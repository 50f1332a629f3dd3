"""Read and write pages as WARC archives, deduplicating large payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    length,
    lit,
    sha1,
    split_part,
    struct,
    substr,
    when,
)

from stargrove.llm.documents import utf8_bytes
from stargrove.llm.warc_source import RESPONSE, REVISIT, read_warc, write_warc
from stargrove.operators.joins import skew_aware_join
from stargrove.runtime.storage import scratch_table

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 1000
_DIGEST_PREFIX = "sha1:"


def archive_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write one WARC record per row under ``path``, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response and the others as revisits of it. Only digests are shuffled to find
    duplicates.

    Null HTML becomes an empty payload, long payloads are not truncated, and a null URL becomes
    ``about:blank``. Null ids sort lowest. Rows that tie for the largest id are all stored as
    responses. Other columns are ignored. Empty input produces an empty directory.
    """
    captures = pages.select(
        "page_id", "url", utf8_bytes("html").alias("payload")
    ).withColumns({"digest": sha1("payload"), "payload_length": length("payload")})
    id_struct = struct("page_id")
    originals = scratch_table(
        captures.filter(col("payload_length") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max("page_id").alias("original"),
            (F.min(id_struct) < F.max(id_struct)).alias("is_shared"),
        )
        .filter("is_shared")
    )
    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(col("original"))
    records = skew_aware_join(captures, originals, ["digest"], "left").select(
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        _build_record_id("page_id").alias("record_id"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        concat(lit(_DIGEST_PREFIX), "digest").alias("payload_digest"),
        when(is_revisit, _build_record_id("original")).alias("refers_to"),
        lit("text/html; charset=utf-8").alias("payload_type"),
        "payload_length",
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read each page's record metadata from archives written by :func:`archive_pages`.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    Size and digest are computed from the payload for responses; revisits use their declared values.
    """
    common_columns = ["record_type", "record_id", "refers_to"]

    def read_records(record_type: str, *columns: str) -> DataFrame:
        return read_warc(
            spark, path, [*common_columns, *columns], col("record_type") == record_type
        )

    def select_metadata(records: DataFrame, size: Column, digest: Column) -> DataFrame:
        return records.select(
            _parse_page_id("record_id").alias("page_id"),
            size.cast("bigint").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            _parse_page_id("refers_to").alias("refers_to"),
        )

    declared_digest = substr("payload_digest", lit(len(_DIGEST_PREFIX) + 1))
    responses = select_metadata(
        read_records(RESPONSE, "payload"), length("payload"), sha1("payload")
    )
    revisits = read_records(REVISIT, "payload_length", "payload_digest")
    return responses.union(
        select_metadata(revisits, col("payload_length"), declared_digest)
    )


def _build_record_id(page_id_col: str) -> Column:
    page_id_str = coalesce(col(page_id_col).cast("string"), lit(""))
    return concat(lit("<urn:page:"), page_id_str, lit(":"), "digest", lit(">"))


def _parse_page_id(record_id_col: str) -> Column:
    return split_part(record_id_col, lit(":"), lit(3)).try_cast("bigint")
