"""Corpus queries that apply each operator to a full table, with digests for comparing runs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from stargrove.llm.byte_pairs import read_ranks
from stargrove.llm.decontamination import find_contamination
from stargrove.llm.documents import read_corpus, utf8_bytes
from stargrove.llm.language_id import fit_language_model, identify_languages
from stargrove.llm.line_dedup import deduplicate_lines
from stargrove.llm.neighbours import nearest_neighbours
from stargrove.llm.page_archives import archive_pages, read_archived_pages
from stargrove.llm.secret_scan import ACCESS, ASSIGN, HEX, RANDOM, find_secrets
from stargrove.llm.sharding import assign_shards, shard_for_key
from stargrove.llm.simhash import near_duplicate_groups
from stargrove.llm.site_templates import extract_main_text
from stargrove.llm.tokenization import encode_and_decode
from stargrove.runtime.storage import create_scratch_folder

SHARDS = 8
# Vectors whose id is a multiple of this value are used as query vectors.
QUERY_STRIDE = 50
RANK_FILE = "byte_bpe_50k.tiktoken"


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing its site's template."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a digest of the kept text."""
    deduplicated = deduplicate_lines(read_corpus(spark, data_dir, "documents"))
    digest = sha2(utf8_bytes("kept_text"), 256).alias("kept_sha256")
    return deduplicated.select("row.doc_id", "n_lines", "n_dropped", digest)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read back their record metadata."""
    archive_dir = output or create_scratch_folder(spark, "archives")
    archive_pages(read_corpus(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir)


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Return each document's shard and slot, and its shard after resizing to ``shards + 1``.

    ``size`` is the text's byte length plus one for a separator. ``law`` records that the shard
    assignment depends only on the key.
    """
    entries = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (length(utf8_bytes()) + 1).cast("bigint").alias("size"),
        crc32(utf8_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
        shard_for_key("doc_id", shards + 1).alias("grown_shard"),
    )
    columns = ("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    return assign_shards(entries, "doc_id", shards).select(*columns)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for every fiftieth embedding."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document and decode it again; see :func:`token_digests`."""
    return token_digests(read_corpus(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and decoded text.

    The rank file is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    ranks = read_ranks(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    return encode_and_decode(docs, ranks).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~col("held_out")))
    predictions = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of fixed-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    def serialize_spans(*kinds: str) -> Column:
        return array_join(transform(filter_spans(*kinds), format_span), ",")

    pattern_kinds = (ASSIGN, ACCESS, HEX)
    return find_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(serialize_spans(*pattern_kinds), 256).alias("base_sha256"),
        serialize_spans(*pattern_kinds, RANDOM).alias("spans"),
    )
