"""Corpus preparation pipeline, from raw documents to token ids.

Each stage consumes the output of the previous one. All but the last preserve the document schema,
including any extra columns. Texts are never truncated, a null ``doc_id`` sorts last, and every
stage accepts an empty DataFrame.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from stargrove.llm.decontamination import drop_contaminated
from stargrove.llm.documents import read_corpus
from stargrove.llm.language_id import fit_language_model, filter_by_language
from stargrove.llm.line_dedup import deduplicate_lines
from stargrove.llm.queries import token_digests
from stargrove.llm.simhash import drop_near_duplicates
from stargrove.llm.stages import run_with_checkpoints
from stargrove.runtime.session import get_session
from stargrove.runtime.storage import scratch_table
from stargrove.sources.reports import store_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be clearly identified.

    This includes null and empty texts. Rows with a null ``lang`` are classified but excluded from
    training, and duplicate rows are kept or dropped together. If no row is labelled, every text
    that contains a letter is kept.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines, keeping each only in the first document that contains it.

    No documents are dropped, and ``n_chars`` is recomputed from the new text. Null texts stay null,
    and duplicate rows remain identical.
    """
    row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    return deduplicate_lines(docs).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash matches.

    Texts without words, including nulls, form one component. At most one copy of a row is kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with any benchmark item in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests to verify that they decode to its text.

    A null or empty text has no tokens, and duplicate rows each produce their own output.
    """
    return token_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write its result to ``<output>/tokens``.

    Intermediate results are checkpointed in ``<output>/stages`` for reuse by later runs.
    """
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the result")
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stargrove").setLevel(logging.INFO)

    spark = get_session("corpus pipeline")
    cleaned_docs = run_with_checkpoints(
        spark, STAGES[:-1], options.data_dir, f"{options.output}/stages"
    )
    store_table(
        tokenize(spark, cleaned_docs, options.data_dir), options.output, "tokens"
    )


if __name__ == "__main__":
    main()
