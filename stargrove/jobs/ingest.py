"""Ingest raw JSON Lines into a table of valid reviews."""

from pyspark.sql import DataFrame, SparkSession

from stargrove.sources.reports import store_table
from stargrove.sources.review_lines import (
    select_valid_reviews,
    parse_lines,
    read_lines,
    write_quarantine,
)


def run_ingest(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Write valid records to ``<output>/reviews`` and invalid ones to ``<output>/quarantine``."""
    parsed = parse_lines(read_lines(spark, input_path))
    write_quarantine(parsed, output)
    return store_table(select_valid_reviews(parsed), output, "reviews")
