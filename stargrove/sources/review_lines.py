"""Read and parse reviews in JSON Lines format.

Files are read as text and parsed with an explicit schema. This avoids a schema inference pass and
preserves the raw line for quarantine.
"""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    trim,
    when,
)

from stargrove.functions.json_objects import raw_field_value, parse_object
from stargrove.functions.numbers import parse_decimal
from stargrove.operators.joins import skew_aware_join
from stargrove.runtime.storage import is_complete, mark_complete, materialize
from stargrove.sources.reports import replace_folder

# Stars are declared as a string because input files contain both 4 and "4".
REVIEW_SCHEMA = "struct<review_id: string, text: string, stars: string>"
KEPT, BLANK = "kept", "blank"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROWS_PER_SPLIT = 2**33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, folder or glob into a single ``line`` column."""
    return spark.read.text(path).select(col("value").alias("line"))


def read_first_lines(spark: SparkSession, path: str, num_lines: int) -> DataFrame:
    """Read enough leading files to exceed ``num_lines`` lines, or all files if there are too few.

    Returns a ``review_lines`` table, numbered by file name and then by position in the file.
    """
    lines_df = materialize(
        spark.read.text(_list_first_files(spark, path, num_lines) or path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            (monotonically_increasing_id() % _ROWS_PER_SPLIT).alias("position"),
            col("value").alias("line"),
        )
    )
    split_keys = ["file_name", "split_start"]
    split_no = row_number().over(Window.orderBy(*split_keys))
    splits_df = lines_df.select(*split_keys).distinct().withColumn("split_no", split_no)
    line_no = col("split_no") * _ROWS_PER_SPLIT + col("position")
    return skew_aware_join(lines_df, splits_df, split_keys).select(
        line_no.alias("line_no"), "file_name", "line"
    )


def prepare_lines_for_write(lines_df: DataFrame) -> DataFrame:
    """Prepare the ``line`` column to round-trip from any position in a text file.

    Readers strip a byte order mark (BOM) at the start of a file, so a blank line is inserted before
    each line that starts with one.
    """
    line = col("line")
    bom_safe_line = when(line.startswith("\ufeff"), concat(lit("\n"), line)).otherwise(
        line
    )
    return lines_df.select(bom_safe_line.alias("line"))


def stage_lines(lines_df: DataFrame, output: str, reuse: bool = False) -> str:
    """Stage lines as text files in ``<output>/input``, or ``reuse`` a committed copy."""
    spark = lines_df.sparkSession
    folder = f"{output}/input"
    if not (reuse and is_complete(spark, folder)):
        mark_complete(
            spark,
            replace_folder(prepare_lines_for_write(lines_df), output, "input", "text"),
        )
    return folder


def filter_candidate_lines(lines_df: DataFrame) -> DataFrame:
    """Filter to lines that could contain a review, without parsing them."""
    return lines_df.filter(col("line").contains("{") & col("line").contains(":"))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line, adding ``review_id``, ``text``, ``label`` and the validation ``outcome``."""
    # The generator blocks predicate pushdown, which would make every filter parse the line again.
    parsed_record = explode(array(parse_object("line", REVIEW_SCHEMA, "review_id")))
    record = col("record")
    fields = [
        raw_field_value("line", key, record[key]).alias(key)
        for key in ("review_id", "text")
    ]
    outcome = (
        when(col("line").rlike(r"\A[ \t]*+\z"), BLANK)
        .when(record.isNull(), "malformed")
        .when(record["text"].isNull(), "no_text")
        .when(record["stars"].isNull(), "no_stars")
        .when(col("label").isNull(), "bad_stars")
        .otherwise(KEPT)
    )
    return (
        lines_df.withColumn("record", parsed_record)
        .withColumn("label", parse_decimal(trim(record["stars"])))
        .select(*lines_df.columns, *fields, "label", outcome.alias("outcome"))
    )


def select_valid_reviews(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the review ID, text, label and any ``extra_cols`` for valid lines."""
    return parsed_df.filter(col("outcome") == KEPT).select(
        "review_id", "text", "label", *extra_cols
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid, non-blank lines unchanged, with their rejection reason."""
    return parsed_df.filter(~col("outcome").isin(KEPT, BLANK)).select("line", "outcome")


def write_quarantine(parsed_df: DataFrame, output: str) -> None:
    """Write rejected lines as text to ``<output>/quarantine``, partitioned by rejection reason."""
    replace_folder(
        select_rejected_lines(parsed_df), output, "quarantine", "text", by=["outcome"]
    )


def _list_first_files(spark: SparkSession, path: str, num_lines: int) -> list[str]:
    # Spark lists files as URIs but interprets input paths as glob patterns.
    uris = sorted(spark.read.text(path).inputFiles())
    files = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri)) for uri in uris]
    num_files = 1
    while (
        num_files < len(files)
        and spark.read.text(files[:num_files]).count() <= num_lines
    ):
        num_files *= 2
    return files[:num_files]
