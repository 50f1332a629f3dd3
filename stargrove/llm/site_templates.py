"""Extract the main text of web pages by detecting and removing site templates.

DOM subtrees are hashed, counted per host, and removed if they appear on many of the host's pages.
A subtree is at least as frequent as any of its ancestors, so only subtrees that directly contain
text need to be counted. Frequency cannot detect boilerplate that changes on every page, such as ads
and user comments, or the template of a host with a single page; those cases rely on the page's own
markup.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from stargrove.llm.batches import text_chunks
from stargrove.llm.documents import text_or_empty, utf8_bytes
from stargrove.llm.html_blocks import UNMARKED, extract_blocks
from stargrove.operators.joins import skew_aware_join
from stargrove.runtime.storage import scratch_table

_NO_HOST = ""
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
_BLOCK_FIELDS = {
    "text": pa.string(),
    "subtree": pa.int64(),
    "region": pa.int8(),
    "furniture": pa.bool_(),
}
_BLOCK_LIST_TYPE = pa.list_(pa.struct(_BLOCK_FIELDS))


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count and fraction of a host's distinct pages a template subtree must appear on."""

    pages: int
    share: float

    def reached(self) -> Column:
        """Return whether a subtree found on ``pages`` of ``host_pages`` meets the threshold."""
        return col("pages") >= greatest(lit(self.pages), col("host_pages") * self.share)


AROUND_CONTENT_THRESHOLD = TemplateThreshold(pages=3, share=0.4)
# Use a stricter threshold inside regions marked as content, since articles can quote each other.
WITHIN_CONTENT_THRESHOLD = TemplateThreshold(pages=5, share=0.8)


def extract_main_text(
    pages: DataFrame,
    around_content: TemplateThreshold = AROUND_CONTENT_THRESHOLD,
    within_content: TemplateThreshold = WITHIN_CONTENT_THRESHOLD,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_template_blocks`` (template blocks removed).

    The text consists of the remaining blocks in page order, separated by blank lines. If any are
    marked as an article, or failing that as main content, only those blocks are used.

    Null or empty HTML produces empty text, and long or malformed HTML is parsed in full. A page
    whose URL is null or lacks a host has no template. Duplicate pages count once, so their article
    is not mistaken for a template. Every row is returned, even if its id is null or duplicated.
    Other columns are ignored. Empty input produces an empty result.
    """
    parsed = scratch_table(parse_pages(pages))
    templates = scratch_table(
        detect_site_templates(parsed, around_content, within_content)
    )

    def is_not_template(block: Column) -> Column:
        return ~coalesce(array_contains("template", block["subtree"]), lit(False))

    main_blocks = F.filter("content", lambda block: block["region"] == col("region"))
    return (
        skew_aware_join(parsed, templates, ["host"], "left")
        .withColumn("own", F.filter("blocks", is_not_template))
        .withColumn("content", _remove_boilerplate("own"))
        # Use a generator (explode) so the maximum is evaluated once per row, not once per block.
        .withColumn("region", explode(array(array_max("content.region"))))
        .select(
            "page_id",
            "url",
            array_join(main_blocks["text"], "\n\n").alias("text"),
            (size("blocks") - size("own")).cast("bigint").alias("n_template_blocks"),
        )
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``page_id``, ``url``, ``host`` and text ``blocks``."""

    @arrow_udf(from_arrow_type(_BLOCK_LIST_TYPE))
    def extract_blocks_udf(html_batch: pa.Array) -> pa.Array:
        chunks = (
            [extract_blocks(html.decode(errors="replace")) for html in chunk]
            for chunk in text_chunks(html_batch)
        )
        return pa.concat_arrays([pa.array(chunk, _BLOCK_LIST_TYPE) for chunk in chunks])

    host = lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    return pages.select(
        "page_id",
        "url",
        host.alias("host"),
        extract_blocks_udf(utf8_bytes("html")).alias("blocks"),
    )


def detect_site_templates(
    parsed: DataFrame,
    around_content: TemplateThreshold = AROUND_CONTENT_THRESHOLD,
    within_content: TemplateThreshold = WITHIN_CONTENT_THRESHOLD,
) -> DataFrame:
    """Return each ``host`` with its ``template``, an array of the hashes of its frequent subtrees.

    Hosts without a template are omitted. Each subtree must appear on a minimum fraction of the
    host's pages, so the array holds at most a few pages' worth of hashes.
    """
    tagged_subtrees = transform(
        "blocks",
        lambda block: struct(
            block["subtree"].alias("subtree"),
            (block["region"] != UNMARKED).alias("in_content"),
        ),
    )
    distinct_pages = scratch_table(
        parsed.where(col("host") != _NO_HOST)
        .groupBy(
            "host", xxhash64(_remove_boilerplate("blocks")["subtree"]).alias("content")
        )
        .agg(F.min(array_distinct(tagged_subtrees)).alias("subtrees"))
    )
    frequent_subtrees = (
        distinct_pages.select("host", inline("subtrees"))
        .groupBy("host", "subtree", "in_content")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min(around_content.pages, within_content.pages))
    )
    host_page_counts = distinct_pages.groupBy("host").agg(
        count("*").alias("host_pages")
    )
    return (
        skew_aware_join(frequent_subtrees, host_page_counts, ["host"])
        .where(
            when(col("in_content"), within_content.reached()).otherwise(
                around_content.reached()
            )
        )
        .groupBy("host")
        .agg(collect_set("subtree").alias("template"))
    )


def _remove_boilerplate(blocks_col: str) -> Column:
    return F.filter(blocks_col, lambda block: ~block["furniture"])
