"""Detect credentials in text using only DataFrame functions.

Fixed patterns match assignments to well-known names, access key ids and long hexadecimal strings.
In addition, every long token is run through a set of randomness tests and is reported unless the
null hypothesis of randomness is rejected.

Rejections are decided across the whole corpus with the Benjamini-Hochberg procedure, which bounds
the expected fraction of truly random tokens among those rejected. Test power grows with token
length, so the procedure is stratified by encoding and length class.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    get,
    isnotnull,
    length,
    lit,
    log10,
    log2,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stargrove.functions.numbers import once
from stargrove.llm.documents import DOC_KEY, document_key, text_or_empty
from stargrove.llm.randomness import with_randomness_tests
from stargrove.runtime.storage import scratch_table

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")
SECRET_NAMES = "password|passwd|secret|token|api_?key"
PATTERNS = {
    ASSIGN: rf"""(?i)({SECRET_NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    ACCESS: r"AKIA[A-Z0-9]{12,}",
    HEX: r"[0-9a-f]{32,}",
    RANDOM: r"[A-Za-z0-9+/_-]{20,}",
}
MIN_ASSIGNED_LENGTH = 8
FALSE_DISCOVERY_RATE = 0.01

# Rounding p-values up to log-scale levels preserves FDR control and bounds the histogram size.
_LEVELS_PER_DECADE = 50
_MIN_P_VALUE = 1e-30
_STRATUM_KEYS = ["encoding", "length_class"]


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` of the secrets detected in its text.

    Each span has a start, end and kind, plus an encoding and p-value for random tokens. Offsets are
    zero-based, end-exclusive and measured in code points. Spans are sorted by start, then by kind.
    An assignment's span covers the whole match, including the name. A random token inside a
    fixed-pattern span is not reported again. Text is read once and is never stored or shuffled.

    Null or empty text has no spans, and long text is scanned in full. Every row is returned with
    the spans of its own text, even if its id is null or duplicated; identical rows count once
    towards the thresholds. Other columns are ignored. Empty input produces an empty result.
    """
    scanned = scratch_table(_scan(docs))
    matches = scratch_table(
        _locate_matches(scanned.filter(isnotnull("kind_no")).distinct())
    )
    is_pattern = col("kind_no") != KINDS.index(RANDOM)
    doc_window = Window.partitionBy(DOC_KEY).orderBy("start", "kind_no")
    max_pattern_end = coalesce(
        F.max(when(is_pattern, col("end"))).over(doc_window), lit(0)
    )
    is_rejected = coalesce(col("level") >= col("dismissal_level"), lit(False))
    span = struct("start", "kind_no", "end", "encoding", "p_value")
    spans_by_doc = (
        matches.join(
            broadcast(compute_rejection_levels(matches, false_discovery_rate)),
            _STRATUM_KEYS,
            "left",
        )
        .filter(is_pattern | (isnotnull("p_value") & ~is_rejected))
        .withColumn("covered_to", max_pattern_end)
        .filter(is_pattern | (col("end") > col("covered_to")))
        .groupBy(DOC_KEY)
        .agg(
            transform(sort_array(collect_list(span)), _build_span_struct).alias("spans")
        )
    )
    doc_keys = scanned.filter(coalesce("row_no", lit(0)) == 0).select(DOC_KEY)
    spans = coalesce("spans", array()).alias("spans")
    return doc_keys.join(spans_by_doc, DOC_KEY, "left").select(
        f"{DOC_KEY}.doc_id", spans
    )


def p_value_level(p_value: Column) -> Column:
    """Quantize a p-value to a log-scale level; smaller p-values get higher levels."""
    clamped = when(p_value < _MIN_P_VALUE, _MIN_P_VALUE).otherwise(p_value)
    return floor(-log10(clamped) * _LEVELS_PER_DECADE)


def compute_rejection_levels(
    matches: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return the lowest ``level`` that rejects randomness, per ``encoding`` and ``length_class``.

    The result has at most a few hundred rows. Strata with no rejections are omitted.
    """
    histogram = (
        matches.filter(isnotnull("level")).groupBy(*_STRATUM_KEYS, "level").count()
    )
    stratum_window = Window.partitionBy(*_STRATUM_KEYS)
    rank = F.sum("count").over(stratum_window.orderBy(desc("level")))
    return (
        histogram.withColumn(
            "allowed", false_discovery_rate * rank / F.sum("count").over(stratum_window)
        )
        .filter(F.pow(10, -col("level") / _LEVELS_PER_DECADE) <= col("allowed"))
        .groupBy(*_STRATUM_KEYS)
        .agg(F.min("level").alias("dismissal_level"))
    )


def _scan(docs: DataFrame) -> DataFrame:
    """Return one row per match, indexed by ``row_no``, or a row of nulls if a document has none."""
    exploded_matches = posexplode_outer(concat(*map(_extract_matches, KINDS))).alias(
        "row_no", "found"
    )
    kind_no, match = col("kind_no"), col("match")
    assigned_value = regexp_extract(
        when(kind_no == KINDS.index(ASSIGN), match), PATTERNS[ASSIGN], 2
    )
    candidates = (
        docs.select(document_key(), text_or_empty().alias("text"))
        .select(DOC_KEY, exploded_matches)
        .select(DOC_KEY, "row_no", "found.*")
        .withColumn("token", when(kind_no == KINDS.index(RANDOM), match))
    )
    return with_randomness_tests(candidates).select(
        *(DOC_KEY, "row_no", "kind_no", "gap", "encoding", "p_value"),
        length(match).alias("length"),
        coalesce(length(assigned_value) >= MIN_ASSIGNED_LENGTH, lit(True)).alias(
            "counts"
        ),
    )


def _extract_matches(kind: str) -> Column:
    """Extract a pattern's matches from ``text``, each with the length of the ``gap`` before it."""

    def with_gaps(matches: Column) -> Column:
        gaps = F.slice(split("text", PATTERNS[kind]), 1, size(matches))
        return when(size(matches) > 0, zip_with(matches, gaps, to_struct)).otherwise(
            array()
        )

    def to_struct(match: Column, gap: Column) -> Column:
        kind_no = lit(KINDS.index(kind)).alias("kind_no")
        return struct(kind_no, match.alias("match"), length(gap).alias("gap"))

    return once(regexp_extract_all("text", lit(PATTERNS[kind]), 0), with_gaps)


def _locate_matches(matches: DataFrame) -> DataFrame:
    """Return valid matches, with ``start`` and ``end`` from a running sum of gaps and lengths."""
    offset_window = Window.partitionBy(DOC_KEY, "kind_no").orderBy("row_no")
    return (
        matches.withColumn("end", F.sum(col("gap") + col("length")).over(offset_window))
        .filter("counts")
        .select(
            *(DOC_KEY, "kind_no", "end", "encoding", "p_value"),
            (col("end") - col("length")).alias("start"),
            floor(2 * log2("length")).alias("length_class"),
            p_value_level(col("p_value")).alias("level"),
        )
    )


def _build_span_struct(span: Column) -> Column:
    kind = get(array(*map(lit, KINDS)), span["kind_no"]).alias("kind")
    start, end, *extra_fields = (
        span[name].alias(name) for name in ("start", "end", "encoding", "p_value")
    )
    return struct(start, end, kind, *extra_fields)
