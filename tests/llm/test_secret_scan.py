"""Tests for secret scanning: regex rules, statistical randomness tests and rejection thresholds.

All credentials in this file are fake test data.
"""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from stargrove.llm import secret_scan
from stargrove.llm.queries import secret_spans
from stargrove.llm.randomness import (
    ALPHABETS,
    chi_squared_tail,
    normal_tail,
    with_randomness_tests,
)
from stargrove.llm.secret_scan import (
    compute_rejection_levels,
    find_secrets,
    p_value_level,
)
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.runtime.storage import scratch_table
from tests.helpers import physical_plan, to_sorted_rows
from tests.llm.frames import documents, random_text

ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (
        f"(?ai)(password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def reference_secret_scan(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized_spans = ",".join(span[2] for span in sorted(spans))
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def random_token(rng, encoding, length):
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


def run_randomness_tests(spark, tokens):
    return with_randomness_tests(
        create_local_dataframe(spark, zip(tokens), "token string")
    ).collect()


def test_pattern_scan_matches_reference_including_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Secret",
        "paſſwd",
        "toKen",
        "=",
        ": ",
        " ",
        '"',
        "'",
    ]
    fragments += ["AKIA", "ABCDEF123456", "0123456789abcdef", "abcd", "😀", "é", "\n"]
    fragments += ["token=", "f" * 15]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(300)]
    rows += [(-1, None), (-2, ""), (None, "token=12345678"), rows[0]]
    rows += [(0, "token=secret = 12345678")]
    rows += [(-3, random_text(1, 300_000) + " passwd:abcdefgh" * 20_000)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    actual = secret_spans(spark, str(tmp_path)).collect()
    expected = [(doc_id, *reference_secret_scan(text)) for doc_id, text in rows]
    assert all(
        sum(row[count_index] for row in expected[:300]) > 10
        for count_index in (1, 2, 3)
    )
    assert to_sorted_rows(row[:5] for row in actual) == to_sorted_rows(expected)
    for row in actual:
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("random")
        )
        assert hashlib.sha256(pattern_spans.encode()).hexdigest() == row.base_sha256
    assert find_secrets(documents(spark, [])).collect() == []


def test_normal_and_chi_squared_tail_probabilities(spark):
    z_scores = (-2.0, 0.0, 1.0, 3.0, 5.0)
    tails = [normal_tail(lit(z)) for z in z_scores] + [
        chi_squared_tail(lit(25.0), lit(15))
    ]
    expected = [math.erfc(z / 2**0.5) / 2 for z in z_scores] + [0.05]
    assert list(spark.range(1).select(*tails).first()) == pytest.approx(
        expected, rel=0.01
    )


def test_each_randomness_test_detects_its_target_pattern(spark):
    cases = {
        "p_symbols": "1c77c11cc17c7711c71c17c7711cc7171c77c171",
        "p_classes": "thequickbrownfxjmpsvlazydg",
        "p_runs": "08192a3b4c5d6e7f" * 2,
        "p_serial": "0123456789abcdeffedcba9876543210",
    }
    for (p_value_column, token), row in zip(
        cases.items(), run_randomness_tests(spark, cases.values())
    ):
        assert row.token == token and row[p_value_column] < 1e-4 and row.p_value < 1e-3


def test_random_tokens_get_correct_encoding_and_calibrated_p_values(spark):
    rng = random.Random(1)
    encoding_by_token = {
        random_token(rng, encoding, 400): encoding for encoding in ALPHABETS
    }
    assert {
        row.token: row.encoding
        for row in run_randomness_tests(spark, encoding_by_token)
    } == encoding_by_token
    assert {
        row.p_value
        for row in run_randomness_tests(spark, ["1" * 30, "a-b/c", "a", "", None])
    } == {None}

    short_tokens = [
        random_token(rng, encoding, length)
        for encoding in ALPHABETS
        for length in (24, 40) * 100
    ]
    p_values = [row.p_value for row in run_randomness_tests(spark, short_tokens)]
    assert 0.01 < sum(p <= 0.05 for p in p_values) / len(short_tokens) < 0.07


def test_flags_random_tokens_but_not_long_words(spark):
    rng = random.Random(2)
    secrets = [
        random_token(rng, encoding, 28)
        for encoding in ("base32", "base62", "base64url") * 40
    ]
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "INTERNATIONALIZATIONS",
        "AbstractSingletonProxyFactoryBeanDefinitionReader",
        "com/articles/2024/november/weather",
        "a-rather-long-slug-of-a-blog-post",
        "12345678901234567890123",
        "-" * 40,
    ]
    tokens = secrets + non_secrets * 20
    rows = [(doc_id, f"é {token} ") for doc_id, token in enumerate(tokens)] + [
        (-1, f"token={secrets[0]}")
    ]
    spans_by_doc = dict(find_secrets(documents(spark, rows)).collect())
    assert [span.kind for span in spans_by_doc.pop(-1)] == ["assign"]
    assert {span[:3] for spans in spans_by_doc.values() for span in spans} == {
        (2, 30, "random")
    }
    flagged_tokens = {tokens[doc_id] for doc_id, spans in spans_by_doc.items() if spans}
    assert flagged_tokens <= set(secrets) and len(flagged_tokens) >= 0.95 * len(secrets)


def test_rejection_thresholds_follow_step_up_procedure_per_stratum(spark):
    strata = {8: [0.001, 0.024, 0.025, 0.2, 0.9], 9: [0.025, 0.2, 0.5, 0.9]}
    rows = [
        ("hex", length_class, p)
        for length_class, p_values in strata.items()
        for p in p_values
    ]
    p_values_df = create_local_dataframe(
        spark, rows, "encoding string, length_class int, p double"
    )
    p_values_df = p_values_df.withColumn("level", p_value_level(col("p")))
    joined_df = p_values_df.join(
        compute_rejection_levels(p_values_df, 0.05), ["encoding", "length_class"]
    )
    rejected_df = joined_df.where("level >= dismissal_level").select(
        "length_class", "p"
    )
    assert to_sorted_rows(rejected_df) == [(8, 0.001), (8, 0.024), (8, 0.025)]


def test_scan_uses_no_python_udfs_and_persists_no_plaintext(spark, monkeypatch):
    persisted_dfs = []

    def scratch_table_spy(df):
        persisted_dfs.append(df)
        return scratch_table(df)

    monkeypatch.setattr(secret_scan, "scratch_table", scratch_table_spy)
    result_df = find_secrets(documents(spark, [(1, "password: hunter2hunter2")]))
    for df in (*persisted_dfs, result_df):
        assert not re.search("EvalPython|InArrow|InPandas", physical_plan(df))
        assert "hunter" not in str(df.collect())
