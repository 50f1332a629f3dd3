"""SQL parity tests for the corpus queries and end-to-end tests for the pipeline."""

import hashlib
from unittest.mock import Mock

import duckdb
import pytest

import corpus_pipeline
from stargrove.llm import __main__ as command_line
from stargrove.llm import queries, queries_sql
from stargrove.runtime.storage import scratch_table
from tests.helpers import assert_same_rows, to_sorted_rows, read_table_rows
from tests.llm.frames import documents

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_lines, queries_sql.REPEATED_LINES),
        (queries.warc_round_trip, queries_sql.WARC_ROUND_TRIP),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["lines", "archives", "benchmark"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
        expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, sample).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tiny):
    def make_text(prefix, num_words=600):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    footer = "the same footer everywhere"
    benchmark_text = read_table_rows(tiny, "benchmark")[0]["text"]
    texts = {
        1: f"{make_text('a')}\n{footer}",
        2: f"{make_text('b')}\n{footer}",
        3: make_text("b").replace(" ", "  "),
        4: f"{make_text('c')} {benchmark_text}",
        5: "12345 ?!",
        6: None,
        7: "",
        8: make_text("d", 200_000),
        None: make_text("e"),
    }
    rows = [
        (doc_id, text, "en" if doc_id == 1 else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs = input_docs = documents(spark, [*rows, rows[0]], SCHEMA)
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch_table(stage(spark, docs, tiny))
        assert docs.dtypes == input_docs.dtypes
        ids_per_stage.append(
            [doc_id for (doc_id,) in to_sorted_rows(docs.select("doc_id"))]
        )
    assert ids_per_stage == [[1, 1, 2, 3, 4, 8, None]] * 2 + [
        [1, 2, 4, 8, None],
        [1, 2, 8, None],
    ]

    expected_texts = {1: texts[1], 2: make_text("b"), 8: texts[8], None: texts[None]}
    assert dict(to_sorted_rows(docs.select("doc_id", "n_chars"))) == {
        doc_id: len(text) for doc_id, text in expected_texts.items()
    }
    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs, tiny)
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected_texts.items()
    }
    assert dict(to_sorted_rows(tokens_df.select("doc_id", "decoded_sha256"))) == digests


@pytest.mark.parametrize("stage_no, kept", list(enumerate((3, 6, 2, 6, 6))))
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tiny, stage_no, kept):
    _, stage = corpus_pipeline.STAGES[stage_no]
    rows = [(None,) * 5, (1, None, "en", "a", 0), (2, "", None, None, None)]
    rows += [(3, "tied text", None, None, 9)] * 2 + [(None, "tied text", None, None, 9)]
    assert stage(spark, documents(spark, rows, SCHEMA), tiny).count() == kept


def test_cli_runs_query(spark, tiny, output, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda name: spark)
    command_line.main(["shard_manifest", tiny, output])
    assert spark.read.parquet(f"{output}/result").count() == len(
        read_table_rows(tiny, "documents")
    )


def test_cli_runs_and_resumes_pipeline(spark, tiny, output, monkeypatch):
    even_stage = Mock(
        side_effect=lambda spark, docs, sf_dir: docs.filter("doc_id % 2 = 0")
    )
    monkeypatch.setattr(corpus_pipeline, "get_session", lambda name: spark)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", even_stage), corpus_pipeline.STAGES[-1]]
    )
    for _ in range(2):
        corpus_pipeline.main([tiny, output])
    expected_ids = [
        (row["doc_id"],)
        for row in read_table_rows(tiny, "documents")
        if row["doc_id"] % 2 == 0
    ]
    assert to_sorted_rows(
        spark.read.parquet(f"{output}/tokens").select("doc_id")
    ) == sorted(expected_ids)
    assert even_stage.call_count == 1


def test_all_stages_handle_empty_input(spark, tiny):
    docs = documents(spark, [], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = scratch_table(stage(spark, docs, tiny))
    assert docs.collect() == []


def test_pipeline_retains_and_tokenizes_most_sample_documents(spark, tiny):
    results = corpus_pipeline.run(spark, tiny).collect()
    assert 0.7 < len(results) / len(read_table_rows(tiny, "documents")) < 1
    assert len({row.decoded_sha256 for row in results}) == len(results)
    assert all(len(row.ids) == row.n_tokens for row in results)
