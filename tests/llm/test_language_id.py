"""Tests for the GRU network and language identification."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from stargrove.llm.gru import Network, split_into_windows
from stargrove.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from stargrove.llm.queries import document_languages
from tests.helpers import to_sorted_rows, read_table_rows
from tests.llm.frames import documents

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
FAST_TRAINING = TrainingConfig(steps=80, hidden=8, window_bytes=16)
# Two synthetic languages that share an alphabet and differ only in character order.
TRAINING_ROWS = [
    (1, "abc" * 70, "up"),
    (2, "cba" * 70, "down"),
    (3, "abc", None),
    (4, None, "none"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, TRAINING_ROWS, LABELLED_SCHEMA), FAST_TRAINING
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(*(param.astype(float) for param in Network.untrained(4, 3, rng)))
    (windows, _), labels = split_into_windows([b"abcab", b"ba", b"ccba"], 5), np.array(
        [0, 2, 1]
    )
    _, gradients = network.loss_and_gradient(windows, labels)
    for name, weights, gradient in zip(Network._fields, network, gradients):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        loss_plus, loss_minus = (
            network._replace(**{name: weights + step}).loss_and_gradient(
                windows, labels
            )[0]
            for step in (perturbation, -perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_network_is_bidirectional_and_ignores_padding():
    network = Network.untrained(4, 2, np.random.default_rng(1))

    def predict_middle_byte(text, width=3):
        return network.probabilities(split_into_windows([text], width)[0])[1, 0, 0]

    assert (
        len(
            {
                predict_middle_byte(b"abc"),
                predict_middle_byte(b"xbc"),
                predict_middle_byte(b"abx"),
            }
        )
        == 3
    )
    assert predict_middle_byte(b"abc", width=9) == pytest.approx(
        predict_middle_byte(b"abc")
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    predictions = document_languages(spark, sample).collect()
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    assert len(predictions) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )

    masked_lang = when(expr("crc32(CAST(doc_id AS string)) % 3 = 1"), "xx").otherwise(
        col("lang")
    )
    masked_df = spark.read.parquet(f"{sample}/documents.parquet").withColumn(
        "lang", masked_lang
    )
    masked_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_df = document_languages(spark, str(tmp_path)).drop("score")
    assert to_sorted_rows(rerun_df) == sorted(row[:3] for row in predictions)


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = "abc" * 100_000 + "cba" * 300_000
    rows = [(1, None), (2, ""), (3, "12 ?! 😀"), (4, "abcabcabc"), (4, "abcabcabc")]
    rows += [(5, mixed_language_text), (None, "cbacbacba")]
    predictions = identify_languages(
        documents(spark, rows).withColumn("score", lit("old")), model
    )
    predictions = to_sorted_rows(
        predictions.select("doc_id", "lang_pred", "score", col("probabilities")["up"])
    )
    assert model.languages == ["down", "up"]
    assert [row[1] for row in predictions] == ["und"] * 3 + ["up", "up", "down", "down"]
    assert [row[2] for row in predictions[:3]] == [0, 0, 0]
    assert predictions[5][2:] == pytest.approx((0.75, 0.25), abs=0.03)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs = documents(
        spark, enumerate(["abc" * 9, "cba" * 9, "abc" * 16 + "cba" * 16, "1"], 1)
    )
    assert filter_by_language(docs, model).columns == docs.columns
    assert to_sorted_rows(filter_by_language(docs, model).select("doc_id")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert to_sorted_rows(
        filter_by_language(docs, model, ["up"], 0.8).select("doc_id")
    ) == [(1,)]


def test_unknown_scripts_contribute_no_probability(spark):
    training_rows = [(1, "abc" * 600 + "α", "latin"), (2, "абв" * 70, "cyrillic")]
    model = fit_language_model(
        documents(spark, training_rows, LABELLED_SCHEMA), FAST_TRAINING
    )
    texts = [
        "абв" * 30,
        "abc" * 30 + "αβγ" * 10,
        "αβγ" * 30,
        "語",
        "abc" + "日本語" * 9,
    ]
    docs = documents(spark, enumerate(texts))
    predictions = identify_languages(docs, model).orderBy("doc_id").collect()
    probability_sums = [sum(row.probabilities.values()) for row in predictions]
    assert probability_sums == pytest.approx([1, 0.75, 0, 0, 0.1], abs=1e-6)
    assert {row.lang_pred for row in predictions} == {"latin", "cyrillic"}
    assert to_sorted_rows(filter_by_language(docs, model).select("doc_id")) == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize("lessons, language", [([], "und"), (TRAINING_ROWS[:1], "up")])
def test_handles_fewer_than_two_training_languages(spark, lessons, language):
    model = fit_language_model(
        documents(spark, lessons, LABELLED_SCHEMA), FAST_TRAINING
    )
    docs = documents(spark, [(1, "text"), (2, None)])
    predictions = identify_languages(docs, model).select("doc_id", "lang_pred")
    assert to_sorted_rows(predictions) == [(1, language), (2, "und")]
    assert to_sorted_rows(filter_by_language(docs, model).select("doc_id")) == [(1,)]
