"""Check that terms and feature vectors match those from MLlib's built-in pipeline stages."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    NGram,
    StopWordsRemover,
    Tokenizer,
)

from stargrove.functions.draws import TEST, TRAIN
from stargrove.functions.text import exclude_negations
from stargrove.operators.features import (
    collect_vocabulary,
    hashed_features,
    vocabulary_counts,
    vocabulary_features,
    with_tfidf,
)
from stargrove.operators.terms import MAX_VOCABULARY_SIZE, learn_vocabulary, with_terms
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.settings import MAX_NUM_FEATURES
from tests.awkward_tables import STOP_WORDS, TEXTS
from tests.brute_force import reference_terms
from tests.helpers import assert_same_rows


def make_reviews_df(spark, texts):
    rows = [(i, text, TRAIN if i % 4 else TEST) for i, text in enumerate(texts)]
    return create_local_dataframe(spark, rows, "no int, text string, side string")


@pytest.fixture(scope="module")
def texts():
    rng = Random(3)
    fragments = ["Good", "soup", "THE", "not", "é", "良", *" \t\n\x0b\x0c\r\xa0   "]
    return TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)
    ]


@pytest.fixture(scope="module")
def terms(spark, texts):
    return with_terms(make_reviews_df(spark, texts), STOP_WORDS).select(
        "no", "side", "terms"
    )


def test_tokens_and_bigrams_match_mllib(spark, texts):
    # MLlib's Tokenizer lowercases by locale, and in Turkish "I" becomes a dotless i.
    reviews_df = make_reviews_df(spark, [text for text in texts if "I" not in text])
    expected_df = Tokenizer(inputCol="text", outputCol="words").transform(reviews_df)
    remover = StopWordsRemover(
        inputCol="words", outputCol="unigrams", stopWords=STOP_WORDS
    )
    expected_df = NGram(inputCol="unigrams", outputCol="bigrams").transform(
        remover.transform(expected_df)
    )

    assert_same_rows(with_terms(reviews_df, STOP_WORDS).drop("terms"), expected_df)


def test_lowercasing_uses_locale_independent_unicode_rules(spark):
    text = "FINE İ ΟΔΟΣ ΣΟΦΟΣ. ẞ"
    assert with_terms(
        make_reviews_df(spark, [text]), []
    ).first().words == text.lower().split(" ")


def test_excludes_negations_from_stop_words():
    assert exclude_negations(["the", "not", "no", "isn't", "it's", "now"]) == [
        "the",
        "it's",
        "now",
    ]


def test_hashed_weights_match_mllib_idf_on_train_split(terms):
    features = hashed_features(terms, 1000)
    idf_model = IDF(inputCol="counts", outputCol="stock").fit(features.train)

    np.testing.assert_allclose(features.weights, idf_model.idf.toArray())
    for row in idf_model.transform(
        with_tfidf(features.test, features.weights)
    ).collect():
        np.testing.assert_allclose(row.features.toArray(), row.stock.toArray())


@pytest.mark.parametrize("size", [1, 7, 150, 100_000])
def test_vocabulary_contains_most_frequent_terms_in_deterministic_order(
    terms, texts, size
):
    counts = Counter(
        term for text in texts for term in reference_terms(text, STOP_WORDS)
    )
    vocabulary, _ = collect_vocabulary(learn_vocabulary(terms, size))
    assert vocabulary == sorted(counts, key=lambda term: (-counts[term], term))[:size]


def test_vocabulary_counts_match_count_vectorizer(terms):
    vocabulary = ["soup", "", "good soup", " ", "良"]
    expected_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "counts"
    ).transform(terms)
    assert (
        vocabulary_counts(terms, vocabulary).collect()
        == expected_df.drop("terms").collect()
    )


def test_holdout_terms_do_not_leak_into_vocabulary(spark):
    terms_df = with_terms(
        make_reviews_df(spark, ["secret secret secret", "the", "the"]), STOP_WORDS
    )
    assert [
        r.counts.numNonzeros() for r in vocabulary_features(terms_df, 10).rows.collect()
    ] == [0] * 3


def test_rejects_feature_dimensions_too_large_to_broadcast(terms):
    with pytest.raises(ValueError, match="at most"):
        hashed_features(terms, MAX_NUM_FEATURES + 1)
    with pytest.raises(ValueError, match="at most"):
        vocabulary_features(terms, MAX_VOCABULARY_SIZE + 1)
