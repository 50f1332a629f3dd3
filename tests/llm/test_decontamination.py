"""Tests that winnowing finds exactly the same windows as a brute-force search."""

import random
import re
from unittest.mock import Mock

import numpy as np
import pytest

from stargrove.llm import decontamination
from stargrove.llm.decontamination import drop_contaminated, find_contamination
from stargrove.llm.winnowing import window_minima, winnow
from stargrove.runtime import bounded
from tests.helpers import to_sorted_rows
from tests.llm.frames import documents, random_text

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_contamination(rows, items):
    item_ids_by_window = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids.update(item_ids)
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids - {None})


def run_contamination_search(spark, rows, items, **kwargs):
    return find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA), **kwargs
    )


def assert_matches_reference(spark, rows, items, **kwargs):
    actual_df = run_contamination_search(spark, rows, items, **kwargs).select(
        "doc_id", "n_words", "n_hit", "item_ids"
    )
    assert to_sorted_rows(actual_df) == to_sorted_rows(
        reference_contamination(rows, items)
    )


def test_window_minima_selects_leftmost_minimum_hash():
    hashes = np.array([5, 3, 3, 9, 8, 7, 1], np.uint64) << np.uint64(32)
    assert window_minima(hashes, 3).tolist() == [1, 1, 2, 5, 6]


def test_winnowing_selects_about_one_third_of_ngrams():
    (result,) = winnow([random_text(1, 9000).encode()], [10], 6).to_pylist()
    assert len(result["marks"]) == pytest.approx(3000, rel=0.1)


@pytest.mark.parametrize("gram_words, crowded", [(6, False), (2, True)])
def test_matches_reference_with_small_vocabulary(
    spark, monkeypatch, gram_words, crowded
):
    if crowded:
        monkeypatch.setattr(bounded, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(decontamination, "MOST_BITMAP_BITS", 64)
    rng = random.Random(gram_words)
    rows = [(i, random_text(i, rng.randrange(60), vocabulary=2)) for i in range(150)]
    items = [(i, random_text(-i - 999, 5 + i, vocabulary=2)) for i in range(14)]
    assert_matches_reference(spark, rows, items, gram_words=gram_words)


def test_spans_cover_full_passages_and_ignore_nine_word_matches(spark):
    words = random_text(1, 30).split()
    passages = [
        ", ".join(words[3:28]).upper(),
        " ".join(words[:9]),
        "_".join(words[:10]),
    ]
    (row,) = run_contamination_search(
        spark, [(1, "é " + " x ".join(passages))], [(7, " ".join(words))]
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (47, 35, [7])
    assert [(span.start, span.end) for span in row.spans] == [(1, 26), (37, 47)]


def test_matches_reference_on_edge_cases(spark):
    passage = random_text(1, 12)
    prefix = random_text(1, 6)
    items = [
        (1, passage),
        (1, passage),
        (2, None),
        (3, " ?! "),
        (None, "Lone"),
        (4, "É b"),
    ]
    items += [(5, "la " * 40)]
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (3, "lone"),
        (None, "É, B é b"),
    ]
    rows += [(4, f"{random_text(2, 300_000)} {passage}"), (5, "la " * 2000)]
    rows += [(6, prefix), (7, passage.removeprefix(prefix))]
    assert_matches_reference(spark, rows, items)
    assert_matches_reference(spark, rows[:4], [])
    assert_matches_reference(spark, [], items)


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(
        spark, [(1, "a leak"), (1, "clean"), (None, "leak"), (None, None)]
    )
    clean_df = drop_contaminated(docs_df, documents(spark, [(1, "leak")], ITEM_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert to_sorted_rows(clean_df.select("doc_id", "text")) == [
        (1, "clean"),
        (None, None),
    ]


def test_items_sharing_a_passage_do_not_duplicate_documents_to_drop(spark, monkeypatch):
    without_documents_spy = Mock(wraps=decontamination.without_documents)
    monkeypatch.setattr(decontamination, "without_documents", without_documents_spy)
    words = random_text(1, 40).split()
    items = [(i, " ".join([*words, f"question{i}"])) for i in range(200)]
    rows = [(i, " ".join(words[i : i + 9 + i % 2])) for i in range(20)]
    clean_df = drop_contaminated(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA)
    )
    assert to_sorted_rows(clean_df.select("doc_id", "text")) == rows[::2]
    _, passages_df = without_documents_spy.call_args.args
    assert passages_df.count() == 10
