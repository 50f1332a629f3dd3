"""Tests that BPE encoding matches tiktoken and decoding restores the original text."""

import hashlib
import os
import struct
import sys
import unicodedata

import pytest
import regex
import tiktoken
from hypothesis import given, strategies

from stargrove.llm import tokenization
from stargrove.llm.byte_pairs import SPLIT_PATTERN, encode_word, read_ranks
from stargrove.llm.queries import RANK_FILE, token_round_trip
from stargrove.llm.tokenization import decode_documents, encode_documents
from stargrove.runtime.bounded import create_local_dataframe
from tests.helpers import physical_plan, to_sorted_rows, read_table_rows
from tests.llm.frames import documents, random_text


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")


@pytest.fixture(scope="module")
def library(ranks):
    settings = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("ranks", **settings).encode_ordinary


def encode_text(text, ranks):
    words = regex.findall(SPLIT_PATTERN, text)
    return [token for word in words for token in encode_word(word.encode(), ranks)]


@given(text=strategies.text() | strategies.text("aaeth's 1\n\xa0é"))
def test_encoding_matches_tiktoken_for_arbitrary_text(ranks, library, text):
    assert encode_text(text, ranks) == library(text)


def test_encoding_matches_tiktoken_for_all_assigned_characters(ranks, library):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned_chars = (
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Cs", "Co")
    )
    text = "".join(f"{char}'s  {char}1" for char in assigned_chars)
    assert encode_text(text, ranks) == library(text)


def test_edge_case_rows_round_trip_across_multiple_blocks(
    spark, monkeypatch, ranks, library
):
    monkeypatch.setattr(tokenization, "BLOCK_DOCUMENTS", 2)
    rows = [(1, None), (2, ""), (3, "I'll  go\r\n\n "), (3, "I'll  go\r\n\n ")]
    rows += [(3, "<|endoftext|>")]
    rows += [(None, "日本語 😀\x00"), (4, "ab" * 30_000), (5, random_text(1, 300_000))]
    decoded_df = decode_documents(
        encode_documents(documents(spark, rows), ranks), ranks
    )
    expected = [
        (doc_id, library(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert to_sorted_rows(decoded_df) == to_sorted_rows(expected)
    assert encode_documents(documents(spark, []), ranks).collect() == []


def test_invalid_token_ids_decode_to_null(spark, ranks):
    rows = [
        (1, None),
        (2, [64, None]),
        (3, [64, 10**6]),
        (4, [-1]),
        (5, []),
        (6, [64, 65]),
    ]
    decoded_df = decode_documents(
        create_local_dataframe(spark, rows, "no int, ids array<int>"), ranks
    )
    assert [row[1] for row in to_sorted_rows(decoded_df.drop("ids"))] == [None] * 4 + [
        b"",
        b"ab",
    ]


def test_positions_are_not_shuffled(spark, ranks):
    plan = physical_plan(encode_documents(documents(spark, [(1, "a b")]), ranks))
    exchange_inputs = regex.findall(r"\) Exchange\nInput.*", plan)
    assert exchange_inputs and not any(
        "positions" in columns for columns in exchange_inputs
    )


def test_sample_document_digests_match_reference(spark, sample, library):
    def compute_count_and_digests(text):
        token_ids = library(text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return len(token_ids), *(
            hashlib.sha256(data).hexdigest() for data in (packed, text.encode())
        )

    expected = [
        (row["doc_id"], *compute_count_and_digests(row["text"]))
        for row in read_table_rows(sample, "documents")
    ]
    assert to_sorted_rows(token_round_trip(spark, sample)) == sorted(expected)
