"""Tests for line deduplication using an index of levelled sorted runs."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stargrove.llm.line_dedup import LineIndex, deduplicate_lines, plan_sorted_runs
from stargrove.runtime import bounded
from stargrove.runtime.bounded import create_local_dataframe
from stargrove.runtime.session import session_settings
from tests.helpers import list_part_files, physical_plan, to_sorted_rows
from tests.llm.frames import documents, random_text


def key_of(line):
    return re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r"))


def reference_line_dedup(rows):
    first_doc_by_key = {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        keys = map(key_of, lines)
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def outcome(deduplicated_df):
    return to_sorted_rows(
        deduplicated_df.select("row.doc_id", "kept_text", "n_lines", "n_dropped")
    )


@pytest.mark.parametrize("batches, broadcast_rows", [(1, 1000), (5, 0)])
def test_matches_reference_for_any_batch_count(
    spark, monkeypatch, batches, broadcast_rows
):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    lines = [f"line number {i}" for i in range(150)]
    lines += ["", "short", " \tLINE NUMBER 1\r", "😀" * 9, "😀" * 10]
    lines += ["École de nuit", "école de nuit"]
    lines += [
        "\xa0line number 2",
        "éCOLE DE NUIT",
        "123456789 ",
        "\vline number 3\f",
    ] * 3
    rows = [
        (7 * i - 99, "\n".join(rng.choices(lines, k=rng.randrange(9))))
        for i in range(120)
    ]
    deduplicated_df = deduplicate_lines(
        documents(spark, rng.sample(rows, len(rows))), batches
    )
    assert outcome(deduplicated_df) == list(reference_line_dedup(rows))


def test_handles_edge_case_rows(spark):
    line = "a line that repeats"
    long_text = "\n".join(random_text(i, 5) for i in range(30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, f"{line}\n{line}"),
        (3, f"{line}\n{line}"),
        (4, f"{line}\n"),
    ]
    rows += [
        (4, f"x\n{line}"),
        (None, f"{line}\nonly without an id"),
        (5, long_text),
        (6, long_text),
    ]
    assert outcome(deduplicate_lines(documents(spark, rows))) == [
        (1, None, 1, 0),
        (2, "", 1, 0),
        *[(3, f"{line}\n{line}", 2, 0)] * 2,
        (4, "", 2, 1),
        (4, "x", 2, 1),
        (5, long_text, 30_000, 0),
        (6, "", 30_000, 30_000),
        (None, "only without an id", 2, 1),
    ]
    assert outcome(deduplicate_lines(documents(spark, []))) == []


def test_sorted_runs_match_batch_count_digits_in_base_fan_in():
    assert plan_sorted_runs(0, 3) == []
    assert plan_sorted_runs(9, 3) == [(0, 9)]
    assert plan_sorted_runs(17, 3) == [(0, 9), (9, 12), (12, 15), (15, 16), (16, 17)]


def test_index_resumes_and_replays_across_compactions(spark, output):
    def add_batch(i, batch_no=None):
        batch_df = documents(spark, [(-i, f"first in batch 0\nfirst in batch {i}")])
        return outcome(
            LineIndex(spark, output, 2 + i, fan_in=2).deduplicate(batch_df, batch_no)
        )

    assert add_batch(0) == [(0, "first in batch 0\nfirst in batch 0", 2, 0)]
    for i in (1, 2):
        assert add_batch(i) == [(-i, f"first in batch {i}", 2, 1)]
    assert add_batch(1, batch_no=1) == [(-1, "first in batch 1", 2, 1)]
    with pytest.raises(ValueError, match="before batch 3"):
        add_batch(5, batch_no=5)

    schema = "hash_high bigint, hash_low bigint, doc_key struct<doc_id: bigint>"
    unseen_df = LineIndex(spark, output, fan_in=2).unseen(
        create_local_dataframe(spark, [(1, 2, (3,))], schema)
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        operators = re.findall(
            r"^\(\d+\) (\w+)", physical_plan(unseen_df), re.MULTILINE
        )
    assert (operators.count("SortMergeJoin"), operators.count("Exchange")) == (2, 1)


def test_compaction_writes_one_sorted_file_per_bucket(spark, output):
    index = LineIndex(spark, output, buckets=2, fan_in=2)
    for i in range(3):
        index.deduplicate(
            documents(spark, [(i, random_text(i, 50, 10**12).replace(" ", "\n"))])
        )
    files = list_part_files(Path(output) / "batches-0-2-in-2-buckets")
    hashes_per_file = [pq.read_table(file)["hash_high"].to_pylist() for file in files]
    assert (len(hashes_per_file), sum(map(len, hashes_per_file))) == (2, 100)
    assert all(hashes == sorted(hashes) for hashes in hashes_per_file)
