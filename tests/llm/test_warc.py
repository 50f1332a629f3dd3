"""Tests for reading and writing WARC files."""

import gzip
import hashlib
import io
import random
import re
from pathlib import Path

import pytest
from pyspark.sql.datasource import EqualTo, In
from pyspark.sql.types import StructType

from stargrove.llm import warc_records
from stargrove.llm.page_archives import archive_pages, read_archived_pages
from stargrove.llm.warc_records import (
    compress_record,
    decode_body,
    read_records,
    read_records_in_range,
)
from stargrove.llm.warc_source import WarcReader, read_warc, write_warc
from stargrove.runtime import bounded
from stargrove.runtime.bounded import create_local_dataframe
from tests.helpers import physical_plan, to_sorted_rows
from tests.llm.frames import documents

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_external_record(record_type, block, *headers):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def make_external_records():
    body = gzip.compress(b"hello")
    http_headers = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    chunks = b"4\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (body[:4], len(body) - 4, body[4:])
    warc_headers = (
        "Content-Type: application/http",
        "WARC-Target-URI: http://a.example/",
    )
    return [
        make_external_record(
            "warcinfo", b"WARC/1.0\r\n\r\n", "X-Note: folded", "  line"
        ),
        make_external_record("request", b"GET / HTTP/1.1\r\n\r\n", *warc_headers),
        make_external_record("response", http_headers + chunks, *warc_headers),
    ]


def make_resource_records(blocks):
    return [make_external_record("resource", block) for block in blocks]


def make_reader(directory, schema_ddl, **options):
    return WarcReader(
        {"path": str(directory), **options}, StructType.fromDDL(schema_ddl)
    )


def read_all(reader):
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_round_trip_stores_large_duplicates_as_revisits(
    spark, output, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(bounded, "BROADCAST_ROWS", broadcast_rows)
    large = "é" * 500
    small = "x" * 999
    warc_like = "WARC/1.1\r\n\r\n" * 300_000
    payloads = {
        1: large,
        9: large,
        None: large,
        2: small,
        3: small,
        4: None,
        5: "",
        -6: warc_like,
    }
    pages = [
        (page_id, "http://a.example/\r\nWARC-Type: x", html)
        for page_id, html in payloads.items()
    ]
    pages += [(9, None, large)]
    archive_pages(documents(spark, pages, PAGE_SCHEMA), output)

    def make_expected_row(page_id, payload):
        type_and_reference = (
            ("revisit", 9) if page_id in (1, None) else ("response", None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    expected = [
        make_expected_row(page_id, (html or "").encode()) for page_id, _, html in pages
    ]
    assert to_sorted_rows(read_archived_pages(spark, output)) == to_sorted_rows(
        expected
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(output).iterdir()
    )
    assert archive_bytes.count(large.encode()) == 2


def test_empty_input_writes_no_records(spark, output):
    archive_pages(documents(spark, [], PAGE_SCHEMA), output)
    assert to_sorted_rows(read_archived_pages(spark, output)) == []


@pytest.mark.parametrize(
    "pack",
    [
        b"".join,
        lambda records: gzip.compress(b"".join(records)),
        lambda records: b"".join(map(gzip.compress, records)),
    ],
    ids=["plain", "one member", "a member each"],
)
def test_reads_archives_from_external_tools(tmp_path, pack):
    (tmp_path / "a.warc").write_bytes(pack(make_external_records()))
    assert read_all(
        make_reader(tmp_path, "record_type string, http_status int, payload binary")
    ) == [
        ("warcinfo", None, b"WARC/1.0\r\n\r\n"),
        ("request", None, b""),
        ("response", 404, b"hello"),
    ]
    (warcinfo_headers,), _, _ = read_all(
        make_reader(tmp_path, "headers map<string,string>")
    )
    assert dict(warcinfo_headers)["x-note"] == "folded line"


def test_column_pruning_and_filter_pushdown_skip_payload_decompression(tmp_path):
    random_bytes = random.Random(1).randbytes(100_000)
    # Deliberately overwrite the end of the first record so that decompressing it fails.
    corrupt_record = compress_record({"WARC-Type": "resource"}, random_bytes, 6)[
        :-50
    ] + bytes(50)
    valid_record = compress_record({"WARC-Type": "metadata"}, b"fine", 6)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)

    assert read_all(make_reader(tmp_path, "record_type string")) == [
        ("resource",),
        ("metadata",),
    ]
    reader = make_reader(tmp_path, "payload binary")
    with pytest.raises(OSError, match="a.warc.gz"):
        read_all(reader)
    unsupported = [EqualTo(("payload",), b""), In(("date",), ("x", None))]
    assert (
        reader.pushFilters([EqualTo(("record_type",), "metadata"), *unsupported])
        == unsupported
    )
    assert read_all(reader) == [(b"fine",)]


def test_truncated_archive_raises_eof_error():
    compressed = compress_record({}, random.Random(1).randbytes(9000), 6)
    for archive in (compressed[:-2000], gzip.decompress(compressed)[:-2000]):
        with pytest.raises(EOFError):
            [record.read_rest() for record in read_records(io.BytesIO(archive))]
        with pytest.raises(EOFError):
            [record.headers for record in read_records(io.BytesIO(archive))]


def test_negative_content_length_raises_instead_of_looping():
    # Deliberately malformed: skipping this record would seek back to its start.
    with pytest.raises(ValueError, match="negative"):
        next(read_records(io.BytesIO(b"WARC/1.1\r\nContent-Length: -33\r\n\r\n")))


def test_undecodable_bodies_are_returned_unchanged(monkeypatch):
    monkeypatch.setattr(warc_records, "LARGEST_INFLATED_BYTES", 1000)
    gzip_headers = {"content-encoding": "gzip"}
    chunked_headers = {"transfer-encoding": "chunked"}
    at_limit = gzip.compress(bytes(1000))
    over_limit = gzip.compress(bytes(1001))
    assert decode_body(at_limit, gzip_headers) == bytes(1000)
    # Deliberately malformed cases: a truncated body and one mislabelled as chunked.
    for body, headers in (
        (over_limit, gzip_headers),
        (at_limit[:-9], gzip_headers),
        (b"f" * 32, chunked_headers),
    ):
        assert decode_body(body, headers) == body


def test_files_are_packed_into_partitions_by_size(tmp_path):
    for name, size in {
        "a.warc": 150,
        "b.warc.gz": 60,
        "c.warc": 40,
        ".d.warc": 1,
        "e": 1,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = make_reader(tmp_path, "file string", partitionBytes="100").partitions()
    names = [
        [Path(split.path).name for split in partition.pieces]
        for partition in partitions
    ]
    assert names == [["a.warc"], ["b.warc.gz", "c.warc"]]


@pytest.mark.parametrize(
    "pack, is_shared",
    [
        (
            lambda blocks: b"".join(compress_record({}, block, 6) for block in blocks),
            True,
        ),
        (
            lambda blocks: b"".join(
                gzip.compress(record, 0) for record in make_resource_records(blocks)
            ),
            True,
        ),
        (
            lambda blocks: gzip.compress(b"".join(make_resource_records(blocks)), 0),
            False,
        ),
        (lambda blocks: b"".join(make_resource_records(blocks)), False),
    ],
    ids=["skip lengths", "a member each", "one member", "plain"],
)
@pytest.mark.parametrize("partition_bytes", [997, 50_000])
def test_file_splits_read_each_record_exactly_once(
    tmp_path, pack, is_shared, partition_bytes
):
    rng = random.Random(1)
    blocks = [rng.randbytes(rng.randrange(9000)) for _ in range(60)]
    nested_records = [compress_record({}, block, 6) for block in blocks]
    blocks[20:20] = [
        b"".join(nested_records[:3]),
        b"",
        b"".join(nested_records),
        bytes(10**6),
    ]
    blocks.append(b"".join(nested_records[:3]))
    (tmp_path / "a.warc.gz").write_bytes(pack(blocks))

    reader = make_reader(tmp_path, "payload binary", partitionBytes=partition_bytes)
    assert sorted(read_all(reader)) == sorted(zip(blocks))
    num_nonempty = sum(
        bool(list(reader.read(partition))) for partition in reader.partitions()
    )
    assert num_nonempty > 5 if is_shared else num_nonempty == 1
    header_reader = make_reader(
        tmp_path, "content_length bigint", partitionBytes=partition_bytes
    )
    assert sorted(read_all(header_reader)) == sorted(zip(map(len, blocks)))


def test_archive_can_be_split_at_any_byte_offset():
    blocks = [b"one", b"two", b"three"]
    archive = b"".join(compress_record({}, block, 6) for block in blocks)
    for offset in range(len(archive) + 1):
        ranges = (0, offset), (offset, len(archive))
        records = (
            record
            for bounds in ranges
            for record in read_records_in_range(io.BytesIO(archive), *bounds)
        )
        assert [record.read_rest() for record in records] == blocks


def test_corrupt_record_at_split_boundary_raises(tmp_path):
    members = [
        compress_record({}, random.Random(seed).randbytes(999), 6) for seed in range(4)
    ]
    # Deliberately overwrite the checksum of the gzip member just after the split boundary.
    members[2] = members[2][:-8] + bytes(8)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    with pytest.raises(OSError, match="a.warc.gz"):
        read_all(
            make_reader(tmp_path, "payload binary", partitionBytes=2 * len(members[0]))
        )


def test_pushed_filters_follow_sql_semantics(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(make_external_records()))
    cases = {
        "record_type IN ('request', 'x')": ["request"],
        "target_uri != 'x'": ["request", "response"],
        "target_uri IS NULL": ["warcinfo"],
        "record_type NOT LIKE 'req%' AND content_length < 20": ["warcinfo"],
        "target_uri LIKE '%example%' AND http_status = 404": ["response"],
    }
    for condition, expected_types in cases.items():
        filtered_df = read_warc(spark, str(tmp_path), where=condition)
        assert re.search(r"PushedFilters: \[\w", physical_plan(filtered_df))
        assert [row.record_type for row in filtered_df.collect()] == expected_types


def test_dataframe_is_reusable_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(make_external_records()))
    records_df = read_warc(spark, str(tmp_path), ["record_type"])
    requests_df, responses_df = (
        records_df.filter(f"record_type = '{t}'") for t in ("request", "response")
    )
    assert to_sorted_rows(requests_df.union(responses_df)) == [
        ("request",),
        ("response",),
    ]
    assert records_df.count() == 3


def test_writer_rolls_over_files_and_rejects_overwrite_mode(spark, output):
    rows = [("response", f"http://a.example/{i}", b"x") for i in range(5)]
    records_df = create_local_dataframe(
        spark, rows, "record_type string, target_uri string, payload binary"
    )
    write_warc(records_df.coalesce(1), output, fileBytes=1)
    assert len(list(Path(output).glob("part-*.warc.gz"))) == 5
    with pytest.raises(Exception, match="append mode"):
        records_df.write.save(output, "warc", "overwrite")
    assert to_sorted_rows(read_warc(spark, output, records_df.columns)) == rows
