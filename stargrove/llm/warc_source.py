"""The ``warc`` Spark data source for reading and writing web archives.

Partitions are planned by file size: small files are packed into one task, and large files are
split at record boundaries. Filters on WARC header fields are pushed down, so non-matching records
are skipped after reading the header. The HTTP message and payload are decoded only if the schema
includes a column that requires them.

Paths are opened with ``pyarrow.fs``, which supports local and mounted directories, HDFS, S3, GCS
and Azure.
"""

import operator
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stargrove.llm.warc_records import (
    Record,
    compress_record,
    decode_body,
    encode_header,
    read_records_in_range,
)
from stargrove.operators.skew import get_core_count

RESPONSE, REVISIT = "response", "revisit"

# Maps string columns to their WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
# Columns that require reading the content block. ``payload_length`` is the HTTP Content-Length.
BLOCK_COLUMNS = {
    "http_status": "int",
    "payload_type": "string",
    "payload_length": "bigint",
    "payload": "binary",
}
COLUMNS = {
    **dict.fromkeys(HEADER_FIELDS, "string"),
    "content_length": "bigint",
    "headers": "map<string,string>",
    "file": "string",
    **BLOCK_COLUMNS,
}

_PUSHDOWN_COLUMNS = {*HEADER_FIELDS, "content_length"}
_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, choices: value in choices,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BATCH_BYTES = 2**22
_ROW_BYTES = 1024
# Do not split files below this size just to increase parallelism.
_SMALL_SPLIT_BYTES = 2**22


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] = COLUMNS,
    where: Column | str = "true",
    **options: int,
) -> DataFrame:
    """Read the given columns from a file, or a directory of ``.warc`` and ``.warc.gz`` files.

    Only the ``where`` filter is pushed down. Spark 4.1 caches pushed filters on a Python data
    source and would apply them to every other query on the same DataFrame, so pushdown of later
    filters is blocked.

    Missing fields are null, and a corrupt file raises an error that includes its path. Each task
    reads about ``partitionBytes`` (default 128 MB), or less if needed to reach ``leastPartitions``
    (default one per core). A ``.warc.gz`` with the usual one gzip member per record is splittable;
    any other file is read by a single task.
    """
    _register_data_source(spark)
    schema = ", ".join(f"{name} {COLUMNS[name]}" for name in columns)
    options = {"leastPartitions": get_core_count(spark), **options}
    records = spark.read.load(path, WarcSource.name(), schema, **options).where(where)
    # The generator acts as a pushdown barrier for later filters.
    return records.select(inline(array(struct("*"))))


def write_warc(records: DataFrame, path: str, **options: int) -> None:
    """Append HTTP captures to a directory as WARC files, visible only after all tasks succeed.

    ``record_type`` and ``target_uri`` are required. The other header columns, ``http_status``,
    ``payload_type``, ``payload`` and, for revisits, ``payload_length`` are optional. Options are
    ``fileBytes``, the file rollover size (default 1 GB), and the gzip ``level`` (default 4).
    """
    _register_data_source(records.sparkSession)
    records.write.save(path, WarcSource.name(), "append", **options)


class WarcSource(source.DataSource):
    """Data source that exposes web archives as a table of records."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to; write in append mode")
        return WarcWriter(self.options)


class FileSplit(NamedTuple):
    """A byte range within an archive."""

    path: str
    start: int
    stop: int


@dataclass
class WarcPartition(source.InputPartition):
    """The file splits read by one task."""

    pieces: list[FileSplit]


class WarcReader(source.DataSourceReader):
    """Reader that scans for records matching the pushed filters."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        self.location = options["path"]
        self.partition_bytes = int(options.get("partitionBytes", 128 * 2**20))
        self.least_partitions = int(options.get("leastPartitions", 1))
        self.schema = schema
        self.conditions: list[source.Filter] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self.conditions = list(filter(_can_push_down, filters))
        return [condition for condition in filters if not _can_push_down(condition)]

    def partitions(self) -> list[WarcPartition]:
        files = _list_archives(self.location)
        target_bytes = min(
            self.partition_bytes, sum(f.size for f in files) / self.least_partitions
        )
        split_bytes = min(self.partition_bytes, max(target_bytes, _SMALL_SPLIT_BYTES))
        splits = (split for f in files for split in _split_file(f, split_bytes))
        partitions = [WarcPartition([])]
        remaining_bytes = target_bytes
        for split in sorted(
            splits, key=lambda split: (split.start - split.stop, split)
        ):
            if split.stop - split.start > remaining_bytes and partitions[-1].pieces:
                partitions.append(WarcPartition([]))
                remaining_bytes = target_bytes
            partitions[-1].pieces.append(split)
            remaining_bytes -= split.stop - split.start
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for split in partition.pieces:
            for row in self._rows(*split):
                rows.append(row)
                batch_bytes += _ROW_BYTES + len(row.get("payload") or b"")
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str, start: int, stop: int) -> Iterator[dict[str, object]]:
        file_system, _ = _resolve_location(self.location)
        required_columns = set(self.schema.names)
        try:
            with file_system.open_input_file(path) as file:
                for record in read_records_in_range(file, start, stop):
                    row = _header_columns(record) | {"file": path}
                    if all(
                        _evaluate_filter(condition, row)
                        for condition in self.conditions
                    ):
                        yield row | _block_columns(record, required_columns)
        except (EOFError, OSError, ValueError, zlib.error) as error:
            raise OSError(f"cannot read {path}: {error}") from error


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    """The names of the uncommitted files staged by one task attempt."""

    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writer that stages hidden files and commits only those from task attempts Spark accepts."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self.location = options["path"]
        self.file_bytes = int(options.get("fileBytes", 10**9))
        self.level = int(options.get("level", 4))
        self.date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, output_dir = _resolve_location(self.location)
        file_system.create_dir(output_dir)
        chunks = (
            batch.slice(i, 256) for batch in iterator for i in range(0, len(batch), 256)
        )
        members = (self._member(row) for chunk in chunks for row in chunk.to_pylist())
        names = []
        while member := next(members, None):
            names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            with file_system.open_output_stream(
                f"{output_dir}/.{names[-1]}", None, 2**20
            ) as file:
                bytes_written = file.write(member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return WarcCommitMessage(names)

    def commit(self, messages: Sequence[WarcCommitMessage]) -> None:
        file_system, output_dir = _resolve_location(self.location)
        file_system.create_dir(output_dir)
        for name in (name for message in messages for name in message.names):
            file_system.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def abort(self, messages: Sequence[WarcCommitMessage | None]) -> None:
        file_system, output_dir = _resolve_location(self.location)
        for name in (name for message in messages if message for name in message.names):
            file_system.delete_file(f"{output_dir}/.{name}")

    def _member(self, row: dict[str, object]) -> bytes:
        is_revisit = row["record_type"] == REVISIT
        payload = b"" if is_revisit else row.get("payload") or b""
        http_headers = {
            "Content-Type": row.get("payload_type"),
            "Content-Length": row.get("payload_length") if is_revisit else len(payload),
        }
        block = (
            encode_header(f"HTTP/1.1 {row.get('http_status') or 200} ", http_headers)
            + payload
        )
        warc_headers = {
            field: row.get(name) for name, field in HEADER_FIELDS.items()
        } | {
            "WARC-Record-ID": row.get("record_id") or f"<{uuid.uuid4().urn}>",
            "WARC-Date": row.get("date") or self.date,
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
            "Content-Type": "application/http;msgtype=response",
        }
        return compress_record(warc_headers, block, self.level)


def _register_data_source(spark: SparkSession) -> None:
    # Spark rejects readers that implement filter pushdown unless this is enabled at planning time.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    has_scheme = ":" in location.partition("/")[0]
    return fs.FileSystem.from_uri(
        location if has_scheme else posixpath.abspath(location)
    )


def _list_archives(location: str) -> list[fs.FileInfo]:
    file_system, path = _resolve_location(location)
    if (path_info := file_system.get_file_info(path)).is_file:
        return [path_info]
    return [
        file
        for file in file_system.get_file_info(fs.FileSelector(path, recursive=True))
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz"))
        and file.base_name[0] != "."
    ]


def _split_file(file: fs.FileInfo, split_bytes: float) -> list[FileSplit]:
    num_splits = max(round(file.size / split_bytes), 1) if file.extension == "gz" else 1
    boundaries = (file.size * i // num_splits for i in range(num_splits + 1))
    return [FileSplit(file.path, start, stop) for start, stop in pairwise(boundaries)]


def _can_push_down(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _can_push_down(condition.child)
    if isinstance(condition, source.In) and None in condition.value:
        return False
    is_supported = isinstance(
        condition, (source.IsNull, source.IsNotNull, *_COMPARISONS)
    )
    return is_supported and ".".join(condition.attribute) in _PUSHDOWN_COLUMNS


def _evaluate_filter(
    condition: source.Filter, row: Mapping[str, object]
) -> bool | None:
    """Evaluate a filter using SQL three-valued logic: comparisons with null return ``None``."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, source.IsNull | source.IsNotNull):
        return (value is None) == isinstance(condition, source.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _header_columns(record: Record) -> dict[str, object]:
    row = {
        name: record.headers.get(field.lower()) for name, field in HEADER_FIELDS.items()
    }
    return row | {"content_length": record.unread, "headers": record.headers}


def _block_columns(record: Record, required_columns: set[str]) -> dict[str, object]:
    if required_columns.isdisjoint(BLOCK_COLUMNS):
        return {}
    status, http_headers = record.read_http_head()
    length = http_headers.get("content-length", "")
    needs_payload = (
        "payload" in required_columns and record.headers.get("warc-type") != REVISIT
    )
    return {
        "http_status": status,
        "payload_type": http_headers.get("content-type"),
        "payload_length": (
            int(length) if length.isdecimal() and len(length) < 19 else None
        ),
        "payload": (
            decode_body(record.read_rest(), http_headers) if needs_payload else None
        ),
    }
