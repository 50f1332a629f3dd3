"""Helpers for building small test datasets and comparing results."""

import csv
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_TABLE_COLUMNS = {
    "reviews": {
        "record_no": pa.int64(),
        "review_id": pa.string(),
        "user_id": pa.string(),
        "business_id": pa.string(),
        "stars": pa.float64(),
        "votes": pa.int32(),
        "text": pa.string(),
        "posted_at": _UTC_TIMESTAMP,
        "received_at": _UTC_TIMESTAMP,
    },
    "review_lines": {
        "line_no": pa.int64(),
        "file_name": pa.string(),
        "line": pa.string(),
    },
    "predictions": {
        "run_id": pa.int64(),
        "model": pa.string(),
        "review_id": pa.string(),
        "actual": pa.float64(),
        "prediction": pa.float64(),
        "scored_at": _UTC_TIMESTAMP,
    },
    "runs": {
        "run_id": pa.int64(),
        "submitted_at": _UTC_TIMESTAMP,
        "workers": pa.int32(),
        "args": pa.list_(pa.string()),
    },
    "run_metric_lines": {
        "run_id": pa.int64(),
        "line_pos": pa.int32(),
        "line": pa.string(),
    },
    "stop_words": {"word": pa.string()},
    "model_slots": {"slot": pa.int64(), "weight": pa.float64()},
    "model_nodes": {
        "model": pa.string(),
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "slot": pa.int64(),
        "threshold": pa.float64(),
        "node_value": pa.float64(),
    },
}

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


def write_tables(data_dir: Path, **rows: Iterable[Mapping | Sequence]) -> str:
    """Write all tables as Parquet from full tuples or partial dicts. Omitted tables are empty."""
    for name, columns in _TABLE_COLUMNS.items():
        table_rows = rows.get(name, [])
        records = [
            r if isinstance(r, Mapping) else dict(zip(columns, r)) for r in table_rows
        ]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a table in a data directory."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rated_rows(data_dir: str) -> list[dict]:
    """Return the reviews with non-null text and a finite star rating."""
    return [
        row
        for row in read_table_rows(data_dir, "reviews")
        if None not in (row["text"], row["stars"]) and math.isfinite(row["stars"])
    ]


def read_stop_words(data_dir: str) -> set[str]:
    """Read the stop words from a data directory."""
    return {row["word"] for row in read_table_rows(data_dir, "stop_words")}


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as conn:
        for name in _TABLE_COLUMNS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that tolerates floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, comparing floats to 9 digits."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _is_close(*pair) for pair in pairs
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_sample_fraction(sample_size: int, rows: int, fraction: float = 0.8) -> None:
    """Assert that the sample size is within sampling error of the expected fraction of rows."""
    assert abs(sample_size - fraction * rows) <= 2 * math.sqrt(
        rows
    ), f"{sample_size} of {rows}"


def physical_plan(rows: DataFrame) -> str:
    """Return the full formatted ``explain`` output."""
    with redirect_stdout(StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def read_csv_rows(directory: str | Path, delimiter: str = ",") -> list[dict[str, str]]:
    """Read rows from all CSV part files under a directory. Each file must have a header."""
    buffers = [
        StringIO(path.read_bytes().decode(), newline="")
        for path in list_part_files(directory)
    ]
    return [
        row for buffer in buffers for row in csv.DictReader(buffer, delimiter=delimiter)
    ]


def read_metrics(output_dir: str | Path) -> dict[str, str]:
    """Parse a run's ``key=value`` metric lines, preserving their order."""
    return dict(line.split("=", 1) for line in read_part_lines(f"{output_dir}/metrics"))


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_part_lines(directory: str | Path) -> list[str]:
    """Read lines from all part files under a directory, in file name order."""
    text = b"".join(path.read_bytes() for path in list_part_files(directory)).decode()
    return text.split("\n")[:-1]


def list_part_files(directory: str | Path) -> list[Path]:
    """List the part files under a directory. Their names change whenever Spark rewrites them."""
    return sorted(Path(directory).rglob("part-*"))


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def _sort_key(row: tuple) -> list:
    return [(v is None, round(v, 7) if isinstance(v, float) else v) for v in row]
