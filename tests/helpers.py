"""Helpers for building test data and comparing results."""

import gzip
import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schema import RECORD_FIELDS, REVIEWS_SCHEMA
from starsift.sources.versioned import VersionLog

TABLES = (
    "reviews",
    "review_lines",
    "legacy_reviews",
    "review_feed",
    "saved_counts",
    "stop_words",
)

FEED_START = datetime(2024, 1, 1, tzinfo=timezone.utc)

TRICKY_TEXT = st.text(
    st.sampled_from("ab \t\n\r\x00\x1f\x85\xa0\u200b\u2028\ufeff\"',\\#😀")
    | st.characters(codec="utf-8")
)

# Maps the DuckDB type names used in query results to Spark type names.
_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(number: int, written: bool = False) -> Iterator[None]:
    """Simulate a crash just before the n-th table commit, or just after it if `written` is set."""
    original_publish = VersionLog.publish
    commit_counter = count(1)

    def publish_or_crash(*args, **kwargs) -> None:
        should_crash = next(commit_counter) == number
        if written or not should_crash:
            original_publish(*args, **kwargs)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(VersionLog, "publish", publish_or_crash):
        yield


@contextmanager
def recording_scans() -> Iterator[list[str]]:
    """Record the versioned table folders scanned inside the block, including repeat scans."""
    original_scan = VersionLog.scan
    scanned_folders = []

    def record_and_scan(
        log: VersionLog, folders: list[str], schema: StructType
    ) -> DataFrame:
        scanned_folders.extend(folders)
        return original_scan(log, folders, schema)

    with mock.patch.object(VersionLog, "scan", record_and_scan):
        yield scanned_folders


def epoch_ms(timestamp: str) -> int:
    return int(
        datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc).timestamp()
        * 1000
    )


def make_review(review_id: int, **fields) -> dict:
    """Build a review record. Unspecified fields default to null."""
    return {"review_id": review_id, **dict.fromkeys(RECORD_FIELDS), **fields}


def make_delivery(delivery_id: int, review_id: int, hours: float = 0, **fields) -> dict:
    """Build a feed message published `hours` hours after `FEED_START`."""
    published_at = FEED_START + timedelta(hours=hours)
    return {
        "delivery_id": delivery_id,
        "published_at": published_at,
        **make_review(review_id, **fields),
    }


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    schema: StructType | str = REVIEWS_SCHEMA,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_table(
    path: Path, rows: Iterable[dict | tuple], schema: StructType = REVIEWS_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_lines(path: Path, lines: Iterable[str | dict]) -> str:
    """Write a text file, gzipped if the path ends in `.gz`. Dicts are written as JSON lines."""
    path.parent.mkdir(parents=True, exist_ok=True)
    text = "".join(
        (
            line
            if isinstance(line, str)
            else json.dumps(line, default=datetime.isoformat)
        )
        + "\n"
        for line in lines
    )
    path.write_bytes(
        gzip.compress(text.encode()) if path.suffix == ".gz" else text.encode()
    )
    return str(path)


def part_files(folder: Path) -> list[Path]:
    return sorted(folder.glob("part-*"))


def read_output_lines(folder: Path) -> list[str]:
    text = "".join(part.read_bytes().decode() for part in part_files(folder))
    return text.split("\n")[:-1]


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: Iterable, tolerance=1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row!r}, expected {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its Spark-style dtypes and rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        result = conn.sql(query)
        types = [
            _SPARK_TYPES.get(str(sql_type), str(sql_type)) for sql_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(df, expected_rows)


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def to_utc(value):
        return value.astimezone(timezone.utc) if isinstance(value, datetime) else value

    return sorted((tuple(map(to_utc, row)) for row in rows), key=sort_key)
