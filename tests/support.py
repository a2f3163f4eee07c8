"""Test helpers for building small tables and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mashtun.fields import SOURCE_FIELDS
from mashtun.operators.joins import union_by_name
from mashtun.operators.pages import files_as_pages, raw_records
from mashtun.sources.silver import SilverTable

_TIME = pa.timestamp("us", "UTC")
_FIELDS = [(name, pa.string()) for name in SOURCE_FIELDS]

SCHEMAS = {
    "bronze_records": pa.schema(
        [("seq", pa.int64()), ("run_ts", _TIME), ("landed_at", _TIME), *_FIELDS]
    ),
    "bronze_files": pa.schema(
        [("path", pa.string()), ("written_at", _TIME), ("content", pa.string())]
    ),
    "api_runs": pa.schema(
        [
            ("run_id", pa.int64()),
            ("feed", pa.string()),
            ("run_ts", _TIME),
            ("per_page", pa.int32()),
            ("meta_body", pa.string()),
        ]
    ),
    "api_responses": pa.schema(
        [
            ("run_id", pa.int64()),
            ("page", pa.int32()),
            ("attempt", pa.int32()),
            ("requested_at", _TIME),
            ("elapsed_ms", pa.int32()),
            ("timed_out", pa.bool_()),
            ("http_status", pa.int32()),
            ("body", pa.string()),
        ]
    ),
    "silver_stored": pa.schema(_FIELDS),
    "reviewed_pairs": pa.schema(
        [
            ("pair_id", pa.int64()),
            ("left_id", pa.string()),
            ("right_id", pa.string()),
            ("same_venue", pa.bool_()),
        ]
    ),
}


def day(day_of_month: int, **offset: float) -> datetime:
    """Return midnight UTC on the given day of October 2025, plus an optional offset."""
    return datetime(2025, 10, 1, tzinfo=UTC) + timedelta(
        days=day_of_month - 1, **offset
    )


def listing(key, **fields) -> dict:
    """Build a listing with valid defaults, overridden by `fields`."""
    location = {"city": "Waco", "state": "Texas", "country": "US"}
    return {"id": key, "name": "Alpha", "brewery_type": "micro"} | location | fields


def record(seq: int, run_ts: datetime, key, **fields) -> dict:
    """Build a parsed bronze record that landed one minute after `run_ts`."""
    return {
        "seq": seq,
        "run_ts": run_ts,
        "landed_at": run_ts + timedelta(minutes=1),
    } | listing(key, **fields)


def page_file(path: str, written_at: datetime, content) -> dict:
    """Build a `bronze_files` row, serializing non-string content as JSON."""
    return {"path": path, "written_at": written_at, "content": _to_text(content)}


def run(
    run_id: int, meta, per_page: int = 2, run_ts: datetime = day(16), feed: str = "feed"
) -> dict:
    """Build an `api_runs` row. An integer `meta` is shorthand for metadata with that total."""
    meta_body = json.dumps({"total": meta}) if isinstance(meta, int) else meta
    return {
        "run_id": run_id,
        "feed": feed,
        "run_ts": run_ts,
        "per_page": per_page,
        "meta_body": meta_body,
    }


def response(
    run_id: int, page: int, body, attempt: int = 1, status: int | None = 200, **fields
) -> dict:
    """Build an `api_responses` row for one page request attempt."""
    return {
        "run_id": run_id,
        "page": page,
        "attempt": attempt,
        "requested_at": day(16, seconds=page),
        "elapsed_ms": 100 + 7 * page % 1000 + attempt,
        "timed_out": False,
        "http_status": status,
        "body": None if body is None else _to_text(body),
    } | fields


def timeout(run_id: int, page: int, attempt: int) -> dict:
    """Build an `api_responses` row for a request that timed out."""
    return response(
        run_id, page, None, attempt, None, timed_out=True, elapsed_ms=30_000
    )


def _to_text(content) -> str:
    return content if isinstance(content, str) else json.dumps(content)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[name]))


def make_raw_records(
    spark: SparkSession, day_of_month: int, *listings: dict
) -> DataFrame:
    """Build raw records from a page file of `listings` written on the given day."""
    return raw_records(
        files_as_pages(
            table(
                spark, "bronze_files", [page_file("page", day(day_of_month), listings)]
            )
        )
    )


def make_text_df(spark: SparkSession, values: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a single `text` column."""
    return spark.createDataFrame(
        pa.table({"text": pa.array(list(values), pa.string())})
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the input tables to `data_dir` as Parquet and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = (row.values() for row in collect_dicts(rows))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict | list):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return value


def sql_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a query over the input tables in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result_df` has the same columns and rows as the DuckDB query, ignoring row order."""
    columns, rows = sql_result(data_dir, sql)
    assert result_df.columns == columns
    assert to_multiset(result_df) == to_multiset(rows)


def data_files(directory: str) -> dict[str, int]:
    """Map the relative path of each non-hidden file under `directory` to its modification time in nanoseconds."""
    root = Path(directory)
    files = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    visible_files = (
        path
        for path in files
        if not any(part.startswith((".", "_")) for part in path.parts)
    )
    return {str(path): (root / path).stat().st_mtime_ns for path in visible_files}


def live_files(spark: SparkSession, silver_path: str) -> dict[str, int]:
    """Return `data_files` for the live silver partitions, prefixing each path with its partition directory name."""
    partition_dirs = SilverTable(spark, silver_path).live_folders()
    return {
        f"{Path(directory).name}/{name}": mtime
        for directory in partition_dirs
        for name, mtime in data_files(directory).items()
    }


def read_silver_as_parquet(spark: SparkSession, silver_path: str) -> DataFrame:
    """Read the live silver partitions as plain Parquet, as an external reader would."""
    partition_dirs = SilverTable(spark, silver_path).live_folders()
    return union_by_name(
        *(
            spark.read.option("basePath", str(Path(directory).parent)).parquet(
                directory
            )
            for directory in partition_dirs
        )
    )


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
