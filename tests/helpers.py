"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ridedesk.operators.joins import HOT_KEY_ROWS_SETTING
from ridedesk.plain_sql import load_statement
from ridedesk.runtime.session import overridden
from ridedesk.sources.schemas import SCHEMAS

Rows = list[dict]

# Settings that force small tables through the large-data code paths: shuffle joins and salted keys.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "20",
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def make_rows(columns: str, *rows: tuple) -> Rows:
    """Build row dictionaries from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def add_parquet_file(folder: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Add a Parquet file to a table. Omitted columns are null; timestamps and decimals may be strings."""
    schema = to_arrow_schema(SCHEMAS[table])

    def coerce_value(value, data_type):
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return at(value)
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(value)
        return value

    typed_rows = [
        {name: coerce_value(v, schema.field(name).type) for name, v in row.items()}
        for row in rows
    ]
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    # Write then rename, so that a running stream never sees a partially written file.
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"part-{file_index}.parquet")


def write_tables(folder: Path, files: int = 1, **tables: Rows) -> Path:
    """Write every table in the data model; omitted tables are written empty."""
    for table in SCHEMAS:
        rows = tables.get(table, [])
        for file_index in range(files if rows else 1):
            add_parquet_file(folder, table, rows[file_index::files])
    return folder


def run_sql(folder: Path, query: str) -> Rows:
    """Run DuckDB SQL over the tables in a folder."""
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_named_statement(folder: Path, name: str) -> Rows:
    """Run one of the library's plain SQL statements in DuckDB and return its rows."""
    return run_sql(folder, load_statement(name))


def collect_rows(df: DataFrame) -> Rows:
    """Collect a DataFrame's rows as dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute a DataFrame and sum a SQL metric over the physical plan nodes matching a name prefix."""
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    nodes = [execution.executedPlan()]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
    return sum(
        n.metrics().apply(metric).value()
        for n in nodes
        if n.nodeName().startswith(node_prefix)
    )


def index_by_key(rows: DataFrame | Rows, *keys: str, value: str | None = None) -> dict:
    """Map each key to its row, or to the ``value`` column if given. Keys must be unique."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    index = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): (
            row[value] if value else row
        )
        for row in rows
    }
    assert len(index) == len(rows), f"{keys} is not unique"
    return index


def assert_same_rows(actual: DataFrame | Rows, expected: DataFrame | Rows) -> None:
    """Assert equal columns and rows, ignoring row order. Floats match within 1e-9, others exactly."""
    actual, expected = (
        collect_rows(r) if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatched_cols = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_cols
        ), f"{mismatched_cols} differ:\n  found  {actual_row}\n  wanted {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: dict) -> list:
    exact_key = [
        (v is None, v) if not isinstance(v, float) else (False, 0) for v in row.values()
    ]
    return [exact_key, [round(v, 6) for v in row.values() if isinstance(v, float)]]
