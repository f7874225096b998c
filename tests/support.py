"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import hashlib
import io
import math
import re
import uuid
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from runledger.schemas import ARCHIVE_TABLES, TABLES
from runledger.sources.runs import Runs
from runledger.sources.tables import create_local_df

START_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def append_rows(folder: Path, name: str, rows: Iterable[Mapping] | pa.Table) -> None:
    """Append rows to a table in a data folder as a new Parquet file. Missing columns default to null."""
    table = (
        rows
        if isinstance(rows, pa.Table)
        else pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))
    )
    table_path = folder / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_path / f"{uuid.uuid4().hex}.parquet")


def create_table_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, TABLES[name])


def create_runs(spark: SparkSession, **tables: Iterable[Mapping]) -> Runs:
    """Build run tables from dictionaries. Omitted tables are empty and omitted columns are null."""

    def load_table(name: str) -> DataFrame:
        schema = ARCHIVE_TABLES[name]
        return create_local_df(
            spark,
            [[row.get(key) for key in schema.names] for row in tables.get(name, ())],
            schema,
        )

    return Runs(spark, load_table)


def execution(run_id: str, number: int, **columns) -> dict:
    """Build a row for a successful execution or one of its results, with `columns` overriding the defaults."""
    defaults = {
        "model": "m",
        "query_name": "q",
        "query_hash": "h",
        "status": "SUCCEEDED",
        "session_id": 1,
    }
    return {
        "run_id": run_id,
        "run_key": f"{run_id}:{number:06}",
        "ts": at(number),
        **defaults,
        **columns,
    }


def log_line(
    message: str, second: int = 0, logger: str = "SqlLogger", level: str = "INFO"
) -> str:
    return f"{at(second):%Y-%m-%d %H:%M:%S} {level:<5} {logger}:1 - {message} "


def create_log_lines_df(spark: SparkSession, **files: Iterable[str]) -> DataFrame:
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_table_df(spark, "run_log_lines", rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect a sorted list of values for one column, or of tuples for multiple columns."""
    rows = sorted(
        (tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Map each data file under a folder to its modification time, for checking that files were not rewritten."""
    return {str(path): path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def get_total_file_bytes(folder: Path | str) -> int:
    return sum(Path(path).stat().st_size for path in get_file_mtimes(folder))


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross joins, Python evaluation or single-partition windows."""
    forbidden = r"CartesianProduct|NestedLoopJoin|Python|Pandas|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
    assert not re.findall(forbidden, physical_plan(df))


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(files, hive_partitioning=False).create_view(path.stem)
    return connection


def assert_same_rows(
    actual: DataFrame, expected: duckdb.DuckDBPyRelation | DataFrame
) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    actual_table = actual.toArrow()
    expected_table = (
        expected.toArrow()
        if isinstance(expected, DataFrame)
        else expected.to_arrow_table()
    )
    assert actual_table.column_names == expected_table.column_names
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        *(_sorted_rows(table) for table in (actual_table, expected_table))
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return type(one) is type(other) and one == other
