"""Helpers for comparing results and building small test files."""

import csv
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from crosswave.runtime import create_small_dataframe


def _normalise_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def to_multiset(records):
    """Return records as a multiset, rounding floats and converting lists to tuples and aware timestamps to UTC."""
    return Counter(tuple(map(_normalise_value, record)) for record in records)


def rows(df, *columns):
    """Collect a DataFrame's rows as a multiset, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return to_multiset(zip(*[column.to_pylist() for column in table.columns]))


def evaluate_column_function(spark, function, values):
    """Apply a column function to the given strings and return a mapping from input to result."""
    input_df = create_small_dataframe(
        spark, [(value,) for value in values], "text string"
    )
    results = input_df.select(function(col("text"))).toArrow().column(0).to_pylist()
    return dict(zip(values, map(_normalise_value, results), strict=True))


def run_sql(sql, data_dir):
    """Run a DuckDB query over a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert rows(df) == to_multiset(expected)


def read_table_rows(data_dir, name):
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_csv_file(path, records, encoding="utf-8", **dialect):
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, **{"lineterminator": "\n", **dialect}).writerows(records)
    return str(path)


def read_sheet_file(directory):
    """Read the only CSV file in a directory as a list of dictionaries."""
    [path] = Path(directory).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
