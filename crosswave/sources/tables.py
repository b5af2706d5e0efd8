"""Access to tables by catalog name or path."""

import json

from pyspark.sql import DataFrame, SparkSession

from crosswave.errors import InputError
from crosswave.storage import require_path_exists


def is_path(name_or_path: str) -> bool:
    """Return whether a table reference is a path, meaning it contains a slash."""
    return "/" in name_or_path


def _require_table_exists(spark: SparkSession, name_or_path: str) -> None:
    if is_path(name_or_path):
        require_path_exists(spark, name_or_path, "table")
    elif not spark.catalog.tableExists(name_or_path):
        raise InputError(
            f"the catalog has no table {name_or_path}; without a metastore, give a path with a slash"
        )


def read_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read a table from a Parquet path or by catalog name."""
    _require_table_exists(spark, name_or_path)
    return (
        spark.read.parquet(name_or_path)
        if is_path(name_or_path)
        else spark.table(name_or_path)
    )


def get_table_location(spark: SparkSession, name_or_path: str) -> str:
    """Return a table's storage location."""
    _require_table_exists(spark, name_or_path)
    if is_path(name_or_path):
        return name_or_path
    description = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name_or_path}
    ).first()[0]
    if not (location := json.loads(description).get("location")):
        raise InputError(f"{name_or_path} has no files of its own")
    return location
