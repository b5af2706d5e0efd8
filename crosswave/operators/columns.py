"""Schema helpers: column validation, missing columns, ordering, positional names and union by name."""

import re
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from crosswave.errors import InputError


def find_missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns in ``names`` that are missing from ``df``."""
    existing = set(df.columns)
    return [name for name in names if name not in existing]


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``InputError`` if any column in ``names`` is missing."""
    if missing := find_missing_columns(df, names):
        raise InputError(f"{description} lacks required columns: {', '.join(missing)}")
    return df


def ensure_columns(
    df: DataFrame, names: Iterable[str], data_type: str = "string"
) -> DataFrame:
    """Add any missing columns in ``names`` as nulls, so a question that wasn't asked is treated as unanswered."""
    missing = find_missing_columns(df, names)
    return (
        df.withColumns(dict.fromkeys(missing, lit(None).cast(data_type)))
        if missing
        else df
    )


def find_type_conflicts(
    incoming_schema: StructType, stored_schema: StructType
) -> list[str]:
    """Return a message for each shared column whose data type differs between the two schemas."""
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    incoming_types = {
        field.name: field.dataType.simpleString() for field in incoming_schema
    }
    mismatched = [
        name
        for name, data_type in incoming_types.items()
        if stored_types.get(name, data_type) != data_type
    ]
    return [
        f"{name} is {incoming_types[name]}, but is stored as {stored_types[name]}"
        for name in mismatched
    ]


def order_column_names(names: Collection[str], leading: Sequence[str]) -> list[str]:
    """Order ``names`` with any ``leading`` columns first, followed by the rest in sorted order."""
    return [name for name in leading if name in names] + sorted(
        set(names) - set(leading)
    )


def raw_column_name(ordinal: int) -> str:
    """Return the positional name of a raw column, which is a safe identifier regardless of its header text."""
    return f"c{ordinal:03d}"


def raw_column_ordinals(df: DataFrame) -> list[int]:
    """Return the ordinals of a raw table's answer columns in ascending order."""
    return sorted(
        int(name[1:]) for name in df.columns if re.fullmatch("c[0-9]{3,}", name)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
