"""Readers for the survey forms' CSV dialect: UTF-8, comma-delimited, with multiline fields and doubled quotes."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, coalesce
from pyspark.sql.types import StringType, StructField, StructType

from crosswave.functions import csv_text
from crosswave.operators.columns import raw_column_name
from crosswave.sources.listing import limit_listing_parallelism
from crosswave.sources.record_ends import LF, paths_by_record_end
from crosswave.storage import escape_glob_path

# Spark escapes with a backslash by default, which would misread both doubled quotes and backslashes.
DIALECT = {"quote": '"', "escape": '"', "encoding": "UTF-8"}
READ_OPTIONS = {**DIALECT, "header": "true", "multiLine": "true", "lineSep": LF}

# Corrupt record column: holds the raw text of a record whose field count doesn't match the schema.
MALFORMED = "malformed_record"


def csv_reader(spark: SparkSession, strict: bool = True) -> DataFrameReader:
    """Return a reader for CSV files with LF line endings.

    A record with the wrong field count fails the read if ``strict``, and is padded or truncated otherwise.
    """
    mode = "FAILFAST" if strict else "PERMISSIVE"
    return spark.read.options(
        **READ_OPTIONS, mode=mode, columnNameOfCorruptRecord=MALFORMED
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    strict: bool = True,
    provenance: Sequence[Column] = (),
    **options: object,
) -> DataFrame:
    """Read a CSV file or directory with a header, prepending any ``provenance`` columns.

    Line endings may differ between files. Without a schema, all columns are strings named after the header.
    """
    dfs = []
    for line_sep, paths in paths_by_record_end(spark, path).items():
        with limit_listing_parallelism(spark):
            df = (
                csv_reader(spark, strict)
                .options(lineSep=line_sep, **options)
                .csv(paths, schema)
            )
        dfs.append(df.select(*provenance, "*"))
        schema = df.schema
    return reduce(DataFrame.union, dfs)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Read a file's header verbatim, since Spark would rename duplicate and empty column names.

    The field count isn't known yet, so the file is read as one column. A wider record then comes back unparsed.
    """
    df = read_csv(
        spark,
        escape_glob_path(path),
        f"only_cell string, {MALFORMED} string",
        strict=False,
        header=False,
    )
    header_row = (
        df.limit(1)
        .select(coalesce(csv_text.cells(MALFORMED), array("only_cell")))
        .first()
    )
    return [text or "" for text in header_row[0]] if header_row else []


def cell_schema(num_columns: int) -> str:
    """Return a DDL schema of ``num_columns`` string columns named by position."""
    return ", ".join(
        f"{raw_column_name(ordinal)} string" for ordinal in range(num_columns)
    )


def read_by_position(
    spark: SparkSession, path: str, header: Sequence[str], *provenance: Column
) -> DataFrame:
    """Read wide CSV files in permissive mode as ``provenance`` columns followed by string columns from ``c000`` on.

    Columns are first read under their ``header`` names where those are non-empty and unique, ignoring case. If all
    are, headers are validated and a mismatch in any file fails the read.
    """
    name_counts = Counter(text.lower() for text in header)
    names = [
        text if text and name_counts[text.lower()] == 1 else raw_column_name(i)
        for i, text in enumerate(header)
    ]
    schema = StructType([StructField(name, StringType()) for name in names])
    validate_header = bool(header) and names == list(header)
    df = read_csv(
        spark,
        path,
        schema,
        False,
        provenance,
        enforceSchema=not validate_header,
        recursiveFileLookup=True,
    )
    return df.toDF(
        *df.columns[: len(provenance)], *map(raw_column_name, range(len(header)))
    )
