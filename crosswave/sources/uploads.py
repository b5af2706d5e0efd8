"""Readers for directories of manually uploaded files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract

from crosswave.errors import QualityGateError
from crosswave.operators.uploads import FILE_BYTES, OBJECT_KEY, match_edition_files
from crosswave.operators.wide import RawEditions
from crosswave.questionnaire import EDITIONS, RAW_EDITION, RAW_FILE
from crosswave.runtime import collect_small, map_concurrently, create_small_dataframe
from crosswave.sources.csv_files import read_by_position, read_header
from crosswave.storage import escape_glob_path, qualify_path, require_path_exists

HEADERS_SCHEMA = f"{RAW_EDITION} int, ordinal int, header_text string"


def read_uploads(spark: SparkSession, location: str) -> DataFrame:
    """Recursively load the non-empty files under ``location``. Content is only read if ``file_bytes`` is used."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
    )
    return files.select(
        col("path").alias(OBJECT_KEY),
        col("modificationTime").alias("modified_at"),
        col("content").alias(FILE_BYTES),
    )


def build_headers_df(
    spark: SparkSession, headers: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Build a DataFrame of headers with one row per edition and column."""
    rows = [
        (year, ordinal, text)
        for year, header in headers.items()
        for ordinal, text in enumerate(header)
    ]
    return create_small_dataframe(spark, rows, HEADERS_SCHEMA)


def read_edition_folder(
    spark: SparkSession, folder: str, editions: Sequence[int] = EDITIONS
) -> RawEditions:
    """Read the raw editions in permissive mode from a directory with exactly one answers file per edition.

    Each file is read by a single task, so supply a large one as a directory of the same name containing part files,
    each with the header.
    """
    require_path_exists(spark, folder, "answers folder")
    csv_path_pattern = rf"(?is)^.{{{len(qualify_path(spark, folder))}}}.*?\.csv(?=/|$)"
    parts = read_uploads(spark, folder).groupBy(
        regexp_extract(OBJECT_KEY, csv_path_pattern, 0).alias(OBJECT_KEY)
    )
    files = parts.agg(F.min(OBJECT_KEY).alias("first_part"))
    matches = (
        match_edition_files(files, editions)
        .join(files, OBJECT_KEY, "left")
        .groupBy(RAW_EDITION)
    )
    rows = collect_small(
        matches.agg(F.sum("candidates"), F.min(OBJECT_KEY), F.min("first_part")),
        "the editions",
    )
    file_counts = {year: count for year, count, *_ in rows}
    errors = [
        f"{year}: {file_counts.get(year, 0)} files"
        for year in editions
        if file_counts.get(year) != 1
    ]
    if errors:
        raise QualityGateError(
            f"{folder} must hold exactly one answers file per edition", errors
        )

    paths = {year: (path, first_part) for year, _, path, first_part in sorted(rows)}
    headers = map_concurrently(
        spark, lambda year: read_header(spark, paths[year][1]), paths
    )

    def read_edition(year: int) -> DataFrame:
        path, _ = paths[year]
        return read_by_position(
            spark,
            escape_glob_path(path),
            headers[year],
            lit(path.rsplit("/")[-1]).alias(RAW_FILE),
        )

    return RawEditions(
        {year: read_edition(year) for year in paths}, build_headers_df(spark, headers)
    )
