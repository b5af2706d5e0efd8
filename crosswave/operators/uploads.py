"""Validation of uploads, given as a DataFrame of small raw files with ``object_key`` and ``file_bytes`` columns.

Files are validated independently within their partitions, so bad files are isolated and no content is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    forall,
    get,
    greatest,
    inline,
    is_valid_utf8,
    isnull,
    left,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    sha2,
    size,
    startswith,
    struct,
    substring_index,
    transform,
    when,
)

from crosswave.functions import csv_text
from crosswave.functions.expressions import switch_case, evaluate_once, text_array
from crosswave.operators.crosswalk import REQUIRED_SHEET_COLUMNS
from crosswave.questionnaire import EDITIONS, RAW_EDITION
from crosswave.runtime import collect_small

OBJECT_KEY = "object_key"
FILE_BYTES = "file_bytes"
LANDED = "landed"

# CSV dialects exported by spreadsheet programs, in the order they are tried.
ENCODINGS = {"utf-8": csv_text.decode_utf8, "latin-1": csv_text.decode_latin1}
SEPARATORS = {"comma": ",", "semicolon": ";", "tab": "\t"}
ZIP_SIGNATURE = b"PK"


def _file_name() -> Column:
    return lower(substring_index(OBJECT_KEY, "/", -1))


def filter_answer_files(uploads_df: DataFrame) -> DataFrame:
    """Return the CSV files that aren't crosswalk sheets."""
    return uploads_df.where(
        _file_name().endswith(".csv") & ~_file_name().contains("crosswalk")
    )


def filter_sheet_files(uploads_df: DataFrame) -> DataFrame:
    """Return the CSV files that are crosswalk sheets."""
    return uploads_df.where(
        _file_name().endswith(".csv") & _file_name().contains("crosswalk")
    )


def match_edition_files(
    uploads_df: DataFrame, editions: Sequence[int] = EDITIONS
) -> DataFrame:
    """Find the unique CSV file per folder and edition whose name contains the edition's period, such as 2023-2024."""
    name_length = length(substring_index(OBJECT_KEY, "/", -1))
    files_df = uploads_df.select(
        OBJECT_KEY,
        left(OBJECT_KEY, length(OBJECT_KEY) - name_length).alias("folder"),
        _file_name().alias("name"),
    )

    def match_edition(year: int) -> Column:
        is_match = col("name").endswith(".csv") & col("name").contains(
            f"{year}-{year + 1}"
        )
        candidate_count = count_if(is_match)
        return struct(
            lit(year).alias(RAW_EDITION),
            candidate_count.cast("int").alias("candidates"),
            when(candidate_count == 1, "ok")
            .when(candidate_count == 0, "missing")
            .otherwise("ambiguous")
            .alias("status"),
            when(candidate_count == 1, F.min(when(is_match, col(OBJECT_KEY)))).alias(
                OBJECT_KEY
            ),
        )

    folders_df = files_df.groupBy("folder").agg(
        array(*map(match_edition, editions)).alias("found")
    )
    folder_status_df = folders_df.withColumn(
        "folder_ready", forall("found", lambda edition: edition["status"] == "ok")
    )
    return folder_status_df.select("folder", inline("found"), "folder_ready")


def with_dialect(
    files_df: DataFrame, required_cols: Sequence[str] = REQUIRED_SHEET_COLUMNS
) -> DataFrame:
    """Detect the first ``encoding`` and ``separator`` for which a file's header has all required columns.

    ``status`` is ok, zip (a workbook saved with a CSV extension) or unreadable. ``records`` holds the records
    of a readable file, including the header.
    """
    is_zip = startswith(FILE_BYTES, lit(ZIP_SIGNATURE))
    is_decodable = {
        "utf-8": is_valid_utf8(col(FILE_BYTES).cast("string")),
        "latin-1": lit(True),
    }

    def detect_separator(encoding: str, text: Column) -> Column:
        candidates = []
        for name, separator in SEPARATORS.items():
            header = csv_text.cells(
                csv_text.extract_header_record(text, separator), separator
            )
            candidate = struct(
                lit(encoding).alias("encoding"),
                lit(name).alias("separator"),
                csv_text.records(text, separator).alias("records"),
            )
            candidates.append(
                when(
                    size(array_except(text_array(required_cols), header)) == 0,
                    candidate,
                )
            )
        return coalesce(*candidates)

    def try_encoding(encoding: str) -> Column:
        dialect = evaluate_once(
            ENCODINGS[encoding](FILE_BYTES),
            lambda text: detect_separator(encoding, text),
        )
        return when(~is_zip & is_decodable[encoding], dialect)

    dialects_df = files_df.withColumn(
        "dialect", coalesce(*map(try_encoding, ENCODINGS))
    )
    status = when(is_zip, "zip").when(isnull("dialect"), "unreadable").otherwise("ok")
    return dialects_df.select(OBJECT_KEY, status.alias("status"), "dialect.*")


def detect_sheet_dialects(uploads_df: DataFrame) -> DataFrame:
    """Return the CSV dialect and data row count of each crosswalk sheet."""
    data_row_count = (array_size("records") - 1).cast("bigint")
    return (
        with_dialect(filter_sheet_files(uploads_df))
        .withColumn("data_rows", data_row_count)
        .drop("records")
    )


def parse_sheet_lines(sheets_df: DataFrame) -> DataFrame:
    """Parse sheet records into ``cells`` arrays using the detected separator, numbering the header as line 0."""
    lines_df = sheets_df.select(
        "separator", posexplode("records").alias("line_no", "record")
    )
    cells = switch_case(
        "separator",
        {
            name: csv_text.cells("record", separator)
            for name, separator in SEPARATORS.items()
        },
    )
    return lines_df.select(col("line_no").cast("bigint"), cells.alias("cells"))


def _with_record_counts(files_df: DataFrame) -> DataFrame:
    records = csv_text.records(csv_text.decode_utf8(FILE_BYTES))
    widths_df = files_df.withColumn(
        "widths",
        transform(records, lambda record: size(csv_text.split_raw_cells(record))),
    )
    header_width = get("widths", 0)
    counts_df = widths_df.select(
        *files_df.columns,
        coalesce(header_width, lit(0)).alias("header_fields"),
        greatest(size("widths") - 1, lit(0)).cast("bigint").alias("records"),
        size(F.filter("widths", lambda width: width < header_width))
        .cast("bigint")
        .alias("short_records"),
        size(F.filter("widths", lambda width: width > header_width))
        .cast("bigint")
        .alias("long_records"),
    )
    status = (
        when(col("records") == 0, "empty")
        .when(col("short_records") + col("long_records") > 0, "malformed")
        .otherwise("accepted")
    )
    return counts_df.withColumn("status", status)


def validate_record_widths(uploads_df: DataFrame) -> DataFrame:
    """Count each answer file's records whose field count differs from the header's, and report its validation status."""
    return _with_record_counts(
        filter_answer_files(uploads_df).select(OBJECT_KEY, FILE_BYTES)
    ).drop(FILE_BYTES)


def validate_landing_files(
    uploads_df: DataFrame, headers_df: DataFrame, editions: Sequence[int] = EDITIONS
) -> DataFrame:
    """Return answer files whose names match an edition, with their size, checksum, row count and landing status.

    A file name with several periods is assigned to the earliest edition. A file is accepted for landing if it passes
    strict record width validation and all of its header fields appear in ``headers_df`` for that edition.
    """
    known_headers = collect_small(
        headers_df.select(RAW_EDITION, "header_text"), "the headers"
    )
    headers_by_edition = {
        year: text_array(text for edition, text in known_headers if edition == year)
        for year in editions
    }
    year = coalesce(
        *[
            when(_file_name().contains(f"{year}-{year + 1}"), year)
            for year in sorted(editions)
        ]
    )
    files_df = (
        filter_answer_files(uploads_df)
        .select(OBJECT_KEY, FILE_BYTES, year.alias(RAW_EDITION))
        .dropna(subset=RAW_EDITION)
    )
    header_cells = csv_text.cells(
        csv_text.extract_header_record(csv_text.decode_utf8(FILE_BYTES))
    )
    header = transform(header_cells, lambda cell: coalesce(cell, lit("")))
    unknown_headers = array_except(header, switch_case(RAW_EDITION, headers_by_edition))
    header_status = when(size(unknown_headers) > 0, "unknown_header").otherwise(LANDED)
    return _with_record_counts(files_df).select(
        *files_df.columns,
        concat_ws("-", RAW_EDITION, col(RAW_EDITION) + 1).alias("edition"),
        length(FILE_BYTES).cast("bigint").alias("size_bytes"),
        sha2(FILE_BYTES, 256).alias("sha256"),
        col("records").alias("expected_rows"),
        when(col("status") == "accepted", header_status)
        .otherwise(col("status"))
        .alias("status"),
    )


def parse_records_permissively(uploads_df: DataFrame) -> DataFrame:
    """Parse answer records, padding or truncating to their file's header width and flagging mismatches as malformed."""
    files_df = filter_answer_files(uploads_df).select(
        OBJECT_KEY, csv_text.records(csv_text.decode_utf8(FILE_BYTES)).alias("records")
    )
    widths_df = files_df.withColumn(
        "width", array_size(csv_text.split_raw_cells(get("records", 0)))
    )
    records_df = widths_df.select(
        OBJECT_KEY, "width", posexplode_outer("records").alias("record_no", "record")
    )
    parsed_df = records_df.where(col("record_no") > 0).withColumn(
        "cells", csv_text.cells("record")
    )
    width_diff = size("cells") - col("width")
    padded_cells = concat("cells", array_repeat(lit(None).cast("string"), -width_diff))
    return parsed_df.select(
        OBJECT_KEY,
        "record_no",
        F.slice(padded_cells, 1, "width").alias("cells"),
        (width_diff != 0).alias("malformed"),
    )
