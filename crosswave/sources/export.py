"""Readers for the CSV exports of the response table that analysts share."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull
from pyspark.sql.types import StringType, StructField, StructType

from crosswave.functions.cells import read_flag, read_integer, read_send_time
from crosswave.functions.text import normalise_or_empty
from crosswave.operators.columns import require_columns
from crosswave.operators.respondents import correct_technologies, deduplicate_responses
from crosswave.questionnaire import (
    AGE,
    EDITION,
    RESPONSE_ID,
    ROW_NO,
    SENT_AT,
    TECHNOLOGY_ANSWERS,
    TOOL_FLAGS,
)
from crosswave.sinks.files import write_parquet
from crosswave.sources.csv_files import MALFORMED, read_csv
from crosswave.storage import Store, materialise, require_path_exists

log = logging.getLogger(__name__)

# Parsers for non-string columns. Timestamps with a time zone or fractional seconds fall back to Spark's cast.
COLUMN_READERS = {
    EDITION: read_integer,
    AGE: read_integer,
    ROW_NO: lambda name: col(name).try_cast("bigint"),
    SENT_AT: lambda name: coalesce(
        read_send_time(name), col(name).try_cast("timestamp")
    ),
    **dict.fromkeys(TOOL_FLAGS, read_flag),
}


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read an export from a local path or URI, capturing records with the wrong field count in ``malformed_record``.

    Types are declared explicitly: schema inference would scan the export twice and turn numeric IDs into numbers.
    All part files in a directory must have the same header.
    """
    require_path_exists(spark, location, "export")
    header_df = require_columns(
        read_csv(spark, location), [EDITION, RESPONSE_ID], f"the export {location}"
    )
    schema = StructType([*header_df.schema, StructField(MALFORMED, StringType())])
    df = read_csv(spark, location, schema, strict=False, enforceSchema=False)
    return df.withColumns(
        {
            name: parse(name)
            for name, parse in COLUMN_READERS.items()
            if name in header_df.columns
        }
    )


def quarantine_malformed(
    df: DataFrame, store: Store, scratch: Store | None = None
) -> tuple[DataFrame, int]:
    """Quarantine malformed records in ``rejected/export`` and return the valid records and the malformed count.

    The input is materialised first so that the export is parsed only once.
    """
    df = materialise(df, scratch)
    location = store.path("rejected", "export")
    if malformed_count := write_parquet(
        df.select(MALFORMED).dropna(), location
    ).count():
        log.warning(
            "%d records of the export have the wrong width, and were set aside in %s",
            malformed_count,
            location,
        )
    return df.where(isnull(MALFORMED)).drop(MALFORMED), malformed_count


def load_respondents(spark: SparkSession, location: str, store: Store) -> DataFrame:
    """Load an export as one row per respondent, with the five technology answers corrected, normalised and non-null.

    Records with the wrong field count are excluded and quarantined in ``store``, since their fields may be misaligned.
    """
    responses, _ = quarantine_malformed(read_export(spark, location), store)
    respondents = correct_technologies(deduplicate_responses(responses))
    return respondents.withColumns(
        {name: normalise_or_empty(name) for name in TECHNOLOGY_ANSWERS.values()}
    )
