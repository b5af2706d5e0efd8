"""Deduplicate responses into respondents, with one row per edition and id.

Ids do not link respondents across editions, so the key always includes the edition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from crosswave.functions.expressions import ColumnOrName
from crosswave.functions.text import (
    to_comparison_key,
    is_non_blank,
    normalise_whitespace,
)
from crosswave.operators.columns import find_missing_columns, ensure_columns
from crosswave.operators.duplicates import deduplicate_by_key, row_digest
from crosswave.questionnaire import (
    COUNT,
    DATA_LAKE,
    DATA_WAREHOUSE,
    DRIFTED_COLUMNS,
    DRIFTED_EDITIONS,
    EDITION,
    RESPONSE_ID,
    ROW_NO,
    SENT_AT,
)

# The id comes first because sorts compare a prefix of the first key column, and edition has very low cardinality.
RESPONDENT_KEY = [RESPONSE_ID, EDITION]

PROFILE_ANSWERS = ("genero", "regiao", "nivel", "faixa_salarial")


def has_valid_key() -> Column:
    """Return whether a response has an edition and a non-blank id. The result is never null."""
    return isnotnull(EDITION) & is_non_blank(RESPONSE_ID)


def filter_valid_keys(responses_df: DataFrame) -> DataFrame:
    """Return responses with a valid key, normalising whitespace in their ids."""
    return responses_df.where(has_valid_key()).withColumn(
        RESPONSE_ID, normalise_whitespace(RESPONSE_ID)
    )


def filter_invalid_keys(responses_df: DataFrame) -> DataFrame:
    """Return responses with an invalid key, unchanged apart from an added ``reason`` column."""
    reason = when(isnull(EDITION), "missing_edition").otherwise("blank_id")
    return responses_df.where(~has_valid_key()).withColumn("reason", reason)


def deduplicate_responses(
    responses_df: DataFrame, order_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Keep each respondent's first row in full, ordered by ``order_cols`` and then by arrival order.

    If the row number column is missing, ties are broken by row digest so that the result is deterministic.
    """
    tie_breaker = (
        asc_nulls_last(ROW_NO)
        if ROW_NO in responses_df.columns
        else row_digest(responses_df.schema)
    )
    return deduplicate_by_key(
        filter_valid_keys(responses_df), RESPONDENT_KEY, [*order_cols, tie_breaker]
    )


def count_respondents(responses_df: DataFrame) -> DataFrame:
    """Count distinct respondents per edition using only the key columns, without deduplicating full rows."""
    return (
        filter_valid_keys(responses_df)
        .select(RESPONDENT_KEY)
        .distinct()
        .groupBy(EDITION)
        .agg(count("*").alias(COUNT))
    )


def filter_latest_edition(responses_df: DataFrame) -> DataFrame:
    """Return responses from the latest edition that has at least one valid key."""
    max_edition_df = responses_df.where(has_valid_key()).agg(F.max(EDITION))
    return responses_df.where(col(EDITION) == max_edition_df.scalar())


def correct_technologies(responses_df: DataFrame) -> DataFrame:
    """Add a corrected column, valid across editions, for each technology question affected by schema drift.

    Source columns and any existing corrected columns are left unchanged.
    """
    source_cols = [name for pair in DRIFTED_COLUMNS.values() for name in pair]
    responses_df = ensure_columns(
        responses_df, [*source_cols, DATA_LAKE, DATA_WAREHOUSE]
    )
    is_drifted = col(EDITION).isin(*DRIFTED_EDITIONS)
    missing_cols = find_missing_columns(responses_df, DRIFTED_COLUMNS)
    return responses_df.withColumns(
        {
            name: when(is_drifted, col(drifted_col)).otherwise(col(default_col))
            for name, (drifted_col, default_col) in DRIFTED_COLUMNS.items()
            if name in missing_cols
        }
    )


def build_respondent_index(
    responses_df: DataFrame, answer_cols: Sequence[str]
) -> DataFrame:
    """Return each respondent's surrogate key, the ``answer_cols`` of their first row, and their row count."""
    first_row = min_by(struct(ROW_NO, *answer_cols), ROW_NO)
    respondents_df = (
        filter_valid_keys(responses_df)
        .groupBy(RESPONDENT_KEY)
        .agg(first_row.alias("first"), count("*").alias("rows_seen"))
    )
    surrogate_key = concat_ws("::", EDITION, RESPONSE_ID).alias("respondent_key")
    return respondents_df.select(
        surrogate_key, EDITION, RESPONSE_ID, "first.*", "rows_seen"
    )


def reconcile_row_counts(responses_df: DataFrame) -> DataFrame:
    """Reconcile row counts per edition, including the null edition, in one pass over the key columns.

    ``rows`` is the sum of ``respondents``, ``repeated_key_rows`` and ``invalid_key_rows``.
    ``blank_id_rows`` counts the subset of ``invalid_key_rows`` with no id.
    """
    key_counts_df = responses_df.groupBy(
        normalise_whitespace(RESPONSE_ID).alias(RESPONSE_ID), EDITION
    ).count()
    is_valid = has_valid_key()
    row_count = col("count")
    return key_counts_df.groupBy(EDITION).agg(
        F.sum(row_count).alias("rows"),
        count_if(is_valid).alias("respondents"),
        F.sum(when(is_valid, row_count - 1).otherwise(0)).alias("repeated_key_rows"),
        F.sum(when(is_valid, 0).otherwise(row_count)).alias("invalid_key_rows"),
        F.sum(when(is_non_blank(RESPONSE_ID), 0).otherwise(row_count)).alias(
            "blank_id_rows"
        ),
    )


def classify_duplicate_keys(
    responses_df: DataFrame, profile_cols: Sequence[str] = PROFILE_ANSWERS
) -> DataFrame:
    """Find duplicate keys and classify them as redeliveries, resubmissions or conflicts.

    Rows are aggregated by submission, then by profile, then by key. Each step partially aggregates before
    its shuffle, so the rows of a heavily skewed key never all end up in one task.
    """
    submissions_df = (
        filter_valid_keys(responses_df)
        .groupBy(*RESPONDENT_KEY, ROW_NO, SENT_AT, *profile_cols)
        .count()
    )
    profiles_df = submissions_df.groupBy(
        *RESPONDENT_KEY, *[to_comparison_key(name) for name in profile_cols]
    ).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("submissions"),
        F.min(ROW_NO).alias("first_row"),
        F.max(ROW_NO).alias("last_row"),
        F.min(SENT_AT).alias("first_sent"),
        F.max(SENT_AT).alias("last_sent"),
    )
    keys_df = profiles_df.groupBy(EDITION, RESPONSE_ID).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("submissions").alias("submissions"),
        F.min("first_row").alias("first_row"),
        F.max("last_row").alias("last_row"),
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
        count("*").alias("profiles"),
    )
    classification = (
        when(col("submissions") == 1, "redelivered")
        .when(col("profiles") == 1, "same_profile")
        .otherwise("conflicting")
    )
    return keys_df.where(col("row_count") > 1).withColumn("verdict", classification)
