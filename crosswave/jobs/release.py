"""Publish tables to downstream consumers. Every quality gate persists its results, whether it passes or fails."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col

from crosswave.indicators.gold import build_summary_from_counts
from crosswave.operators.quality import gold_checks, release_checks
from crosswave.operators.respondents import count_respondents, reconcile_row_counts
from crosswave.questionnaire import COUNT, EDITION
from crosswave.runtime import run_concurrently
from crosswave.sinks.catalog import save_sheet, save_table
from crosswave.sinks.files import write_parquet, write_summary_csv, write_sorted_parts
from crosswave.storage import Store, materialise


def record_outcome(
    results: DataFrame, store: Store, name: str, passed_col: str
) -> tuple[DataFrame, bool]:
    """Persist quality gate results. Returns the stored results and whether they are non-empty and all passed."""
    stored_results = write_summary_csv(
        results, store.path("checks", name), results.columns[:1]
    )
    return stored_results, bool(stored_results.agg(bool_and(passed_col)).first()[0])


def release_responses(responses: DataFrame, store: Store) -> DataFrame:
    """Publish a response table if it passes all blocking rules. Returns the result of every rule."""
    results, passed = record_outcome(
        release_checks(responses), store, "responses", "publishable"
    )
    if passed:
        write_parquet(responses, store.path("published", "responses"), EDITION)
    return results


def release_gold(
    candidate: DataFrame,
    name: str,
    dimensions: Sequence[str],
    respondent_counts: DataFrame,
    store: Store,
) -> DataFrame:
    """Publish an additional single-select gold table if every edition reconciles with ``respondent_counts``.

    Returns the check results per edition. The candidate is materialised first, so the published rows are exactly
    those that were validated. If validation fails, the previous release stays in place.
    """
    candidate = materialise(candidate)
    results, passed = record_outcome(
        gold_checks(candidate, dimensions, respondent_counts), store, name, "passed"
    )
    if passed:
        write_sorted_parts(
            candidate, store.path("published", name), [EDITION, *dimensions]
        )
    return results


def register_responses(responses: DataFrame, store: Store) -> tuple[str, str]:
    """Store and register responses, partitioned by edition, and their gold summary. Returns both table names."""
    summary = build_summary_from_counts(count_respondents(responses))
    run_concurrently(
        responses.sparkSession,
        lambda: save_table(
            responses,
            store,
            "silver",
            "responses",
            "All responses.",
            partition_by=EDITION,
        ),
        lambda: save_sheet(
            summary, store, "gold", "respondents", "Respondents per edition.", [EDITION]
        ),
    )
    return store.table("silver_responses"), store.table("gold_respondents")


def reconcile(responses: DataFrame, summary: DataFrame, store: Store) -> DataFrame:
    """Reconcile response row counts against the stored gold summary and persist the result for auditing."""
    gold_counts = summary.select(EDITION, col(COUNT).alias("gold_respondents"))
    count_cols = ["invalid_key_rows", "repeated_key_rows", "gold_respondents"]
    edition_counts = (
        reconcile_row_counts(responses)
        .join(gold_counts, EDITION, "full")
        .select(EDITION, col("rows").alias("silver_rows"), *count_cols)
        .fillna(0, ["silver_rows", *count_cols])
    )
    report = edition_counts.withColumn(
        "reconciled", col("silver_rows") == sum(map(col, count_cols))
    )
    return write_summary_csv(report, store.path("checks", "reconciliation"), [EDITION])
