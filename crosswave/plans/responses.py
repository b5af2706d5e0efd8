"""Deduplication, data quality and release queries for the response table."""

from pyspark.sql import DataFrame, SparkSession

from crosswave.jobs import release, selection
from crosswave.operators.quality import stacked_quality
from crosswave.operators.respondents import (
    classify_duplicate_keys,
    build_respondent_index,
)
from crosswave.questionnaire import ROW_NO, SENT_AT
from crosswave.sinks.catalog import register_table
from crosswave.sources.dataset import Dataset
from crosswave.storage import Store, create_scratch_store


def register_responses_table(data: Dataset, store: Store) -> str:
    """Register a dataset's responses as an external table for jobs that read by table name."""
    return register_table(
        data.spark,
        store,
        "responses",
        location=data.path("respondents"),
        schema=data.responses.schema,
        description="The responses as they were delivered.",
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate responses, returning each respondent's surrogate key, first answers and row count."""
    return build_respondent_index(
        Dataset(spark, data_dir).responses,
        [SENT_AT, "genero", "nivel", "faixa_salarial"],
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys, classified by whether their rows are redeliveries or conflict."""
    return classify_duplicate_keys(Dataset(spark, data_dir).responses)


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics for the responses: exact duplicates, missing IDs, duplicate keys and null answers."""
    return stacked_quality(Dataset(spark, data_dir).responses.drop(ROW_NO))


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to release the responses and return the result of each quality rule."""
    return release.release_responses(
        Dataset(spark, data_dir).responses, create_scratch_store(spark)
    )


def publish_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analyst-facing columns as CSV and read the output back."""
    store = create_scratch_store(spark)
    return selection.publish_selection(
        spark, register_responses_table(Dataset(spark, data_dir), store), store
    )


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the response and summary tables and reconcile their counts per edition."""
    store = create_scratch_store(spark)
    silver_table, summary_table = release.register_responses(
        Dataset(spark, data_dir).responses, store
    )
    return release.reconcile(
        spark.table(silver_table), spark.table(summary_table), store
    )
