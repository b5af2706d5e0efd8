"""Queries that run the streaming jobs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from crosswave.operators.columns import raw_column_ordinals
from crosswave.operators.respondents import PROFILE_ANSWERS
from crosswave.questionnaire import EDITION, OPEN_EDITION, RESPONSE_ID, ROW_NO, SENT_AT
from crosswave.sources.dataset import Dataset
from crosswave.storage import create_scratch_store
from crosswave.streaming import bronze, respondents, submissions
from crosswave.streaming.runner import read_file_stream, await_all


def _read_response_stream(data: Dataset) -> DataFrame:
    return read_file_stream(data.spark, data.path("respondents"), data.responses.schema)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the open edition into bronze and return the ingestion progress of each file."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    table_name = f"edition_{OPEN_EDITION}"
    schema = bronze.build_record_schema(
        len(raw_column_ordinals(dataset.read(table_name)))
    )
    bronze.ingest(
        read_file_stream(spark, dataset.path(table_name), schema), store
    ).awaitTermination()
    return bronze.compute_file_progress(
        bronze.read_ingested(spark, store), dataset.manifest
    )


def stream_respondent_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the response stream into the respondent table and return each respondent's profile answers."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    await_all(
        respondents.start_respondent_upserts(_read_response_stream(dataset), store)
    )
    respondents_df = respondents.get_respondent_table(spark, store).read()
    return respondents_df.select(
        EDITION, RESPONSE_ID, ROW_NO, SENT_AT, *PROFILE_ANSWERS
    )


def stream_open_edition_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses and return the open edition's latest published gender shares by seniority level."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    respondents.start_share_updates(
        _read_response_stream(dataset), dataset.rules, store
    ).awaitTermination()
    return respondents.get_shares_table(spark, store).read().drop(EDITION)


def stream_daily_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses and return daily submission counts per edition."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    submissions.count_submissions(
        _read_response_stream(dataset), store
    ).awaitTermination()
    return submissions.get_daily_counts_table(spark, store).read()
