"""Queries for profiling, cleaning and harmonising the wide raw editions."""

import logging

from pyspark.sql import DataFrame, SparkSession

from crosswave.jobs.consolidation import consolidate, question_overview
from crosswave.jobs.harmonised import Harmonised
from crosswave.jobs.raw_tables import store_distinct_rows, store_long_answers
from crosswave.jobs.selection import publish_selection
from crosswave.jobs.silver import build_silver, response_overview
from crosswave.operators import deliveries, multiselect, profiling, raw_answers
from crosswave.questionnaire import EDITION
from crosswave.sinks.files import write_parquet, write_summary_csv
from crosswave.sources.dataset import Dataset
from crosswave.storage import create_scratch_store

log = logging.getLogger(__name__)


def _for_inspection(result: Harmonised) -> Harmonised:
    if result.refusals:
        log.warning(
            "not published, for %d reasons; the first: %s",
            len(result.refusals),
            result.refusals[0],
        )
    return result


def silver_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and summarise each response, even if a quality check blocks publication."""
    dataset = Dataset(spark, data_dir)
    return response_overview(
        _for_inspection(
            build_silver(
                dataset.raw,
                dataset.crosswalk,
                dataset.rules,
                create_scratch_store(spark),
            )
        )
    )


def silver_to_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and export the analysis columns, from a scratch copy if a quality check blocks publication."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    silver = _for_inspection(
        build_silver(dataset.raw, dataset.crosswalk, dataset.rules, store)
    )
    table_path = store.path("silver", "responses")
    dictionary_path = store.path("silver", "dictionary")
    if silver.refusals:
        write_parquet(silver.table, table_path, EDITION if silver.rows_in else None)
        write_summary_csv(silver.dictionary, dictionary_path)
    return publish_selection(spark, table_path, store, dictionary_path)


def consolidate_all_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all questions and return their answer counts, even if a quality check blocks publication."""
    dataset = Dataset(spark, data_dir)
    consolidated = consolidate(
        dataset.raw, dataset.crosswalk, create_scratch_store(spark)
    )
    return question_overview(_for_inspection(consolidated), list(dataset.editions))


def manifest_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual row counts for every file that was delivered or listed in the manifest."""
    dataset = Dataset(spark, data_dir)
    return deliveries.check_row_counts(dataset.editions, dataset.manifest)


def edition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column, duplicate and null counts of each raw edition."""
    return profiling.profile_editions(Dataset(spark, data_dir).editions)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of each raw edition by descending null count."""
    return profiling.rank_columns_by_nulls(Dataset(spark, data_dir).raw)


def infer_flag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which raw columns contain only binary flag values."""
    return profiling.classify_flag_columns(Dataset(spark, data_dir).editions).drop(
        "ordinal"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated raw editions and return the groups of exact duplicates."""
    return store_distinct_rows(
        spark, Dataset(spark, data_dir).editions, create_scratch_store(spark)
    )


def clean_flag_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ones, zeros, blanks and unparseable values in each option flag column."""
    dataset = Dataset(spark, data_dir)
    return raw_answers.count_flag_values(dataset.editions, dataset.questions)


def clean_age_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the age and submission timestamp of each raw row, flagging invalid values."""
    dataset = Dataset(spark, data_dir)
    return raw_answers.parse_ages_and_timestamps(dataset.editions, dataset.questions)


def answer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the answers in long format and return the frequency table of each question."""
    dataset = Dataset(spark, data_dir)
    return store_long_answers(
        dataset.editions, dataset.questions, create_scratch_store(spark)
    )


def option_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of respondents who selected each option of every multi-select question."""
    dataset = Dataset(spark, data_dir)
    return multiselect.option_shares(dataset.editions, dataset.questions)


def multiselect_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the comma-separated lists and flag columns of multi-select questions."""
    dataset = Dataset(spark, data_dir)
    return multiselect.compare_multiselect_encodings(
        dataset.editions, dataset.questions
    )
