"""Validation and column naming queries for preparing a crosswalk before any responses are read."""

from pyspark.sql import DataFrame, SparkSession

from crosswave.operators import crosswalk, naming, similarity
from crosswave.sources.dataset import Dataset


def question_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positional column, question code and label of each raw header."""
    return crosswalk.build_question_dictionary(Dataset(spark, data_dir).headers)


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, extra and duplicated source columns in the draft crosswalk."""
    dataset = Dataset(spark, data_dir)
    return crosswalk.find_coverage_issues(dataset.draft, dataset.headers)


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each draft crosswalk header to its source column by exact or normalised match."""
    dataset = Dataset(spark, data_dir)
    return crosswalk.resolve_headers(dataset.draft, dataset.headers)


def mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target column names in the draft crosswalk that would overwrite answers or mix data types."""
    return crosswalk.find_name_conflicts(Dataset(spark, data_dir).draft)


def split_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reused codes in the draft crosswalk into separate questions and assign unique column names."""
    return naming.unified_names(Dataset(spark, data_dir).draft)


def column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver column name and type of each analysed question."""
    dataset = Dataset(spark, data_dir)
    return naming.silver_names(dataset.crosswalk, dataset.rules).drop(crosswalk.LINE)


def presence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions in each section that appear in one, two or three editions."""
    return crosswalk.presence_by_section(Dataset(spark, data_dir).crosswalk)


def suggest_question_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each question's closest label match in the previous year and compare it with the crosswalk mapping."""
    return similarity.match_similar_labels(Dataset(spark, data_dir).crosswalk)
