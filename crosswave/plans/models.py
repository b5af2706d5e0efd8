"""Approximate aggregations and statistical models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crosswave.indicators import estimates
from crosswave.models.pay_gap import fit_high_pay_model
from crosswave.models.raking import rake, weighted_composition
from crosswave.models.segments import segment_by_tool_usage
from crosswave.models.seniority import estimate_levels, held_out_accuracy
from crosswave.questionnaire import DATA_LAKE, DATA_WAREHOUSE, EDITION, OPEN_EDITION
from crosswave.sources.dataset import Dataset


def approx_respondent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct respondents per edition and region without deduplicating the responses first."""
    dataset = Dataset(spark, data_dir)
    return estimates.respondents_by_region(dataset.responses, dataset.rules)


def approx_frequent_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lake and warehouse tools with roughly 1% or more of their question's mentions."""
    return estimates.frequent_items(
        Dataset(spark, data_dir).responses, [DATA_LAKE, DATA_WAREHOUSE]
    )


def approx_age_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age quartiles per edition and seniority level."""
    dataset = Dataset(spark, data_dir)
    return estimates.age_quartiles(dataset.people, dataset.rules)


def rake_open_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that match the open edition to the last closed one by region, gender and seniority level."""
    dataset = Dataset(spark, data_dir)
    return rake(dataset.people, dataset.rules, dataset.lists)


def weighted_salary_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open edition's salary band shares, both unweighted and raked to the last closed edition."""
    dataset = Dataset(spark, data_dir)
    weights_df = rake(dataset.people, dataset.rules, dataset.lists)
    open_edition_df = dataset.people.where(col(EDITION) == OPEN_EDITION)
    return weighted_composition(
        open_edition_df, weights_df, dataset.rules, dataset.lists, "salario"
    )


def pay_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the log odds of high pay by gender, seniority level and region."""
    dataset = Dataset(spark, data_dir)
    return fit_high_pay_model(dataset.people, dataset.rules, dataset.lists)


def respondent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each respondent to one of six tool usage segments."""
    return segment_by_tool_usage(Dataset(spark, data_dir).people)


def predict_missing_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the seniority level of unlabelled respondents and of a 20% holdout of labelled ones."""
    dataset = Dataset(spark, data_dir)
    return estimate_levels(dataset.people, dataset.rules, dataset.lists)


def level_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seniority model's holdout accuracy, per level and overall."""
    return held_out_accuracy(predict_missing_level(spark, data_dir))
