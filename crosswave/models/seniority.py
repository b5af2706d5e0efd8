"""Imputation of missing seniority levels from respondents' other answers.

The model is naive Bayes over hashed features. It is fitted in one pass from integer counts, so it is
deterministic, and its size is fixed regardless of the number of distinct job titles.
"""

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    when,
)

from crosswave.errors import InputError
from crosswave.functions.expressions import text_array
from crosswave.functions.numbers import percent
from crosswave.functions.rules import CategoryLists, RuleBook
from crosswave.functions.text import to_comparison_key
from crosswave.indicators.dimensions import category
from crosswave.questionnaire import EDITION, NOT_INFORMED, RESPONSE_ID, ROW_NO
from crosswave.runtime import collect_small
from crosswave.storage import materialise

PREDICTORS = (
    "experiencia_dados",
    "faixa_salarial",
    "cargo_atual",
    "idade_q1_a_1",
    "nivel_ensino",
)
NUM_FEATURES = 4096
SMOOTHING = 0.02

# One in five labelled respondents, selected by row number, is held out to measure accuracy.
HOLDOUT_MODULUS = 5


def estimate_levels(
    respondents: DataFrame,
    rules: RuleBook,
    lists: CategoryLists,
    predictors: Sequence[str] = PREDICTORS,
) -> DataFrame:
    """Predict a listed level for respondents without one (role 'fill') and for the holdout set (role 'test').

    Missing predictor answers are treated as a separate category, so they cause no rows to be dropped.
    """
    valid_levels = lists["nivel"]
    if not valid_levels:
        raise InputError("the list 'nivel' has no levels to predict")
    model_input = materialise(
        respondents.select(
            EDITION,
            RESPONSE_ID,
            (col(ROW_NO) % HOLDOUT_MODULUS == 0).alias("held_out"),
            category(rules, "nivel").column().alias("level"),
            *[to_comparison_key(name).alias(name) for name in predictors],
        )
    )
    level = col("level")
    is_held_out = col("held_out")
    is_labelled = level.isin(valid_levels)
    training_df = model_input.where(is_labelled & ~is_held_out)
    scoring_df = model_input.where(
        (is_labelled & is_held_out) | (level == NOT_INFORMED)
    )

    training_levels = sorted(
        row.level
        for row in collect_small(training_df.select("level").distinct(), "the levels")
    )
    if training_levels:
        hasher = FeatureHasher(
            inputCols=list(predictors), outputCol="features", numFeatures=NUM_FEATURES
        )
        examples = hasher.transform(training_df).withColumn(
            "label", array_position(text_array(training_levels), level) - 1
        )
        scoring_df = (
            NaiveBayes(smoothing=SMOOTHING)
            .fit(examples)
            .transform(hasher.transform(scoring_df))
        )
        predicted_level = get(
            text_array(training_levels), col("prediction").cast("int")
        )
    else:
        predicted_level = lit(valid_levels[0])

    return scoring_df.select(
        EDITION,
        RESPONSE_ID,
        when(is_labelled, "test").otherwise("fill").alias("role"),
        when(is_labelled, level).alias("actual_level"),
        predicted_level.alias("predicted_level"),
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the holdout size, correct prediction count and accuracy per actual level and overall ('Todos')."""
    holdout_df = predictions.where(col("role") == "test")
    correct_count = count_if(col("predicted_level") == col("actual_level"))
    return (
        holdout_df.withColumn("nivel", explode(array("actual_level", lit("Todos"))))
        .groupBy("nivel")
        .agg(
            count("*").alias("held_out"),
            correct_count.alias("correct"),
            percent(correct_count, count("*")).alias("accuracy"),
        )
    )
