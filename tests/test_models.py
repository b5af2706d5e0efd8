"""Tests for sketches against exact results, and models against per-respondent computations and holdout data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from crosswave.errors import FitError
from crosswave.models import pay_gap, segments
from crosswave.models.segments import segment_by_tool_usage
from crosswave.models.seniority import estimate_levels
from crosswave.plans import models
from crosswave.runtime import create_small_dataframe
from crosswave.sources.dataset import Dataset
from tests.support import rows


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_few_distinct_points_get_separate_segments(spark):
    records = [(1, "a", 1, 0), (1, "b", 1, None), (1, "c", 0, 7), (1, "d", None, 2)]
    df = create_small_dataframe(
        spark, records, "ano_pesquisa int, id_resposta string, x int, y int"
    )
    result = {
        row.id_resposta: row
        for row in segment_by_tool_usage(df, tools=["x", "y"]).collect()
    }
    assert set(result) == {"a", "b", "c"}
    assert result["a"].segment == result["b"].segment == 1 - result["c"].segment
    assert {row.distance for row in result.values()} == {0}


def test_models_do_not_depend_on_partitioning(spark, sample_dir, rules, lists):
    respondents_df = Dataset(spark, sample_dir).people
    for model in (segment_by_tool_usage, lambda df: estimate_levels(df, rules, lists)):
        assert rows(model(respondents_df)) == rows(model(respondents_df.repartition(7)))


@pytest.mark.parametrize(
    ("module", "query"),
    [(pay_gap, models.pay_gap_model), (segments, models.respondent_segments)],
)
def test_non_convergence_raises_fit_error(
    spark, sample_dir, monkeypatch, module, query
):
    monkeypatch.setattr(module, "MAX_STEPS", 1)
    with pytest.raises(FitError, match="in 1 steps"):
        query(spark, sample_dir)


def test_level_model_does_not_leak_holdout_labels(spark, sample_dir, rules, lists):
    respondents_df = Dataset(spark, sample_dir).people
    is_holdout = (col("row_no") % 5 == 0) & rules["nivel"].category("nivel").isin(
        lists["nivel"]
    )
    relabelled_df = respondents_df.withColumn(
        "nivel", when(is_holdout, "Staff").otherwise(col("nivel"))
    )
    expected_df, actual_df = (
        estimate_levels(df, rules, lists).drop("actual_level")
        for df in (respondents_df, relabelled_df)
    )
    assert rows(expected_df) == rows(actual_df)


def test_level_model_predicts_first_level_without_training_data(
    spark, sample_dir, rules, lists
):
    holdout_df = Dataset(spark, sample_dir).people.where("row_no % 5 = 0")
    assert set(rows(estimate_levels(holdout_df, rules, lists), "predicted_level")) == {
        ("Júnior",)
    }
