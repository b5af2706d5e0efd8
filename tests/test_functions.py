"""Table-driven tests for column functions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from crosswave.functions import codes, numbers

SUBMITTED_AT = datetime(2024, 1, 2, 3, 4, 5)


def test_percent_is_rounded_half_up_exactly(spark):
    pairs = spark.range(4000 * 400).selectExpr(
        "id % 4000 + 1 as base", "id div 4000 as part"
    )
    expected = expr("((20000 * part + base) div (2 * base)) / 100d")
    assert pairs.where(numbers.percent("part", "base", 2) != expected).isEmpty()
