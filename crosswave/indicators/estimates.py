"""Approximate aggregates that shuffle fixed-size sketches instead of ids, names or ages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from crosswave.functions.rules import RuleBook
from crosswave.functions.text import split_comparison_keys
from crosswave.indicators.dimensions import category
from crosswave.operators.counting import ANSWER, QUESTION, long_answers
from crosswave.operators.respondents import filter_valid_keys
from crosswave.questionnaire import AGE, EDITION, RESPONSE_ID

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# With this many counters, the error in an item's estimated count is below 0.1% of all mentions.
TRACKED_ITEMS = 4000

# A quantile's relative rank error within its group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def respondents_by_region(responses: DataFrame, rules: RuleBook) -> DataFrame:
    """Estimate distinct ids per edition and region without deduplicating, with edition totals under 'Todas'.

    The rollup merges the regional sketches, so an id seen in two regions counts once in the total.
    """
    region = category(rules, "regiao", unmatched="Outra").column().alias("regiao")
    sketches = (
        filter_valid_keys(responses)
        .groupBy(EDITION, region)
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(RESPONSE_ID, DISTINCT_SKETCH_BITS).alias("ids"),
        )
    )
    return (
        sketches.withColumn("regiao", explode(array("regiao", lit("Todas"))))
        .groupBy(EDITION, "regiao")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("respondents_estimate"),
        )
    )


def frequent_items(
    responses: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find normalised items that account for at least ``min_share`` of a comma-separated column's mentions.

    The threshold is 25% below ``min_share``. This margin exceeds the sketch error, so there are no false negatives.
    """
    threshold = 0.75 * min_share
    max_items = int(1 / threshold) + 1
    answers = long_answers(responses, {column: column for column in columns}, []).where(
        isnotnull(ANSWER)
    )
    items = answers.select(
        col(QUESTION).alias("column_name"),
        explode(split_comparison_keys(ANSWER)).alias("item"),
    )
    estimates = items.groupBy("column_name").agg(
        expr(
            f"approx_top_k(item, {max_items}, {max(TRACKED_ITEMS, 30 * max_items)})"
        ).alias("leaders"),
        count("*").alias("total_mentions"),
    )
    top_k = estimates.select(
        "column_name",
        inline("leaders").alias("item", "mentions_estimate"),
        "total_mentions",
    )
    return top_k.where(col("mentions_estimate") >= threshold * col("total_mentions"))


def age_quartiles(people: DataFrame, rules: RuleBook) -> DataFrame:
    """Estimate age quartiles per edition and level. Each quartile is an observed age, not an interpolation."""
    age_stats = (
        people.where(isnotnull(AGE))
        .groupBy(EDITION, category(rules, "nivel").column().alias("nivel"))
        .agg(
            count("*").alias("respondents"),
            percentile_approx(AGE, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("ages"),
        )
    )
    quartiles = [
        get("ages", i).alias(name)
        for i, name in enumerate(("age_p25", "age_p50", "age_p75"))
    ]
    return age_stats.select(EDITION, "nivel", "respondents", *quartiles)
