"""Raking weights (iterative proportional fitting) that make the open edition comparable with a closed one."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crosswave.functions.numbers import percent
from crosswave.functions.rules import CategoryLists, RuleBook
from crosswave.indicators.dimensions import category
from crosswave.models.contingency import collect_contingency_counts
from crosswave.operators.counting import CATEGORY, count_by
from crosswave.operators.shares import grid_total, with_percent
from crosswave.questionnaire import BASE, COUNT, EDITION, OPEN_EDITION
from crosswave.runtime import create_small_dataframe


def _marginal_totals(
    cells: Sequence[Row], margin: str, weights: Sequence[float]
) -> Counter:
    totals = Counter()
    for cell, weight in zip(cells, weights, strict=True):
        totals[cell[margin]] += cell[COUNT] * weight
    return totals


def rake(
    respondents: DataFrame,
    rules: RuleBook,
    lists: CategoryLists,
    margins: Sequence[str] = ("regiao", "genero", "nivel"),
    edition: int = OPEN_EDITION,
    target_edition: int = OPEN_EDITION - 1,
    num_iterations: int = 20,
) -> DataFrame:
    """Compute a weight per combination of ``margins`` so that ``edition`` matches ``target_edition`` on each margin.

    Each iteration rescales the weights to every margin in turn. A category whose weights have all become 0
    can't be rescaled and is left unchanged.
    """
    both_editions = respondents.where(col(EDITION).isin(edition, target_edition))
    counts = collect_contingency_counts(
        both_editions, rules, lists, margins, by=[EDITION]
    )
    cells = [cell for cell in counts if cell[EDITION] == edition]
    target_cells = [cell for cell in counts if cell[EDITION] == target_edition]
    scale = sum(cell[COUNT] for cell in cells) / max(
        sum(cell[COUNT] for cell in target_cells), 1
    )
    targets = {
        margin: _marginal_totals(target_cells, margin, [scale] * len(target_cells))
        for margin in margins
    }

    weights = [1.0] * len(cells)
    for margin in list(margins) * num_iterations:
        current_totals = _marginal_totals(cells, margin, weights)
        factors = {
            value: targets[margin][value] / total if total else 1.0
            for value, total in current_totals.items()
        }
        weights = [
            weight * factors[cell[margin]] for cell, weight in zip(cells, weights)
        ]

    rows = [
        (*cell[1:], weight, cell[COUNT] * weight)
        for cell, weight in zip(cells, weights)
    ]
    margin_schema = "".join(f"{margin} string, " for margin in margins)
    return create_small_dataframe(
        respondents.sparkSession,
        rows,
        f"{margin_schema}respondents bigint, weight double, weighted double",
    )


def weighted_composition(
    respondents: DataFrame,
    weights: DataFrame,
    rules: RuleBook,
    lists: CategoryLists,
    rule_set: str,
) -> DataFrame:
    """Compute unweighted and weighted shares of a rule set's listed categories among respondents with ``weights``.

    The difference between the two is the part of a change that is due to sample composition alone.
    """
    margins = weights.columns[: weights.columns.index("respondents")]
    counts = count_by(
        respondents,
        categoria=category(rules, rule_set),
        **{margin: category(rules, margin) for margin in margins},
    )
    totals = (
        counts.join(weights, margins)
        .where(col(CATEGORY).isin(lists[rule_set]))
        .groupBy(EDITION, CATEGORY)
        .agg(
            F.sum(COUNT).alias(COUNT),
            F.sum(col(COUNT) * col("weight")).alias("weighted"),
        )
    )
    weighted_percent = percent(
        "weighted", F.sum("weighted").over(Window.partitionBy(EDITION))
    )
    shares = with_percent(totals.withColumn(BASE, grid_total(EDITION)))
    return shares.withColumn("weighted_percent", weighted_percent).drop("weighted")
