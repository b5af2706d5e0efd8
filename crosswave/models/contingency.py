"""Contingency tables over listed categories.

Models on a few categorical answers need only the respondent count for each combination. Spark aggregates these
over all respondents, and the row count is bounded by the product of the category list lengths. Iterating on the
result is exact and needs no further pass over the data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from crosswave.functions.rules import CategoryLists, RuleBook
from crosswave.indicators.dimensions import category
from crosswave.operators.counting import count_by
from crosswave.runtime import collect_small


def collect_contingency_counts(
    respondents: DataFrame,
    rules: RuleBook,
    lists: CategoryLists,
    rule_sets: Sequence[str],
    by: Sequence[str] = (),
) -> list[Row]:
    """Collect the sorted observed combinations and their counts, excluding respondents with any unlisted category."""
    counts = count_by(
        respondents, by, **{name: category(rules, name) for name in rule_sets}
    )
    for name in rule_sets:
        counts = counts.where(col(name).isin(lists[name]))
    return sorted(collect_small(counts, "a contingency table"))
