"""Aggregations that count respondents by answer.

Text processing is expensive and answers have low cardinality, so every count first pre-aggregates the
raw answers and only then normalises, splits and classifies each distinct value.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    create_map,
    explode,
    inline,
    lit,
    named_struct,
    struct,
    when,
)

from crosswave.functions.expressions import switch_case
from crosswave.functions.rules import RuleSet
from crosswave.functions.text import normalise_for_display
from crosswave.questionnaire import BASE, COUNT, EDITION

QUESTION = "question"
ANSWER = "answer"
CATEGORY = "categoria"


class Dimension(NamedTuple):
    """An answer column and the function that maps its text to a label to group by."""

    answer: str
    label: Callable[[Column], Column] = normalise_for_display

    def column(self) -> Column:
        """Return the label expression for the answer column."""
        return self.label(col(self.answer))

    def as_array(self) -> "Dimension":
        """Return a copy that wraps the label in an array, for operators that expect multiple labels per answer."""
        return Dimension(self.answer, lambda text: array(self.label(text)))


def sum_counts_where(condition: Column, count_column: str = COUNT) -> Column:
    """Sum the counts of rows matching ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col(count_column))), lit(0))


def count_combinations(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows per distinct combination of ``columns``."""
    return df.groupBy(*dict.fromkeys(columns)).agg(count("*").alias(COUNT))


def sum_counts(counts: DataFrame, *columns: str | Column) -> DataFrame:
    """Sum counts by ``columns``."""
    return counts.groupBy(*columns).agg(F.sum(COUNT).alias(COUNT))


def sum_counts_by_labels(
    counts: DataFrame, by: Sequence[str], **labels: Column
) -> DataFrame:
    """Sum pre-aggregated counts, grouped by the ``by`` columns and the label expressions.

    The labels are emitted by a single-row generator to block predicate pushdown. Otherwise Spark would push a
    later filter on a label below the pre-aggregation and compute the label for every respondent.
    """
    label_generator = inline(
        array(struct(*[label.alias(name) for name, label in labels.items()]))
    )
    return sum_counts(counts.select(*by, label_generator, COUNT), *by, *labels)


def count_by(
    respondents: DataFrame, by: Sequence[str] = (EDITION,), **dimensions: Dimension
) -> DataFrame:
    """Count respondents per observed combination of labels. Keyword names become the label column names."""
    raw_counts = count_combinations(
        respondents, *by, *[dimension.answer for dimension in dimensions.values()]
    )
    return sum_counts_by_labels(
        raw_counts,
        by,
        **{name: dimension.column() for name, dimension in dimensions.items()}
    )


def long_answers(
    respondents: DataFrame, answer_columns: Mapping[str, str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per respondent and question, given a question-to-column mapping. Nulls are kept."""
    pairs = [
        named_struct(lit(QUESTION), lit(name), lit(ANSWER), column)
        for name, column in answer_columns.items()
    ]
    return respondents.select(*id_columns, inline(array(*pairs)))


def count_answers(
    respondents: DataFrame,
    answer_columns: Mapping[str, str],
    by: Sequence[str] = (EDITION,),
) -> DataFrame:
    """Count answers to several questions independently in one pass. Each respondent counts once per question."""
    return count_combinations(
        long_answers(respondents, answer_columns, by), *by, QUESTION, ANSWER
    )


def count_labels(
    respondents: DataFrame,
    questions: Mapping[str, Dimension],
    by: Sequence[str] = (EDITION,),
) -> DataFrame:
    """Count per ``question`` and ``categoria``, where each dimension returns an array of labels per answer."""
    raw_counts = count_answers(
        respondents,
        {name: dimension.answer for name, dimension in questions.items()},
        by,
    )
    labels = switch_case(
        QUESTION,
        {name: dimension.label(col(ANSWER)) for name, dimension in questions.items()},
    )
    return count_items(raw_counts, [*by, QUESTION], labels)


def count_items(
    counts: DataFrame, by: Sequence[str], items: Column, item_column: str = CATEGORY
) -> DataFrame:
    """Explode the ``items`` array and sum the pre-aggregated counts per group and element."""
    return sum_counts(
        counts.select(*by, explode(items).alias(item_column), COUNT), *by, item_column
    )


def count_tags(
    counts: DataFrame,
    by: Sequence[str],
    answer_column: str,
    rules: RuleSet,
    in_base: Column,
) -> DataFrame:
    """Sum pre-aggregated counts per group and category of ``rules``, including categories with no matches.

    The count is the number of respondents whose answer has the tag; ``base`` is the number matching ``in_base``.
    """
    tagged = counts.select(
        *by, COUNT, rules.tags(answer_column).alias("tags"), in_base.alias("in_base")
    )
    map_args = [
        expr
        for category in rules.categories
        for expr in (lit(category), sum_counts_where(array_contains("tags", category)))
    ]
    groups = tagged.groupBy(*by).agg(
        create_map(*map_args).cast("map<string,bigint>").alias("per_tag"),
        sum_counts_where(col("in_base")).alias(BASE),
    )
    return groups.select(*by, explode("per_tag").alias(CATEGORY, COUNT), BASE)
