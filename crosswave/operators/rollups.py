"""Leading categories of a table of counts, with the base they are measured against."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from crosswave.functions.numbers import percent
from crosswave.operators.ranking import RANK, top_by_count
from crosswave.operators.shares import totals, join_group_values, with_percent
from crosswave.questionnaire import BASE, COUNT

REQUEST = "request"
VALUE = "valor"
IS_FALLBACK = "fell_back"
DISPLAYED_PERCENT = "displayed_percent"


def top_n_shares(
    cells: DataFrame,
    by: Sequence[str],
    label: str,
    limit: int,
    bases: DataFrame | None = None,
) -> DataFrame:
    """The ``limit`` largest cells of each group as shares of ``bases``, by default of the whole group."""
    leaders = top_by_count(cells, by, [label], limit)
    based = join_group_values(
        leaders, totals(cells, by) if bases is None else bases, by
    )
    return with_percent(based.select(*by, label, RANK, COUNT, BASE))


def displayed_percent(*by: str) -> Column:
    """A row's share of the few rows that are shown with it."""
    return percent(VALUE, F.sum(VALUE).over(Window.partitionBy(*by)))


def drop_unneeded_fallbacks(leaders: DataFrame, *by: str) -> DataFrame:
    """Of a few ranked rows per group, keep those marked ``fell_back`` only if the group has no others."""
    needed = F.min(IS_FALLBACK).over(Window.partitionBy(*by))
    return (
        leaders.withColumn("_needed", needed)
        .where(col(IS_FALLBACK) == col("_needed"))
        .drop("_needed")
    )


def filtered_rollups(
    cells: DataFrame,
    dimensions: Sequence[str],
    requests: Mapping[str, Mapping[str, object]],
    limit: int,
) -> DataFrame:
    """Per named request, the ``limit`` largest sums by ``dimensions`` among the cells that pass its filters.

    A request maps columns to the values they must have; filters on columns that the table lacks are
    ignored. A request that matches nothing gets the unfiltered result, marked ``fell_back``. Both variants
    are ranked in the same pass, so no action is needed to learn which applies.
    """
    columns = cells.columns
    variants = []
    for name, filters in requests.items():
        tests = [
            col(column) == value
            for column, value in filters.items()
            if column in columns
        ]
        filtered, unfiltered = (
            struct(lit(name).alias(REQUEST), lit(v).alias(IS_FALLBACK))
            for v in (False, True)
        )
        variants += [when(reduce(and_, tests, lit(True)), filtered), unfiltered]
    spread = cells.select(inline(array_compact(array(*variants))), *dimensions, COUNT)
    sums = spread.groupBy(REQUEST, IS_FALLBACK, *dimensions).agg(
        F.sum(COUNT).alias(VALUE)
    )
    leaders = drop_unneeded_fallbacks(
        top_by_count(sums, [REQUEST, IS_FALLBACK], dimensions, limit, VALUE), REQUEST
    )
    return leaders.withColumn(DISPLAYED_PERCENT, displayed_percent(REQUEST))
