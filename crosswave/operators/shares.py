"""Denominators and percentages. Shares are always returned with their numerator and denominator (base)."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    equal_null,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from crosswave.functions.expressions import text_array
from crosswave.functions.numbers import percent
from crosswave.operators.skew import NUM_SALT_BUCKETS
from crosswave.questionnaire import BASE, COUNT, PERCENT


def join_group_values(
    df: DataFrame, values_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Left join each row to its group's row in ``values_df``, using null-safe equality on ``group_cols``.

    Groups, such as editions, are few but can be huge, so rows are salted and ``values_df`` is replicated per salt.
    There is no broadcast hint: Spark broadcasts ``values_df`` if it is small enough, and otherwise shuffles.
    """
    if not group_cols:
        return df.withColumns(
            {name: values_df.select(name).scalar() for name in values_df.columns}
        )
    aliases = {name: f"_group_{name}" for name in group_cols}
    replicated_df = values_df.withColumnsRenamed(aliases).withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    group_conditions = [equal_null(name, alias) for name, alias in aliases.items()]
    salt_condition = pmod(F.hash(*df.columns), lit(NUM_SALT_BUCKETS)) == col("_salt")
    return df.join(replicated_df, [*group_conditions, salt_condition], "left").drop(
        *aliases.values(), "_salt"
    )


def totals(
    counts_df: DataFrame, group_cols: Sequence[str], output_col: str = BASE
) -> DataFrame:
    """Sum the counts in each group."""
    return counts_df.groupBy(*group_cols).agg(F.sum(COUNT).alias(output_col))


def with_group_total(
    counts_df: DataFrame, group_cols: Sequence[str], output_col: str = BASE
) -> DataFrame:
    """Add the group total to each row, for free-text counts whose groups may be too large for one task.

    A window would move each group into one partition. This aggregates and joins instead; both sides reuse one shuffle.
    """
    return join_group_values(
        counts_df, totals(counts_df, group_cols, output_col), group_cols
    )


def grid_total(*group_cols: str) -> Column:
    """Return the windowed group total for a grid, whose size is bounded by the category lists."""
    return F.sum(COUNT).over(Window.partitionBy(*group_cols))


def with_percent(
    counts_df: DataFrame, base_col: str = BASE, decimals: int | None = None
) -> DataFrame:
    """Add each row's count as a percentage of ``base_col``, or 0 if the base is 0."""
    return counts_df.withColumn(PERCENT, percent(COUNT, base_col, decimals))


def fill_grid(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    axes: Mapping[str, Sequence[str] | Column],
    **aggregates: Column,
) -> DataFrame:
    """Return one row per group and combination of listed categories, filling missing counts with 0.

    ``axes`` maps each label column to its categories, as a list or an array that depends on ``group_cols``.
    ``counts_df`` must be unique by group and labels. Unlisted categories get no output row, but their group
    still appears and they contribute to ``aggregates``, which are computed over the whole group. Only listed
    categories are collected, so the size of a group's aggregated row is bounded by the grid.
    """
    category_arrays = {
        name: axis if isinstance(axis, Column) else text_array(axis)
        for name, axis in axes.items()
    }
    is_listed = reduce(
        and_,
        [
            array_contains(categories, col(name))
            for name, categories in category_arrays.items()
        ],
    )
    grid_key = array(*axes)
    count_map = map_from_entries(collect_list(when(is_listed, struct(grid_key, COUNT))))
    grid_df = counts_df.groupBy(*group_cols).agg(
        count_map.alias("_counts"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    for name, categories in category_arrays.items():
        grid_df = grid_df.withColumn(name, explode(categories))
    return grid_df.select(
        *group_cols,
        *axes,
        *aggregates,
        coalesce(try_element_at("_counts", grid_key), lit(0)).alias(COUNT),
    )


def composition(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    axes: Mapping[str, Sequence[str] | Column],
) -> DataFrame:
    """Return a full grid with percentages that sum to 100 across the listed categories of the last axis."""
    *outer_axes, _ = axes
    return with_percent(
        fill_grid(counts_df, group_cols, axes).withColumn(
            BASE, grid_total(*group_cols, *outer_axes)
        )
    )
