"""Percentage calculations and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    greatest,
    least,
    lit,
    sqrt,
    translate,
    try_divide,
    when,
)

from crosswave.functions.expressions import ColumnOrName, as_column
from crosswave.questionnaire import OPEN_EDITION


def percent(
    count: ColumnOrName,
    total: ColumnOrName,
    decimals: int | None = None,
    empty: float | None = 0.0,
) -> Column:
    """Return 100 * count / total, rounded half up if ``decimals`` is given, or ``empty`` if the total is 0."""
    percentage = try_divide(as_column(count) * 100.0, total)
    return coalesce(
        percentage if decimals is None else F.round(percentage, decimals), lit(empty)
    )


def wilson_interval(
    count: ColumnOrName, total: ColumnOrName, z: float = 1.959964
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds in percent, at 95% confidence by default. A total of 0 gives 0 to 100."""
    count, total = as_column(count).cast("double"), as_column(total)
    centre = count + z**2 / 2
    margin = z * sqrt(
        coalesce(try_divide(count * (total - count), total), lit(0.0)) + z**2 / 4
    )
    lower, upper = ((centre + sign * margin) * 100 / (total + z**2) for sign in (-1, 1))
    return greatest(lower, lit(0.0)), least(upper, lit(100.0))


def parse_count(value: ColumnOrName) -> Column:
    """Cast a count of any type to bigint, defaulting to 0 if it is null or cannot be parsed."""
    number = as_column(value).cast("string").try_cast("decimal(38,6)")
    return coalesce(number.try_cast("bigint"), lit(0))


def format_thousands(number: ColumnOrName) -> Column:
    """Format an integer with Portuguese thousands separators, such as 12.345."""
    return translate(format_number(number, 0), ",", ".")


def edition_label(edition: ColumnOrName, open_edition: int = OPEN_EDITION) -> Column:
    """Label a closed edition with its year, and the open edition with its year range, marked as partial."""
    edition = as_column(edition)
    partial_label = f"{open_edition}–{open_edition + 1} (parcial)"
    return when(edition == open_edition, partial_label).otherwise(
        edition.cast("string")
    )
