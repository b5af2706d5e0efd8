"""Helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    from_json,
    get,
    lit,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_array(values: Iterable[str | None]) -> Column:
    """Build a constant string array, possibly empty, as a single expression regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark doesn't eliminate common subexpressions across conditional branches, so a chain of predicates on
    normalised text would otherwise repeat the normalisation for each predicate.
    """
    return get(transform(array(value), lambda x: func(x)), 0)


def switch_case(key: ColumnOrName, cases: Mapping[object, Column]) -> Column:
    """Build a CASE expression on ``key`` that defaults to null. Only the matching branch is evaluated."""
    case_expr = None
    for value, branch in cases.items():
        matches = equal_null(key, lit(value))
        case_expr = (
            when(matches, branch)
            if case_expr is None
            else case_expr.when(matches, branch)
        )
    return lit(None) if case_expr is None else case_expr


def relabel(value: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Replace values using the ``labels`` mapping, leaving unmapped values unchanged."""
    return coalesce(
        switch_case(value, {old: lit(new) for old, new in labels.items()}), value
    )
