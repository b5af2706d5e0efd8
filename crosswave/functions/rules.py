"""Keyword rules that map free text to categories.

Analysts maintain the rules in a small table. The rules are compiled into column expressions, so applying them
requires no joins or Python UDFs.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    contains,
    equal_null,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_like,
    regexp_replace,
    startswith,
    substring,
    when,
)

from crosswave.functions.expressions import ColumnOrName, evaluate_once, text_array
from crosswave.functions.text import (
    empty_as_null,
    to_comparison_key,
    is_non_blank,
    normalise_or_null,
)
from crosswave.questionnaire import NOT_INFORMED

# Matches a number with dots as thousands separators, or plain digits.
NUMBER_PATTERN = r"[0-9]{1,3}(?:\.[0-9]{3})++|[0-9]++"
NUMBER_TESTS = ("at_most", "at_least")


def _numeric_sort_key(text_key: Column) -> Column:
    """Encode the text's first number as a length-prefixed digit string, which sorts numerically at any magnitude."""
    digits = regexp_replace(
        empty_as_null(regexp_extract(text_key, NUMBER_PATTERN, 0)), r"\A[0.]+|\.", ""
    )
    return evaluate_once(
        digits, lambda x: concat(lpad(length(x).cast("string"), 10, "0"), x)
    )


def _threshold_sort_key(term: str) -> Column:
    digits = term.lstrip("0")
    return lit(f"{len(digits):010d}{digits}")


@dataclass(frozen=True)
class Rule:
    """Assigns ``category`` to normalised text that matches ``term`` and contains ``also_term`` but not ``unless_term``.

    ``test_kind`` is ``equals``, ``contains``, ``prefix``, ``word`` (whole-word match), or
    ``at_most`` or ``at_least`` on the text's first number. Terms are matched literally. Unknown kinds never match.
    """

    test_kind: str
    term: str
    category: str
    also_term: str | None = None
    unless_term: str | None = None

    def _test(self, text_key: Column, number_key: Column | None) -> Column:
        match self.test_kind:
            case "equals":
                return equal_null(text_key, lit(self.term))
            case "contains":
                return contains(text_key, lit(self.term))
            case "prefix":
                return startswith(text_key, lit(self.term))
            case "word":
                return regexp_like(
                    text_key, lit(f"(?<![a-z0-9]){re.escape(self.term)}(?![a-z0-9])")
                )
            case "at_most" if re.fullmatch("[0-9]+", self.term):
                return number_key <= _threshold_sort_key(self.term)
            case "at_least" if re.fullmatch("[0-9]+", self.term):
                return number_key >= _threshold_sort_key(self.term)
        return lit(False)

    def apply(self, text_key: Column, number_key: Column | None) -> Column:
        """Return the rule's category if it matches, otherwise null."""
        matches = self._test(text_key, number_key)
        if self.also_term is not None:
            matches &= contains(text_key, lit(self.also_term))
        if self.unless_term is not None:
            matches &= ~contains(text_key, lit(self.unless_term))
        return when(matches, self.category)


@dataclass(frozen=True)
class RuleSet:
    """The rules for one question, in evaluation order."""

    rules: Sequence[Rule] = ()

    @property
    def categories(self) -> list[str]:
        """The distinct categories that the rules assign, in rule order."""
        return list(dict.fromkeys(rule.category for rule in self.rules))

    def without_catch_alls(self) -> "RuleSet":
        """Return a copy without catch-all rules (those with an empty term)."""
        return RuleSet([rule for rule in self.rules if rule.term])

    def _combine(self, text: ColumnOrName, combine_fn) -> Column:
        def apply_rules(text_key: Column, number_key: Column | None = None) -> Column:
            return combine_fn(
                *[rule.apply(text_key, number_key) for rule in self.rules]
            )

        if any(rule.test_kind in NUMBER_TESTS for rule in self.rules):
            return evaluate_once(
                to_comparison_key(text),
                lambda text_key: evaluate_once(
                    _numeric_sort_key(text_key),
                    lambda number_key: apply_rules(text_key, number_key),
                ),
            )
        return evaluate_once(to_comparison_key(text), apply_rules)

    def match(self, text: ColumnOrName) -> Column:
        """Return the category of the first matching rule, or null if none matches."""
        return self._combine(text, coalesce) if self.rules else lit(None).cast("string")

    def tags(self, text: ColumnOrName) -> Column:
        """Return the distinct categories of all matching rules as a non-null array."""
        return (
            array_distinct(array_compact(self._combine(text, array)))
            if self.rules
            else text_array([])
        )

    def category(
        self, text: ColumnOrName, unmatched: str | None = None, cut: int | None = None
    ) -> Column:
        """Return the matched category or a fallback, never null.

        Unmatched text falls back to ``unmatched`` if given, and otherwise to the whitespace-normalised text,
        truncated to ``cut`` characters if set. Rules are always evaluated against the full text.
        """
        if unmatched is not None:
            fallback = when(is_non_blank(text), unmatched)
        elif cut is not None:
            fallback = substring(normalise_or_null(text), 1, cut)
        else:
            fallback = normalise_or_null(text)
        return coalesce(self.match(text), fallback, lit(NOT_INFORMED))


class RuleBook(dict[str, RuleSet]):
    """Rule sets keyed by name. An unknown name returns an empty rule set, which matches nothing."""

    def __missing__(self, name: str) -> RuleSet:
        return RuleSet()


class CategoryLists:
    """Named lists of report categories, with their display order."""

    def __init__(self, entries: Iterable[tuple[str, str, int]]):
        self._orders: dict[str, dict[str, int]] = {}
        for name, category, order in sorted(
            entries, key=lambda entry: (entry[2], entry[1])
        ):
            self._orders.setdefault(name, {})[category] = order

    def __getitem__(self, name: str) -> list[str]:
        """Return the named list's categories in display order, or an empty list if the name is unknown."""
        return list(self.display_order(name))

    def display_order(self, name: str) -> Mapping[str, int]:
        """Return a mapping from category to display order for the named list."""
        return self._orders.get(name, {})
