"""Text normalisation for comparing and displaying questionnaire answers.

Whitespace means space, tab, LF, VT, FF and CR. A non-breaking space is not treated as whitespace.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    get,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring,
    translate,
    trim,
    when,
)

from crosswave.functions.expressions import ColumnOrName, as_column
from crosswave.questionnaire import NOT_INFORMED

# Lowercase accented letters and their unaccented equivalents, matched by position.
ACCENTED_LETTERS = "áàãâäåéèêëíìîïóòôõöúùûüçñ"
PLAIN_LETTERS = "aaaaaaeeeeiiiiooooouuuucn"

# Comparison keys treated as missing: non-response options that respondents select, and null tokens from other tools.
NON_ANSWERS = ("", "nao informado")
NULL_TOKENS = ("", "nan", "none", "null")


def _is_single_spaced(char_class: str, text: Column) -> Column:
    """Check whether the text consists of runs of ``char_class`` separated by single spaces.

    This enables a fast path: most values match, and the check costs less than half as much as normalising them.
    """
    return regexp_like(text, lit(rf"\A{char_class}++(?: {char_class}++)*+\z"))


def normalise_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space and trim the result. Nulls are preserved."""
    text = as_column(text)
    return when(_is_single_spaced(r"\S", text), text).otherwise(
        trim(regexp_replace(text, r"\s+", " "))
    )


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, preserving internal whitespace."""
    return btrim(text, lit(" \t\n\x0b\f\r"))


def empty_as_null(text: ColumnOrName) -> Column:
    """Convert an empty string to null. Unlike ``nullif``, this evaluates its argument only once."""
    return get(array_remove(array(text), ""), 0)


def normalise_or_null(text: ColumnOrName) -> Column:
    """Normalise whitespace, returning null if blank. Used for storing answers."""
    return empty_as_null(normalise_whitespace(text))


def normalise_or_empty(text: ColumnOrName) -> Column:
    """Normalise whitespace, returning an empty string if null or blank. Used for comparing answers."""
    return coalesce(normalise_whitespace(text), lit(""))


def normalise_for_display(text: ColumnOrName) -> Column:
    """Tidy text, 'Não informado' if blank: how answers are shown."""
    return coalesce(normalise_or_null(text), lit(NOT_INFORMED))


def is_non_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character. Never returns null."""
    return isnotnull(text) & regexp_like(text, lit(r"\S"))


def to_comparison_key(text: ColumnOrName) -> Column:
    """Normalise whitespace, lowercase and strip accents to build a comparison key. Null becomes an empty string."""
    text = as_column(text)
    without_accents = translate(
        lower(normalise_or_empty(text)), ACCENTED_LETTERS, PLAIN_LETTERS
    )
    return when(_is_single_spaced("[!-~]", text), lower(text)).otherwise(
        without_accents
    )


def is_answer(text: ColumnOrName) -> Column:
    """Check whether the text counts toward a question's base of valid answers."""
    return ~to_comparison_key(text).isin(*NON_ANSWERS)


def _split_at_commas(normalised_text: Column) -> Column:
    return array_remove(split(normalised_text, " ?, ?"), "")


def split_list_items(text: ColumnOrName) -> Column:
    """Split on commas into non-blank, whitespace-normalised items, keeping order and duplicates. Never returns null."""
    return _split_at_commas(normalise_or_empty(text))


def split_comparison_keys(text: ColumnOrName) -> Column:
    """Split on commas into non-blank comparison keys, keeping order and duplicates. Never returns null."""
    return _split_at_commas(to_comparison_key(text))


def words(text: ColumnOrName) -> Column:
    """Extract the distinct alphanumeric tokens from the text's comparison key."""
    return array_distinct(
        regexp_extract_all(to_comparison_key(text), lit("[a-z0-9]+"), 0)
    )


def slugify(text: ColumnOrName, max_length: int, ampersand: str = " e ") -> Column:
    """Convert text to a snake_case column name of at most ``max_length`` characters."""
    underscore = lit("_")
    slug = regexp_replace(
        replace(to_comparison_key(text), lit("&"), lit(ampersand)), "[^a-z0-9]+", "_"
    )
    return btrim(substring(btrim(slug, underscore), 1, max_length), underscore)


def truncate_label(text: ColumnOrName, max_length: int) -> Column:
    """Limit a label to ``max_length`` characters, ending it with an ellipsis if truncated."""
    truncated = concat(rtrim(substring(text, 1, max_length - 1)), lit("…"))
    return coalesce(when(length(text) > max_length, truncated), text)
