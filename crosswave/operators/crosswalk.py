"""Operators for the crosswalk, a manually maintained sheet that maps each question to its column in each edition.

The sheet has a label column and a header column per edition. Editions are inferred from those column names,
so adding an edition requires two more columns and no code change here.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    split,
    struct,
    upper,
    when,
)

from crosswave.functions.codes import is_flag_code, section
from crosswave.functions.headers import normal_header, parse_header, positional_name
from crosswave.functions.text import (
    to_comparison_key,
    is_non_blank,
    strip,
    normalise_whitespace,
    normalise_or_null,
)
from crosswave.questionnaire import EDITIONS, RAW_EDITION

LINE = "line_no"
CODE = "codigo"
CHOSEN_NAME = "coluna_unificada_final"
DECISION = "ok_ou_ajustar"
QUESTION_CODE = "codigo_pergunta"
PRESENT_IN = "presente_em"


def label_column(year: int) -> str:
    """Return the name of the crosswalk column holding an edition's question labels."""
    return f"rotulo_{year}"


def header_column(year: int) -> str:
    """Return the name of the crosswalk column holding an edition's CSV headers."""
    return f"coluna_original_{year}"


REQUIRED_SHEET_COLUMNS = (
    CODE,
    PRESENT_IN,
    *[column(year) for year in EDITIONS for column in (label_column, header_column)],
    CHOSEN_NAME,
    DECISION,
)


def sheet_editions(crosswalk: DataFrame) -> list[int]:
    """Return the editions covered by the crosswalk in ascending order."""
    return sorted(
        int(name[-4:])
        for name in crosswalk.columns
        if re.fullmatch("coluna_original_[0-9]{4}", name)
    )


def unpivot_editions(crosswalk: DataFrame) -> DataFrame:
    """Unpivot the crosswalk to one row per line and edition, with its ``label`` and ``header``."""
    edition_structs = [
        struct(
            lit(year).alias(RAW_EDITION),
            col(label_column(year)).alias("label"),
            col(header_column(year)).alias("header"),
        )
        for year in sheet_editions(crosswalk)
    ]
    return crosswalk.select(
        LINE, CODE, CHOSEN_NAME, DECISION, inline(array(*edition_structs))
    )


def build_question_dictionary(headers: DataFrame) -> DataFrame:
    """Return each raw header with its positional column name and its parsed question code and label."""
    return headers.withColumn("parsed", parse_header("header_text")).select(
        RAW_EDITION,
        "ordinal",
        positional_name("ordinal").alias("bronze_column"),
        col("header_text").alias("raw_column_name"),
        col("parsed.code").alias("raw_question_code"),
        col("parsed.label").alias("raw_question_label"),
    )


def find_coverage_issues(crosswalk: DataFrame, headers: DataFrame) -> DataFrame:
    """Find unmapped source headers, mapped headers missing from the source, and headers mapped more than once."""
    mapped_headers = unpivot_editions(crosswalk).where(col("header") != "")
    source_headers = headers.where(col(RAW_EDITION).isin(sheet_editions(crosswalk)))
    occurrences = mapped_headers.select(
        RAW_EDITION, col("header").alias("column_name"), LINE
    ).unionByName(
        source_headers.select(RAW_EDITION, col("header_text").alias("column_name")),
        allowMissingColumns=True,
    )
    column_usage = occurrences.groupBy(RAW_EDITION, "column_name").agg(
        F.count(LINE).alias("uses"),
        F.min(LINE).alias("first_line"),
        bool_or(isnull(LINE)).alias("is_header"),
    )
    problems = array(
        when(col("uses") == 0, "missing"),
        when(~col("is_header"), "extra"),
        when(col("uses") > 1, "duplicated"),
    )
    problem = explode(array_compact(problems)).alias("problem")
    return column_usage.select(
        RAW_EDITION, "column_name", problem, "uses", "first_line"
    )


def match_exact_headers(
    entries: DataFrame, headers: DataFrame, join_key: str = "header"
) -> DataFrame:
    """Add to each unpivoted entry the ``ordinal`` of the first header equal to its ``join_key`` column, or null."""
    first_ordinals = headers.groupBy(
        RAW_EDITION, col("header_text").alias(join_key)
    ).agg(F.min("ordinal").alias("ordinal"))
    return entries.join(first_ordinals, [RAW_EDITION, join_key], "left")


def resolve_headers(crosswalk: DataFrame, headers: DataFrame) -> DataFrame:
    """Resolve each crosswalk header by exact match, falling back to a match on its normalised form.

    ``status`` is exact, normalised, ambiguous or unresolved. The last two have a null ordinal and header.
    """
    mapped_headers = (
        unpivot_editions(crosswalk)
        .where(is_non_blank("header"))
        .select(LINE, RAW_EDITION, strip("header").alias("wanted"))
    )
    candidates = headers.groupBy(
        RAW_EDITION, normal_header("header_text").alias("normal")
    ).agg(
        F.count("*").alias("candidates"),
        F.min(struct("ordinal", "header_text")).alias("candidate"),
    )
    matched = (
        match_exact_headers(mapped_headers, headers, "wanted")
        .withColumn("normal", normal_header("wanted"))
        .join(candidates, [RAW_EDITION, "normal"], "left")
    )
    is_exact = isnotnull("ordinal")
    has_one_candidate = col("candidates") == 1
    status = (
        when(is_exact, "exact")
        .when(has_one_candidate, "normalised")
        .when(col("candidates") > 1, "ambiguous")
        .otherwise("unresolved")
    )
    resolved_column = when(
        is_exact, struct("ordinal", col("wanted").alias("header_text"))
    ).when(has_one_candidate, col("candidate"))
    return matched.withColumns({"status": status, "column": resolved_column}).select(
        LINE, RAW_EDITION, "wanted", "status", "column.*"
    )


def find_name_conflicts(crosswalk: DataFrame) -> DataFrame:
    """Find manually assigned names that map to multiple columns of one edition, or mix flag and non-flag answers.

    Both are the same uniqueness check: within a scope, a name must map to only one distinct value.
    """

    def build_check(problem: str, scope: object, value: Column) -> Column:
        return struct(
            lit(problem).alias("problem"),
            lit(str(scope)).alias("scope"),
            value.alias("thing"),
        )

    checks = [
        build_check("two_sources", year, normalise_or_null(header_column(year)))
        for year in sheet_editions(crosswalk)
    ]
    checks.append(
        build_check(
            "mixed_kinds",
            "all",
            is_flag_code(normalise_whitespace(CODE)).cast("string"),
        )
    )
    return (
        crosswalk.where(is_non_blank(CHOSEN_NAME))
        .select(
            to_comparison_key(CHOSEN_NAME).alias("target"),
            normalise_whitespace(CODE).alias(CODE),
            inline(array(*checks)),
        )
        .where(isnotnull("thing"))
        .groupBy("target", "problem", "scope")
        .agg(
            array_join(array_sort(collect_set(CODE)), ",").alias("codes"),
            F.count("*").alias("line_count"),
            (F.min("thing") != F.max("thing")).alias("in_conflict"),
        )
        .where("in_conflict")
        .drop("in_conflict")
    )


def split_entries(crosswalk: DataFrame) -> DataFrame:
    """Return the unpivoted crosswalk entries that have a header, each with its question code.

    A ``SEPARAR:YEAR`` decision on a line means its code was used for a different question that year. That
    edition's column is marked ``split_off`` and becomes a separate question with the code ``CODE__varYEAR``.
    """
    year = col(RAW_EDITION).cast("string")
    decisions = split(upper(normalise_whitespace(DECISION)), " ?; ?")
    is_split_off = coalesce(
        array_contains(decisions, concat(lit("SEPARAR:"), year)), lit(False)
    )
    entries = (
        unpivot_editions(crosswalk)
        .where(is_non_blank("header"))
        .withColumn("split_off", is_split_off)
    )
    return entries.withColumn(
        QUESTION_CODE,
        concat_ws("__var", normalise_whitespace(CODE), when(col("split_off"), year)),
    )


def split_questions(crosswalk: DataFrame) -> DataFrame:
    """Return one row per question after splitting reused codes, with its ``editions`` and latest ``label``."""
    return (
        split_entries(crosswalk)
        .groupBy(LINE, CODE, QUESTION_CODE, "split_off")
        .agg(
            array_sort(collect_list(RAW_EDITION)).alias("editions"),
            max_by("label", RAW_EDITION).alias("label"),
        )
    )


def presence_by_section(crosswalk: DataFrame) -> DataFrame:
    """Count the questions asked in three, two or one edition, per section and overall ('all')."""
    scopes = posexplode(array(section(normalise_whitespace(CODE)), lit("all"))).alias(
        "scope", "section"
    )
    questions = split_questions(crosswalk).select(
        scopes, size("editions").alias("editions"), "split_off"
    )
    edition_counts = {"in_three": 3, "in_two": 2, "in_one": 1}
    return (
        questions.groupBy("scope", "section")
        .agg(
            F.count("*").alias("questions"),
            *[
                count_if(col("editions") == count).alias(name)
                for name, count in edition_counts.items()
            ],
            count_if("split_off").alias("split_off"),
        )
        .drop("scope")
    )
