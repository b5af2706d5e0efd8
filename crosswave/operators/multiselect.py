"""Operators for raw multi-select questions, which are encoded both as comma-separated lists and as flags."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    equal_null,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    struct,
    transform,
    try_element_at,
    when,
)

from crosswave.functions.cells import read_flag
from crosswave.functions.expressions import text_array
from crosswave.functions.text import to_comparison_key, split_comparison_keys
from crosswave.operators.counting import count_items, count_combinations
from crosswave.operators.crosswalk import CODE, LINE
from crosswave.operators.ranking import RANK
from crosswave.operators.raw_answers import build_question_editions, filter_options
from crosswave.operators.respondents import RESPONDENT_KEY, filter_valid_keys
from crosswave.operators.shares import with_percent
from crosswave.operators.wide import (
    CELL,
    POSITION,
    Question,
    Questions,
    Tables,
    posexplode_cells,
    pack_questions,
)
from crosswave.questionnaire import BASE, COUNT, EDITION

MARK = "mark"
WORD_BITS = 64


def _parent_index(parent_codes: list[str]) -> Column:
    return (array_position(text_array(parent_codes), col("parent")) - 1).cast("int")


def count_distinct_people_by_mark(marks_df: DataFrame, num_marks: int) -> DataFrame:
    """Return the exact distinct respondent count per edition and ``mark`` (an index below ``num_marks``).

    A distinct count would shuffle one row per respondent and mark. Instead, each respondent's marks are packed
    into a bitmap of 64-bit words, so only one compact row is shuffled per respondent, however many rows they have.
    The bitmaps are counted byte by byte, and only the distinct bytes are decoded back into marks.
    """
    word_exprs = [
        f"bit_or(if({MARK} div {WORD_BITS} = {word_index}, shiftleft(1L, {MARK} % {WORD_BITS}), 0L))"
        for word_index in range(num_marks // WORD_BITS + 1)
    ]
    bitmaps_df = marks_df.groupBy(RESPONDENT_KEY).agg(
        expr(f"array({', '.join(word_exprs)})").alias("words")
    )
    bytes_df = (
        bitmaps_df.select(EDITION, posexplode("words").alias("at", "word"))
        .withColumn("shift", explode(lit(list(range(0, WORD_BITS, 8)))))
        .selectExpr(
            EDITION,
            f"at * {WORD_BITS} + shift as first_mark",
            "shiftright(word, shift) & 255 as bits",
        )
    )
    set_bits = expr(
        "transform(filter(sequence(0, 7), bit -> bit_get(bits, bit) = 1), bit -> first_mark + bit)"
    )
    return count_items(
        count_combinations(bytes_df.where("bits != 0"), EDITION, "first_mark", "bits"),
        [EDITION],
        set_bits,
        MARK,
    )


def option_shares(tables: Tables, questions: Questions) -> DataFrame:
    """Compute the share of respondents who selected each option, among those who answered any option of its question.

    Each respondent is counted once, regardless of which of their rows contains the answer.
    """
    options = filter_options(questions)
    parent_codes = sorted({option.parent for option in options})
    responses_df = filter_valid_keys(
        pack_questions(tables, cells=[option.ordinals for option in options])
    )
    option_editions_df = build_question_editions(
        responses_df.sparkSession, options, tables
    ).withColumn("parent_mark", _parent_index(parent_codes) + len(options))

    cells_df = (
        responses_df.select(*RESPONDENT_KEY, posexplode_cells())
        .where(isnotnull(CELL))
        .withColumn("flag", read_flag(CELL))
    )
    cell_marks = when(col("flag") == 1, array(POSITION, "parent_mark")).when(
        col("flag") == 0, array("parent_mark")
    )
    marks_df = cells_df.join(broadcast(option_editions_df), [EDITION, POSITION]).select(
        *RESPONDENT_KEY, explode(cell_marks).alias(MARK)
    )
    mark_counts_df = count_distinct_people_by_mark(
        marks_df, len(options) + len(parent_codes)
    )

    lookup_df = mark_counts_df.groupBy(EDITION).agg(
        map_from_entries(collect_list(struct(MARK, COUNT))).alias("people")
    )
    option_counts_df = option_editions_df.join(lookup_df, EDITION, "left").withColumns(
        {
            COUNT: coalesce(try_element_at("people", POSITION), lit(0)),
            BASE: coalesce(try_element_at("people", "parent_mark"), lit(0)),
        }
    )
    rank = row_number().over(
        Window.partitionBy(EDITION, "parent").orderBy(desc(COUNT), LINE)
    )
    shares_df = with_percent(
        option_counts_df.select(EDITION, CODE, "parent", LINE, COUNT, BASE)
    )
    return shares_df.withColumn(RANK, rank).drop(LINE)


def _restrict_to_parent_editions(option: Question, parent: Question) -> Question:
    ordinals = {
        year: ordinal
        for year, ordinal in option.ordinals.items()
        if year in parent.ordinals
    }
    return Question(option.code, option.line, option.is_option, ordinals, option.labels)


def compare_multiselect_encodings(tables: Tables, questions: Questions) -> DataFrame:
    """Count the rows per edition that select each option in both encodings, the list only, or the flag only."""
    options = [
        _restrict_to_parent_editions(option, questions[option.parent])
        for option in filter_options(questions)
        if option.parent in questions
    ]
    parent_codes = sorted({option.parent for option in options})
    responses_df = pack_questions(
        tables,
        cells=[option.ordinals for option in options],
        lists=[questions[code].ordinals for code in parent_codes],
    )
    option_editions_df = build_question_editions(
        responses_df.sparkSession, options, tables
    ).withColumns(
        {
            "label": to_comparison_key("label"),
            "parent_position": _parent_index(parent_codes),
        }
    )

    cells_df = responses_df.withColumn(
        "lists", transform("lists", split_comparison_keys)
    ).select(EDITION, "lists", posexplode_cells())
    selections_df = cells_df.join(
        broadcast(option_editions_df), [EDITION, POSITION]
    ).select(
        EDITION,
        POSITION,
        array_contains(get("lists", "parent_position"), col("label")).alias("named"),
        equal_null(read_flag(CELL), lit(1)).alias("ticked"),
    )
    is_listed = col("named")
    is_flagged = col("ticked")
    counts_df = selections_df.groupBy(EDITION, POSITION).agg(
        count_if(is_listed & is_flagged).alias("agreeing"),
        count_if(is_listed & ~is_flagged).alias("only_named"),
        count_if(is_flagged & ~is_listed).alias("only_ticked"),
    )
    all_options_df = option_editions_df.join(counts_df, [EDITION, POSITION], "left")
    return all_options_df.select(
        EDITION, CODE, "agreeing", "only_named", "only_ticked"
    ).fillna(0)
