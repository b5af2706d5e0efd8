"""Read answers directly from the raw editions using the crosswalk, before any rows are removed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, get, isnotnull, isnull

from crosswave.functions.cells import read_flag, read_integer, read_send_time
from crosswave.functions.codes import AGE_CODE, SEND_TIME_CODE
from crosswave.functions.expressions import text_array
from crosswave.functions.text import (
    is_non_blank,
    normalise_whitespace,
    normalise_or_null,
)
from crosswave.operators.counting import ANSWER, sum_counts_where, count_combinations
from crosswave.operators.crosswalk import CODE, LINE
from crosswave.operators.ranking import RANK, with_row_number
from crosswave.operators.shares import with_group_total
from crosswave.operators.wide import (
    CELL,
    CELLS,
    POSITION,
    Question,
    Questions,
    Tables,
    posexplode_cells,
    pack_questions,
)
from crosswave.questionnaire import (
    AGE,
    BASE,
    COUNT,
    EDITION,
    RESPONSE_ID,
    SENT_AT,
    SOURCE_FILE,
)
from crosswave.runtime import create_small_dataframe


def filter_options(questions: Questions) -> list[Question]:
    """Return the questions that are options of a multi-select question."""
    return [question for question in questions.values() if question.is_option]


def build_question_editions(
    spark: SparkSession, questions: Sequence[Question], tables: Tables
) -> DataFrame:
    """Build one row per question and edition that includes it, with its list index as ``position``."""
    rows = [
        (
            year,
            position,
            question.code,
            question.parent,
            question.line,
            question.labels.get(year),
        )
        for position, question in enumerate(questions)
        for year in question.ordinals
        if year in tables
    ]
    schema = f"{EDITION} int, {POSITION} int, {CODE} string, parent string, {LINE} bigint, label string"
    return create_small_dataframe(spark, rows, schema)


def count_flag_values(tables: Tables, questions: Questions) -> DataFrame:
    """Count the flag values that are 1, 0, blank or unparseable per edition and option."""
    options = filter_options(questions)
    responses_df = pack_questions(tables, cells=[option.ordinals for option in options])
    value_counts_df = count_combinations(
        responses_df.select(EDITION, posexplode_cells()).where(isnotnull(CELL)),
        EDITION,
        POSITION,
        CELL,
    )
    counts_df = (
        value_counts_df.withColumn("flag", read_flag(CELL))
        .groupBy(EDITION, POSITION)
        .agg(
            sum_counts_where(col("flag") == 1).alias("ones"),
            sum_counts_where(col("flag") == 0).alias("zeros"),
            sum_counts_where(isnull("flag") & is_non_blank(CELL)).alias("unreadable"),
        )
    )
    blank_count = col(COUNT) - col("ones") - col("zeros") - col("unreadable")
    return (
        build_question_editions(responses_df.sparkSession, options, tables)
        .join(counts_df, [EDITION, POSITION], "left")
        .join(count_combinations(responses_df, EDITION), EDITION, "left")
        .fillna(0)
        .select(
            EDITION, CODE, "ones", "zeros", blank_count.alias("blanks"), "unreadable"
        )
    )


def parse_ages_and_timestamps(tables: Tables, questions: Questions) -> DataFrame:
    """Return each raw row's id, age and submission time, flagging non-blank values that fail to parse."""
    ordinals = [
        questions[code].ordinals if code in questions else {}
        for code in (AGE_CODE, SEND_TIME_CODE)
    ]
    age_cell = get(CELLS, 0)
    time_cell = get(CELLS, 1)
    parsed_df = pack_questions(tables, cells=ordinals).withColumns(
        {
            RESPONSE_ID: normalise_or_null(RESPONSE_ID),
            AGE: read_integer(age_cell),
            SENT_AT: read_send_time(time_cell),
        }
    )
    return parsed_df.select(
        EDITION,
        RESPONSE_ID,
        AGE,
        SENT_AT,
        (isnull(AGE) & is_non_blank(age_cell)).alias("bad_age"),
        (isnull(SENT_AT) & is_non_blank(time_cell)).alias("bad_time"),
    )


def unpivot_answers(tables: Tables, questions: Questions) -> DataFrame:
    """Unpivot answers to one row per non-blank cell, excluding section 0 and the option flags."""
    main_questions = [
        question
        for question in questions.values()
        if question.section != "0" and not question.is_option
    ]
    responses_df = pack_questions(
        tables, cells=[question.ordinals for question in main_questions]
    )
    cells_df = responses_df.withColumn(
        RESPONSE_ID, normalise_or_null(RESPONSE_ID)
    ).select(EDITION, SOURCE_FILE, RESPONSE_ID, posexplode_cells())
    code = get(text_array(question.code for question in main_questions), POSITION)
    return cells_df.where(is_non_blank(CELL)).select(
        EDITION,
        SOURCE_FILE,
        RESPONSE_ID,
        code.alias(CODE),
        normalise_whitespace(CELL).alias(ANSWER),
    )


def build_codebook(answers_df: DataFrame) -> DataFrame:
    """Build a long-format frequency table with ranked answers for every question.

    Free-text questions have about as many distinct answers as respondents, so totals and ranks avoid a window.
    """
    question_key = [EDITION, CODE]
    ranked_df = with_row_number(
        count_combinations(answers_df, *question_key, ANSWER),
        question_key,
        [desc(COUNT), ANSWER],
    )
    return with_group_total(ranked_df, question_key).select(
        *question_key, ANSWER, COUNT, BASE, col(RANK).cast("int")
    )
