"""Consolidate all questions from all editions into one table for exploratory analysis beyond the indicators.

Unlike silver, this keeps all sections, splits codes that were reused for another question, names columns by
their code, and infers flag columns from the data.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    posexplode_outer,
    transform,
    when,
)

from crosswave.errors import QualityGateError
from crosswave.jobs.harmonised import Harmonised, data_dictionary, publish
from crosswave.operators.crosswalk import (
    LINE,
    QUESTION_CODE,
    find_coverage_issues,
    match_exact_headers,
    sheet_editions,
    split_entries,
)
from crosswave.operators.harmonise import (
    FLAG,
    KINDS,
    Layout,
    Target,
    distinct_across_files,
    kind_of,
)
from crosswave.operators.naming import UNIFIED_NAME, unified_names
from crosswave.operators.profiling import classify_flag_columns
from crosswave.operators.wide import CELL, POSITION, RawEditions, count_rows_by_edition
from crosswave.questionnaire import EDITION, RAW_EDITION
from crosswave.runtime import collect_small, create_small_dataframe, run_concurrently
from crosswave.sinks.records import checked_run_id, write_metrics
from crosswave.storage import Store


def _question_columns(crosswalk: DataFrame, headers: DataFrame) -> DataFrame:
    matched_columns = match_exact_headers(split_entries(crosswalk), headers).where(
        isnotnull("ordinal")
    )
    return matched_columns.join(unified_names(crosswalk), [LINE, QUESTION_CODE]).select(
        LINE,
        QUESTION_CODE,
        UNIFIED_NAME,
        RAW_EDITION,
        "ordinal",
        "label",
        col("header").alias("header_text"),
    )


def _build_layout(
    entries: Sequence[Row], numeric_flags: set[tuple[int, int]]
) -> Layout:
    """Build the target column layout from crosswalk entries.

    A question is a flag if any edition encodes it as a numeric flag, since others may encode the same flag as text.
    """
    questions = defaultdict(dict)
    for entry in entries:
        questions[entry[LINE], entry[QUESTION_CODE], entry[UNIFIED_NAME]][
            entry[RAW_EDITION]
        ] = entry.ordinal
    if duplicates := [
        name
        for name, count in Counter(name.lower() for _, _, name in questions).items()
        if count > 1
    ]:
        raise QualityGateError(
            "several questions would get the same column", duplicates
        )
    return Layout(
        [
            Target(
                name,
                kind_of(code, not numeric_flags.isdisjoint(ordinals.items())),
                [code],
                ordinals,
            )
            for (_, code, name), ordinals in questions.items()
        ]
    )


def consolidate(
    raw: RawEditions, crosswalk: DataFrame, store: Store, run_id: str | None = None
) -> Harmonised:
    """Clean and union all editions, deduplicate responses within each edition, and publish the result.

    Publishing requires that the crosswalk maps every header exactly once (otherwise answers would be lost or
    duplicated) and that the unioned row count equals the sum of the edition row counts.
    """
    spark = crosswalk.sparkSession
    run_id = checked_run_id(run_id)
    entries, coverage_issues, profiles, row_counts = run_concurrently(
        spark,
        lambda: sorted(
            collect_small(_question_columns(crosswalk, raw.headers), "the crosswalk")
        ),
        lambda: collect_small(
            find_coverage_issues(crosswalk, raw.headers), "the coverage problems"
        ),
        lambda: collect_small(classify_flag_columns(raw.tables), "the raw columns"),
        lambda: count_rows_by_edition(raw.tables),
    )
    layout = _build_layout(
        entries,
        {
            (row[RAW_EDITION], row.ordinal)
            for row in profiles
            if row.verdict == "numeric_flag"
        },
    )
    errors = sorted(
        f"{row[RAW_EDITION]}: header {row.column_name!r} is {row.problem}"
        for row in coverage_issues
    )

    unioned = layout.clean(raw.tables)
    rows_in = sum(row_counts.values())
    if (unioned_count := unioned.count()) != rows_in:
        errors.append(
            f"{unioned_count} rows were stacked, but the editions have {rows_in}"
        )
    table = layout.unpack(distinct_across_files(unioned))
    dictionary = data_dictionary(
        spark, entries, UNIFIED_NAME, sheet_editions(crosswalk)
    )
    if errors:
        write_metrics(
            spark, store, "consolidation", run_id, published=False, refusals=errors
        )
        return Harmonised(table, layout, dictionary, rows_in, refusals=errors)

    published = publish(
        table,
        dictionary,
        store,
        "consolidated",
        "Every question of every edition, by response.",
    )
    rows_out = published.count()
    write_metrics(
        spark,
        store,
        "consolidation",
        run_id,
        published=True,
        rows_in=rows_in,
        rows_out=rows_out,
    )
    return Harmonised(published, layout, dictionary, rows_in, rows_out)


def question_overview(consolidated: Harmonised, editions: Sequence[int]) -> DataFrame:
    """Count responses, non-null answers and (for flags) positive answers per question and edition."""
    layout = consolidated.layout
    table = consolidated.table
    targets = [target for kind in KINDS for target in layout.of_kind(kind)]
    encoded_answers = [
        (
            layout.answers(kind)
            if kind == FLAG
            else transform(layout.answers(kind), lambda v: when(v.isNotNull(), 0))
        )
        for kind in KINDS
    ]
    cells = table.select(EDITION, concat(*encoded_answers).alias("marks")).select(
        EDITION, posexplode_outer("marks").alias(POSITION, CELL)
    )
    counts = cells.groupBy(EDITION, POSITION).agg(
        F.count("*").alias("responses"),
        F.count(CELL).alias("filled"),
        F.sum(CELL).alias("ones"),
    )
    questions = create_small_dataframe(
        table.sparkSession,
        [
            (year, pos, target.codes[0], target.kind)
            for pos, target in enumerate(targets)
            for year in editions
        ],
        f"{EDITION} int, {POSITION} int, {QUESTION_CODE} string, kind string",
    )
    positive_count = when(col("kind") == FLAG, col("ones")).alias("ones")
    overview = questions.join(counts, [EDITION, POSITION], "left").fillna(0)
    return overview.select(
        QUESTION_CODE, EDITION, "kind", "responses", "filled", positive_count
    )
