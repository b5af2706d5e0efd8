"""Chart report data series, aggregated from stored gold tables.

Stored tables may predate this code or have been edited manually, so missing dimensions are skipped and
unparseable counts default to 0.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    forall,
    isnotnull,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from crosswave.functions.numbers import edition_label, parse_count
from crosswave.indicators.coverage import GOLD_TABLE
from crosswave.indicators.gold import AI_PRIORITY_TYPE
from crosswave.indicators.technologies import TYPE
from crosswave.operators.columns import ensure_columns, union_by_name
from crosswave.operators.ranking import RANK, top_by_count
from crosswave.operators.rollups import (
    DISPLAYED_PERCENT,
    IS_FALLBACK,
    VALUE,
    displayed_percent,
    drop_unneeded_fallbacks,
)
from crosswave.questionnaire import COUNT, EDITION, NOT_INFORMED, TECHNOLOGY_ANSWERS
from crosswave.runtime import collect_small, create_small_dataframe


class Series(NamedTuple):
    """A chart series definition: the top ``limit`` totals of a gold table grouped by ``dimensions``.

    ``within`` optionally partitions the ranking, and ``where`` is a (column, value) equality filter.
    A ``fallback`` series is shown only if its chart is otherwise empty. ``several`` marks multi-select
    questions, whose totals are not respondent counts.
    """

    chart: int
    table: str
    dimensions: tuple[str, ...]
    limit: int
    within: str | None = None
    where: tuple[str, str] | None = None
    fallback: bool = False
    several: bool = False


SERIES = (
    Series(2, "profile", ("funcao_atuacao_amigavel",), 3),
    Series(3, "pay", ("nivel_amigavel", "faixa_salarial_amigavel"), 3),
    Series(4, "diversity", ("genero_amigavel",), 6),
    Series(5, "work_model", ("modelo_trabalho_amigavel",), 6),
    Series(
        6,
        "technologies",
        ("tipo_tecnologia", "tecnologia"),
        3,
        within="tipo_tecnologia",
        several=True,
    ),
    Series(7, "ai", ("categoria",), 6, where=("tipo_indicador", AI_PRIORITY_TYPE)),
    Series(7, "ai", ("tipo_indicador", "categoria"), 6, fallback=True, several=True),
    Series(8, "profile", ("regiao_amigavel",), 3),
    Series(9, "ai_barriers", ("motivo",), 3, several=True),
)

# Charts rendered as donuts, whose slices sum to 100%.
DONUT_CHARTS = (4, 5, 7)
NO_FILTER = "none"


def _conform_gold_schema(df: DataFrame) -> DataFrame:
    casts = {EDITION: col(EDITION).try_cast("int"), COUNT: parse_count(COUNT)}
    return ensure_columns(df, casts).withColumns(casts).where(isnotnull(EDITION))


def _build_series_points(df: DataFrame, series: Series) -> DataFrame:
    columns = df.columns
    dimension_cols = {
        name: coalesce(col(name).cast("string"), lit(NOT_INFORMED))
        for name in series.dimensions
        if name in columns
    }
    if series.where and series.where[0] in columns:
        df = df.where(col(series.where[0]) == series.where[1])
    return (
        _conform_gold_schema(df)
        .where(lit(bool(dimension_cols) and COUNT in columns))
        .select(
            EDITION,
            lit(series.chart).alias("chart"),
            lit(series.fallback).alias(IS_FALLBACK),
            lit(series.limit).alias("limit"),
            dimension_cols.get(series.within, lit("")).alias("panel"),
            concat_ws(" - ", *dimension_cols.values()).alias("label"),
            COUNT,
        )
    )


def _count_respondents_by_edition(tables: Mapping[str, DataFrame]) -> DataFrame:
    return (
        _conform_gold_schema(tables["summary"])
        .groupBy(EDITION)
        .agg(F.sum(COUNT).alias(VALUE))
    )


def chart_series(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the series for chart 1 (respondents per edition) and the other eight charts (latest edition only)."""
    edition_counts = _count_respondents_by_edition(tables)
    sorted_editions = edition_counts.agg(
        array_sort(collect_list(struct(EDITION, VALUE))).alias("editions")
    )
    first_chart = sorted_editions.select(
        posexplode("editions").alias("at", "size")
    ).select(
        lit(1).alias("chart"),
        col("size")[EDITION].cast("string").alias("label"),
        (col("at") + 1).alias(RANK),
        col("size")[VALUE].alias(VALUE),
    )

    points = union_by_name(
        _build_series_points(tables[series.table], series) for series in SERIES
    )
    latest_points = points.join(
        edition_counts.agg(F.max(EDITION).alias(EDITION)), EDITION, "left_semi"
    )
    panel_keys = ["chart", IS_FALLBACK, "limit", "panel"]
    label_totals = latest_points.groupBy(*panel_keys, "label").agg(
        F.sum(COUNT).alias(VALUE)
    )
    ranked = top_by_count(
        label_totals,
        panel_keys,
        ["label"],
        max(series.limit for series in SERIES),
        VALUE,
    )
    top_points = drop_unneeded_fallbacks(
        ranked.where(col(RANK) <= col("limit")), "chart"
    )
    share = when(col("chart").isin(*DONUT_CHARTS), displayed_percent("chart"))
    return union_by_name(
        [
            first_chart,
            top_points.select(*first_chart.columns, share.alias(DISPLAYED_PERCENT)),
        ]
    )


def headline_figures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with the latest edition, its respondent count, and the total across all editions."""
    return _count_respondents_by_edition(tables).agg(
        F.max(EDITION).alias("newest_edition"),
        max_by(VALUE, EDITION).alias("newest_respondents"),
        coalesce(F.sum(VALUE), lit(0)).alias("all_respondents"),
    )


def _valid_respondent_counts(
    tables: Mapping[str, DataFrame], coverage: DataFrame, series: Series
) -> DataFrame:
    """Return counts that sum to the number of respondents with a valid answer, per edition and series filter."""
    if series.several:
        df = coverage.where(
            col(GOLD_TABLE) == f"gold_{series.table}"
        ).withColumnRenamed("valid_n", COUNT)
        chart_filter = coalesce(TYPE, lit(NO_FILTER))
    else:
        df = _conform_gold_schema(
            ensure_columns(tables[series.table], series.dimensions)
        )
        df = df.where(
            forall(array(*series.dimensions), lambda label: label != NOT_INFORMED)
        )
        chart_filter = lit(series.where[1] if series.where else NO_FILTER)
        if series.where and series.where[0] in df.columns:
            df = df.where(col(series.where[0]) == chart_filter)
    return df.select(
        EDITION,
        lit(series.chart).alias("chart"),
        chart_filter.alias("chart_filter"),
        COUNT,
    )


def chart_sources(tables: Mapping[str, DataFrame], coverage: DataFrame) -> DataFrame:
    """Return the source table, period, and total and valid respondents per chart, displayed edition and filter."""
    edition_counts = dict(
        collect_small(_count_respondents_by_edition(tables), "the editions")
    )
    rows = [
        (1, year, NO_FILTER, "gold_summary", count, count)
        for year, count in edition_counts.items()
    ]
    if edition_counts:
        latest = max(edition_counts)
        counts = union_by_name(
            _valid_respondent_counts(tables, coverage, series) for series in SERIES
        ).where(col(EDITION) == latest)
        valid_counts = {
            row[:2]: row[2]
            for row in collect_small(
                counts.groupBy("chart", "chart_filter").sum(COUNT), "charts"
            )
        }
        filtered_charts = {
            series.chart
            for series in SERIES
            if series.where and (series.chart, series.where[1]) in valid_counts
        }
        for series in SERIES:
            # Use the chart's filtered series if it has rows; otherwise use the fallback.
            if (series.chart in filtered_charts) == bool(series.where):
                for label in (
                    TECHNOLOGY_ANSWERS
                    if series.within
                    else [series.where[1] if series.where else NO_FILTER]
                ):
                    valid_n = valid_counts.get((series.chart, label), 0)
                    rows.append(
                        (
                            series.chart,
                            latest,
                            label,
                            f"gold_{series.table}",
                            edition_counts[latest],
                            valid_n,
                        )
                    )
    schema = f"chart int, {EDITION} int, chart_filter string, source_table string, respondents bigint, valid_n bigint"
    sources = create_small_dataframe(coverage.sparkSession, rows, schema)
    return sources.select(
        *sources.columns[:4],
        edition_label(EDITION).alias("period"),
        *sources.columns[4:],
    )
