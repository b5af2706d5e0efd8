"""Build the tables for the nine published indicators from a CSV export of responses."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct

from crosswave.errors import InputError
from crosswave.functions.numbers import edition_label
from crosswave.functions.rules import CategoryLists, RuleBook
from crosswave.indicators import published
from crosswave.jobs.gold import indicator_columns, stored_respondents
from crosswave.operators.columns import union_by_name
from crosswave.operators.counting import CATEGORY, count_combinations
from crosswave.operators.ranking import RANK
from crosswave.questionnaire import COUNT, EDITION, OPEN_EDITION, PERCENT
from crosswave.runtime import map_concurrently
from crosswave.sinks.files import write_summary_csv
from crosswave.sinks.records import checked_run_id, write_metrics
from crosswave.sources.csv_files import MALFORMED
from crosswave.sources.export import read_export, quarantine_malformed
from crosswave.storage import Store, temporary_store

# Maps each report table to a function that builds it from respondents, rules and category lists.
INDICATORS = {
    "respondent_kpis": lambda df, rules, category_lists: published.respondent_kpis(
        count_combinations(df, EDITION)
    ),
    "top_functions": lambda df, rules, category_lists: published.top_functions(
        df, rules
    ),
    "level_composition": published.level_composition,
    "salary_by_level": published.salary_by_level,
    "modal_salary_band": published.modal_salary_band,
    "region_shares": published.region_shares,
    "gender_by_level": published.gender_by_level,
    "top_technologies": lambda df, rules, category_lists: published.top_technologies(
        df, rules
    ),
    "ai_adoption": published.ai_adoption,
    "top_ai_barriers": lambda df, rules, category_lists: published.top_ai_barriers(
        df, rules
    ),
    "llm_stages": lambda df, rules, category_lists: published.llm_stages(df, rules),
    "work_model_by_edition": published.work_model_by_edition,
}


def run_report(
    spark: SparkSession,
    export_path: str,
    rules: RuleBook,
    category_lists: CategoryLists,
    store: Store,
    only: Sequence[str] = (),
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Write all indicator tables, or ``only`` the named ones, under ``report/`` and return them as written.

    Every row flags whether its edition is partial, so the caveat is preserved when a table is shared.
    Records with the wrong number of fields are quarantined in ``rejected/export`` and counted in the run metrics.
    """
    if unknown := [name for name in only if name not in INDICATORS]:
        raise InputError(
            f"unknown indicators: {', '.join(unknown)}; choose from {', '.join(INDICATORS)}"
        )
    run_id = checked_run_id(run_id)
    edition_columns = {
        "edition_label": edition_label(EDITION),
        "partial": F.col(EDITION) == OPEN_EDITION,
    }

    def write_indicator(respondents: DataFrame, name: str) -> DataFrame:
        indicator_df = INDICATORS[name](respondents, rules, category_lists)
        key_cols = indicator_df.columns[: indicator_df.columns.index(COUNT)]
        sort_cols = (
            [col for col in (EDITION, "tipo", RANK) if col in key_cols]
            if RANK in key_cols
            else key_cols
        )
        return write_summary_csv(
            indicator_df.withColumns(edition_columns),
            store.path("report", name),
            sort_cols,
        )

    with temporary_store(spark) as temp_store:
        raw_df = indicator_columns(read_export(spark, export_path), MALFORMED)
        responses, malformed_count = quarantine_malformed(raw_df, store, temp_store)
        respondents = stored_respondents(responses, temp_store)
        tables = map_concurrently(
            spark,
            partial(write_indicator, respondents),
            dict.fromkeys(only or INDICATORS),
        )
        metrics = {
            "export": export_path,
            "unique_responses": respondents.count(),
            "partial_edition": OPEN_EDITION,
        }
    write_metrics(
        spark,
        store,
        "report",
        run_id,
        **metrics,
        malformed_records=malformed_count,
        tables=list(tables),
    )
    return tables


def headline_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise a full report in one row: the open edition's key metrics and the respondent total across editions."""

    def select_metrics(table: str, condition: str, **aliases: str) -> DataFrame:
        return (
            tables[table]
            .where("partial")
            .where(condition)
            .select(*[F.col(c).alias(n) for n, c in aliases.items()])
        )

    ai_usage = tables["ai_adoption"].where("partial and panel = 'uso'")
    findings = union_by_name(
        [
            tables["respondent_kpis"].select(
                F.col("series_total").alias("respondents")
            ),
            select_metrics("respondent_kpis", "true", open_respondents=COUNT),
            select_metrics(
                "modal_salary_band",
                "nivel = 'Júnior'",
                junior_band="faixa",
                junior_band_percent=PERCENT,
            ),
            select_metrics(
                "region_shares", "regiao = 'Sudeste'", sudeste_percent=PERCENT
            ),
            select_metrics(
                "gender_by_level",
                "genero = 'Feminino'",
                female_percent="edition_percent",
            ),
            ai_usage.agg(
                min_by(CATEGORY, struct(-F.col(COUNT), CATEGORY)).alias("top_ai_use")
            ),
            select_metrics("top_ai_barriers", f"{RANK} = 1", top_barrier="motivo"),
        ]
    )
    summary_df = findings.agg(*[F.max(name).alias(name) for name in findings.columns])
    return summary_df.fillna(0).fillna({"junior_band": published.NO_ANSWERS})
