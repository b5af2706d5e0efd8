"""Gold to charts: export the series and source metadata for the nine report charts, plus the headline figures."""

from pyspark.sql import DataFrame, SparkSession

from crosswave.indicators.charts import chart_series, chart_sources, headline_figures
from crosswave.jobs.gold import read_gold
from crosswave.operators.ranking import RANK
from crosswave.questionnaire import EDITION
from crosswave.runtime import run_concurrently
from crosswave.sinks.files import write_summary_csv
from crosswave.sinks.gold import read_gold_table
from crosswave.storage import Store


def run_charts(spark: SparkSession, store: Store) -> tuple[DataFrame, DataFrame]:
    """Read the released gold tables from the catalog and write ``charts/``. Returns the series and their sources."""
    tables = read_gold(spark, store)
    coverage = read_gold_table(spark, store, "coverage")

    def write_chart_csv(df: DataFrame, name: str, *sort_cols: str) -> DataFrame:
        return write_summary_csv(df, store.path("charts", name), sort_cols)

    series, sources, _ = run_concurrently(
        spark,
        lambda: write_chart_csv(chart_series(tables), "series", "chart", RANK, "label"),
        lambda: write_chart_csv(
            chart_sources(tables, coverage), "sources", "chart", EDITION, "chart_filter"
        ),
        lambda: write_chart_csv(headline_figures(tables), "headline"),
    )
    return series, sources
