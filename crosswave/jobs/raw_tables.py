"""Deduplicated and long-format working copies of the raw editions."""

from pyspark.sql import DataFrame, SparkSession

from crosswave.operators.profiling import find_duplicate_groups, drop_exact_duplicates
from crosswave.operators.raw_answers import build_codebook, unpivot_answers
from crosswave.operators.wide import Questions, Tables
from crosswave.questionnaire import EDITION
from crosswave.runtime import map_concurrently
from crosswave.sinks.files import write_parquet
from crosswave.storage import Store


def store_distinct_rows(spark: SparkSession, tables: Tables, store: Store) -> DataFrame:
    """Write each edition to ``distinct/`` with exact duplicates removed. Returns the duplicate groups."""

    def write_edition(year: int) -> None:
        write_parquet(
            drop_exact_duplicates(tables[year]),
            store.path("distinct", f"edition_{year}"),
        )

    map_concurrently(spark, write_edition, tables)
    return find_duplicate_groups(tables)


def store_long_answers(tables: Tables, questions: Questions, store: Store) -> DataFrame:
    """Write one row per answer to ``long_answers/``. Returns the frequency table of every question."""
    return build_codebook(
        write_parquet(
            unpivot_answers(tables, questions), store.path("long_answers"), EDITION
        )
    )
