"""Driver-side helpers for bounded collects, small DataFrames and concurrent actions."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crosswave.errors import InputError

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_COLLECTED_ROWS = 50_000
MAX_BROADCAST_ROWS = 200_000
MAX_CONCURRENT_ACTIONS = 8

_defaults_in_use: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = Lock()


def collect_small(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a DataFrame whose size depends on the questionnaire, not on the number of responses.

    More than ``limit`` rows indicates unexpected input, so this raises ``InputError`` instead of truncating.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InputError(
            f"{description} should be small, but has more than {limit} rows"
        )
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow so that the optimiser knows its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within ``MAX_BROADCAST_ROWS``."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


@contextmanager
def temporary_default_setting(
    spark: SparkSession, name: str, value: int
) -> Iterator[None]:
    """Set a Spark config unless the session already defines it, and unset it when the last concurrent context exits."""
    key = (spark, name)
    with _defaults_lock:
        if (
            uses_default := key in _defaults_in_use
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _defaults_in_use[key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            if uses_default:
                _defaults_in_use[key] -= 1
                if not _defaults_in_use[key]:
                    del _defaults_in_use[key]
                    spark.conf.unset(name)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks in one don't block the others."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Run a Spark action for each item with ``run_concurrently`` and return the results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, *[partial(action, item) for item in items]))
    )
