"""Apply incremental updates to existing tables without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    desc,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from crosswave.errors import QualityGateError, InputError
from crosswave.functions.text import normalise_or_null
from crosswave.operators.columns import (
    ensure_columns,
    require_columns,
    find_type_conflicts,
)
from crosswave.operators.duplicates import deduplicate_wide_rows, row_digest
from crosswave.operators.respondents import (
    RESPONDENT_KEY,
    filter_valid_keys,
    filter_invalid_keys,
)
from crosswave.questionnaire import EDITION, OPEN_EDITION, RESPONSE_ID, ROW_NO, SENT_AT
from crosswave.runtime import collect_small, create_small_dataframe
from crosswave.sinks.files import replace_partitions
from crosswave.sinks.respondents import REPLACES, UpsertMetrics, RespondentTable
from crosswave.sinks.snapshots import CHANGED_IN
from crosswave.sources.tables import is_path, get_table_location
from crosswave.storage import list_names

ACTION = "action"


def _read_table_schema(
    spark: SparkSession, path: str, snapshot: DataFrame
) -> StructType:
    """Return the schema of a table partitioned by edition, falling back to the snapshot's if the table is empty."""
    partition_dirs = [
        name for name in list_names(spark, path) if not name.startswith(("_", "."))
    ]
    if not all(name.startswith(f"{EDITION}=") for name in partition_dirs):
        raise InputError(f"the stored table isn't partitioned by {EDITION}: {path}")
    df = spark.read.parquet(path) if partition_dirs else snapshot
    return df.withColumn(EDITION, col(EDITION).cast("int")).schema


def _validate_snapshot(
    snapshot: DataFrame, schema: StructType, edition: int, existing_count: int
) -> list[str]:
    row_counts = dict(collect_small(snapshot.groupBy(EDITION).count(), "the editions"))
    return [
        *[f"it has rows of {year}" for year in row_counts if year != edition],
        *[f"it is empty, but {existing_count} rows are stored"]
        * bool(existing_count and not row_counts),
        *[
            f"it lacks the column {name}"
            for name in schema.names
            if name not in snapshot.columns
        ],
        *[
            f"the table has no column {name}"
            for name in snapshot.columns
            if name not in schema.names
        ],
        *find_type_conflicts(snapshot.drop(EDITION).schema, schema),
    ]


def refresh_edition(
    spark: SparkSession, table: str, snapshot: DataFrame, edition: int = OPEN_EDITION
) -> DataFrame:
    """Overwrite one edition's partition in a Parquet table and return per-edition statistics.

    Pass a registered ``table`` by name so the catalog is refreshed; otherwise pass its path. Other partitions are
    left untouched. The snapshot is validated before writing and rejected if it contains rows from other editions,
    doesn't match the table's columns and types, or would leave an existing edition empty.
    """
    path = get_table_location(spark, table)
    schema = _read_table_schema(
        spark, path, require_columns(snapshot, [EDITION, RESPONSE_ID], "the snapshot")
    )

    def read_target() -> DataFrame:
        return ensure_columns(
            spark.read.schema(schema).parquet(path), [SENT_AT], "timestamp"
        )

    counts_before = collect_small(
        read_target().groupBy(EDITION).count(), "the editions"
    )
    if errors := _validate_snapshot(
        snapshot, schema, edition, dict(counts_before).get(edition, 0)
    ):
        raise QualityGateError(f"the snapshot of {edition} was refused", errors)
    replace_partitions(snapshot.to(schema.toNullable()), path, EDITION)
    if not is_path(table):
        spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
    stats = (
        read_target()
        .groupBy(EDITION)
        .agg(
            count("*").alias("rows_after"),
            countDistinct(normalise_or_null(RESPONSE_ID)).alias("ids_after"),
            F.max(SENT_AT).alias("last_sent"),
        )
    )
    return stats.join(
        create_small_dataframe(
            spark, counts_before, f"{EDITION} int, rows_before bigint"
        ),
        EDITION,
        "left",
    ).select(
        EDITION,
        coalesce("rows_before", lit(0)).alias("rows_before"),
        *stats.columns[1:],
        (col(EDITION) == edition).alias("replaced"),
    )


def merge_delivery(table: RespondentTable, updates: DataFrame) -> UpsertMetrics:
    """Upsert a batch of corrections. Each respondent's latest row in the batch always overwrites the stored row.

    The latest row is the one with the highest receipt number. If that column is absent, as in silver, the most
    recently submitted row is used, with ties broken by a hash of the row's content.
    """
    require_columns(updates, [EDITION, RESPONSE_ID], "the delivery")
    sent_at_order = [desc(SENT_AT)] if SENT_AT in updates.columns else []
    row_id = ROW_NO if ROW_NO in updates.columns else row_digest(updates.schema)
    order_by = [desc(row_id)] if ROW_NO in updates.columns else [*sent_at_order, row_id]
    latest = ensure_columns(
        deduplicate_wide_rows(
            filter_valid_keys(updates), RESPONDENT_KEY, order_by, row_id
        ),
        [ROW_NO],
        "bigint",
    )
    return table.upsert(
        latest,
        lambda source, target: lit(True),
        rejected=filter_invalid_keys(updates).count(),
    )


def with_last_action(table: RespondentTable) -> DataFrame:
    """Return the respondents with an ``action`` column: whether the latest version inserted, updated or kept each."""
    action = (
        when(col(CHANGED_IN) != table.version.number, "kept")
        .when(isnull(REPLACES), "inserted")
        .otherwise("updated")
    )
    return table.read().withColumn(ACTION, action).drop(CHANGED_IN, REPLACES)
