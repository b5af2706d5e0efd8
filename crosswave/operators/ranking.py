"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from crosswave.functions.expressions import ColumnOrName
from crosswave.questionnaire import COUNT
from crosswave.storage import materialise

RANK = "place"


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[ColumnOrName],
    order_cols: Sequence[ColumnOrName],
    limit: int,
    place: str = RANK,
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_cols``, ranked from 1.

    Spark pushes a constant limit on a row number down to each input task before the shuffle, so no task
    receives an entire group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(place, row_number).where(col(place) <= limit)


def top_by_count(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    label_cols: Sequence[str],
    limit: int,
    count_col: str = COUNT,
) -> DataFrame:
    """Return each group's top ``limit`` rows by count, breaking ties by ascending label for deterministic ranks."""
    return top_per_group(counts_df, group_cols, [desc(count_col), *label_cols], limit)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a per-group row number as ``place`` without shuffling an entire group into one partition.

    Rows are range-partitioned and sorted. A row's number is its position in its partition plus its group's
    row count in earlier partitions. Range bounds are sampled, so the sorted rows are materialised before being
    read twice, which prevents a retried task from seeing different bounds. ``group_cols`` must not contain nulls.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    materialised_df = materialise(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    partition_stats_df = materialised_df.groupBy(*group_cols, "_range").agg(
        count("*").alias("_rows"), F.min("_position").alias("_start")
    )
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("_rows")
    offsets_df = partition_stats_df.select(
        *group_cols, "_range", (preceding_count - col("_start") + 1).alias("_offset")
    )
    row_number = (col("_position") + col("_offset")).alias(RANK)
    return materialised_df.join(offsets_df, [*group_cols, "_range"], "left").select(
        *df.columns, row_number
    )
