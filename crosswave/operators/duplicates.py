"""Deduplication by key, and row hashing to detect duplicates without shuffling full rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    contains,
    expr,
    lit,
    pmod,
    sha2,
    spark_partition_id,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, TimestampType

from crosswave.functions.expressions import ColumnOrName, quote_identifier
from crosswave.operators.ranking import top_per_group
from crosswave.runtime import collect_small

UNIT_SEPARATOR = "\x1f"

# Target number of cells per task when sorting wide rows (roughly 200 MB).
CELLS_PER_LOT = 10_000_000
KEY_BUCKETS = 16_384


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row for each key, as ordered by ``order_by``.

    Each input task shuffles only its own first row per key, so a hot key costs one row per
    task. Columns that the caller doesn't use are pruned at the scan.
    """
    return top_per_group(rows, key, order_by, 1, place="_first").drop("_first")


def deduplicate_wide_rows(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    salt_column: ColumnOrName,
) -> DataFrame:
    """Apply ``deduplicate_by_key`` to wide rows, scaling the number of partitions with the row count.

    Decoded rows are many times their stored size, so they aren't sorted in the scan tasks. One pass over the keys
    counts rows per hash bucket. Skewed buckets are first repartitioned by ``salt_column``, which distinguishes rows
    with the same key, and deduplicated, so the rows of a hot key never all land in one task.
    """
    bucket = pmod(xxhash64(*key), lit(KEY_BUCKETS))
    bucket_sizes = dict(
        collect_small(rows.groupBy(bucket).count(), "the buckets of keys")
    )
    total_rows = sum(bucket_sizes.values())
    rows_per_partition = CELLS_PER_LOT // len(rows.columns)
    if total_rows <= rows_per_partition:
        return deduplicate_by_key(rows, key, order_by)

    def get_num_partitions(row_count: int) -> int:
        return max(
            row_count // rows_per_partition + 1,
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )

    if skewed_buckets := {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size > rows_per_partition // 4 + 2 * total_rows // KEY_BUCKETS
    }:
        is_skewed = bucket.isin(*skewed_buckets)
        salted_rows = rows.where(is_skewed).repartition(
            get_num_partitions(sum(skewed_buckets.values())),
            salt_column,
            spark_partition_id(),
        )
        rows = rows.where(~is_skewed).union(
            deduplicate_by_key(salted_rows, key, order_by)
        )
    return deduplicate_by_key(
        rows.repartition(get_num_partitions(total_rows), *key), key, order_by
    )


def cells_digest(cells: ColumnOrName) -> Column:
    """Compute the SHA-256 of a string array, treating null and the empty string as equal, as in a CSV file.

    Concatenating the cells is fast, and unambiguous unless a cell contains the separator. Such rows are hashed as
    JSON, which always escapes it.
    """
    joined = concat(lit(UNIT_SEPARATOR), array_join(cells, UNIT_SEPARATOR, ""))
    escaped = to_json(transform(cells, lambda cell: coalesce(cell, lit(""))))
    has_separator = contains(concat_ws("", cells), lit(UNIT_SEPARATOR))
    return unhex(sha2(when(has_separator, escaped).otherwise(joined), 256))


def row_digest(fields: Iterable[StructField]) -> Column:
    """Hash the given columns of each row, so the digest can be shuffled instead of the full values."""

    def to_string_expr(field: StructField) -> str:
        name = quote_identifier(field.name)
        return (
            f"string(unix_micros({name}))"
            if isinstance(field.dataType, TimestampType)
            else f"string({name})"
        )

    return cells_digest(expr(f"array({', '.join(map(to_string_expr, fields))})"))
