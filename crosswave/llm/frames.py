"""Shared DataFrame helpers for corpus operators: materialisation, deduplication, sampling and salted joins."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from crosswave.operators.ranking import top_per_group
from crosswave.runtime import broadcast_if_small
from crosswave.storage import Store, create_scratch_store

GROUP_ROWS = "group_rows"
ROWS_PER_SALT = 128
MAX_SALTS = 65_536
MAX_SALTED_KEYS = 100_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write a new Parquet table and read it back. Shuffle files from the write are cleaned up immediately."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def store(
    df: DataFrame, scratch: Store | None = None, compression: str = "snappy"
) -> DataFrame:
    """Materialise a DataFrame to shared storage so that it survives executor loss."""
    return write_table(
        df,
        (scratch or create_scratch_store(df.sparkSession)).path(uuid.uuid4().hex),
        compression,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, prefixed with underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Return one row per non-null id, keeping the row with the smallest ``content_column`` value (nulls last).

    Ids are checked for duplicates first, to avoid shuffling full rows when they are already unique.
    """
    non_null_df = df.where(col(id_column).isNotNull())
    if non_null_df.groupBy(id_column).count().where("count > 1").isEmpty():
        return non_null_df
    rank_column = unique_column_name(df, "place")
    order_by = [asc_nulls_last(content_column), to_json(struct("*"))]
    return top_per_group(non_null_df, [id_column], order_by, 1, rank_column).drop(
        rank_column
    )


def document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicate by id, and replace null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), text.alias("text")
    )


def collect_sample(df: DataFrame, sample_size: int, *columns: Column) -> list[Row]:
    """Collect ``columns`` for at most ``sample_size`` rows, sampled deterministically by hashing those columns."""
    fraction = 4 * sample_size / max(df.count(), 1)
    selected_df = df.select(*columns)
    row_hash = pmod(xxhash64(*selected_df.columns), lit(1 << 52))
    sample = (
        selected_df.where(row_hash < fraction * (1 << 52))
        .orderBy(row_hash)
        .limit(sample_size)
        .collect()
    )
    # With low-cardinality data, every hash can exceed the threshold, so fall back to a single row.
    return sample or selected_df.orderBy(row_hash).limit(1).collect()


def aggregate_by_key(df: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Group by ``keys`` and compute the row count (``group_rows``) and the named ``aggregates``."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return df.groupBy(*keys).agg(count("*").alias(GROUP_ROWS), *agg_exprs)


def salted_join(
    df: DataFrame, groups: DataFrame, join_key: str, *salt_columns: str
) -> DataFrame:
    """Inner join ``df`` to a materialised ``aggregate_by_key`` result, salting skewed keys.

    Each key gets a salt count proportional to its row count, and rows are assigned a salt by hashing ``salt_columns``.
    Salt counts are broadcast only for the ``MAX_SALTED_KEYS`` largest groups. Any other group holds too small a
    fraction of the rows to overload a task, and is joined unsalted.
    """
    target_salts = least(ceil(col(GROUP_ROWS) / ROWS_PER_SALT), lit(MAX_SALTS))
    hot_keys = (
        groups.where(col(GROUP_ROWS) > ROWS_PER_SALT)
        .orderBy(desc(GROUP_ROWS), join_key)
        .limit(MAX_SALTED_KEYS)
    )
    salted_keys = broadcast(hot_keys.select(join_key, target_salts.alias("salts")))
    n_salts = coalesce("salts", lit(1))
    salted_df = df.join(salted_keys, join_key, "left").select(
        *df.columns, pmod(xxhash64(*salt_columns), n_salts).alias("salt")
    )
    replicated_df = groups.join(salted_keys, join_key, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(
        replicated_df.drop("salts", GROUP_ROWS).hint("merge"), [join_key, "salt"]
    ).drop("salt")


def split_shards(
    df: DataFrame,
    shard_keys: Sequence[str],
    hash_column: str,
    target_rows: int,
    scratch: Store,
) -> DataFrame:
    """Hash-partition each shard into ``parts``, so that each ``part`` has roughly ``target_rows`` rows or fewer."""
    part_counts = df.groupBy(*shard_keys).agg(
        ceil(count("*") / target_rows).alias("parts")
    )
    oversized_shards = store(part_counts.where("parts > 1"), scratch)
    n_parts = coalesce("parts", lit(1))
    joined_df = df.join(
        broadcast_if_small(oversized_shards, oversized_shards.count()),
        list(shard_keys),
        "left",
    )
    return joined_df.withColumns(
        {"parts": n_parts, "part": pmod(xxhash64(hash_column), n_parts)}
    )
