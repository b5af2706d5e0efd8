"""Salted joins of rows to their group aggregates, for high-cardinality keys with a few heavily skewed groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, lit, pmod

NUM_SALT_BUCKETS = 256


def with_salted_aggregates(
    df: DataFrame, key_col: str, salt_source_col: str, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per ``key_col`` and join them back to each row.

    Rows are salted by hashing ``salt_source_col``, and each group's aggregates are replicated only to the salt
    buckets it uses. This spreads large groups across many tasks while adding little overhead for small ones.
    """
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(salt_source_col), lit(NUM_SALT_BUCKETS))
    )
    aggregated_df = salted_df.groupBy(key_col).agg(
        collect_set("_salt").alias("_salt"),
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return salted_df.join(
        aggregated_df.withColumn("_salt", explode("_salt")), [key_col, "_salt"]
    ).drop("_salt")
