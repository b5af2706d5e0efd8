"""Recursive file listing for directories with thousands of deliveries."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from crosswave.runtime import temporary_default_setting

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to two tasks per core.

    By default Spark launches one task per directory, and the startup overhead far exceeds the listing time.
    """
    return temporary_default_setting(
        spark, LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
    )


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the non-empty files at ``location`` using Spark's ``binaryFile`` source."""
    with limit_listing_parallelism(spark):
        return (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(location)
        )
