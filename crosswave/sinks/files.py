"""Parquet, CSV and JSON writers. Writes overwrite existing output, so reruns are idempotent."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, sort_array, struct

from crosswave.functions.expressions import ColumnOrName
from crosswave.questionnaire import RAW_EDITION
from crosswave.runtime import temporary_default_setting, run_concurrently
from crosswave.sources.csv_files import DIALECT, csv_reader
from crosswave.storage import (
    concatenate_files,
    join_path,
    list_names,
    read_text,
    temporary_store,
)

# By default Spark trims whitespace and truncates timestamps to milliseconds when it writes CSV.
WRITE_OPTIONS = {
    **DIALECT,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multi-line CSV isn't splittable, so file size determines the size of downstream read tasks.
MAX_CSV_RECORDS_PER_FILE = 500_000
ENTRIES_PER_MANIFEST = 10_000

MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers a row group. A task that reaches this many partitions falls back to sorting its remaining rows.
MAX_OPEN_FILES = 8


@contextmanager
def partitioned_writer(rows: DataFrame, partition_by: str) -> Iterator[DataFrameWriter]:
    """Yield a writer whose tasks keep one file open per partition, avoiding the default sort before writing."""
    with temporary_default_setting(
        rows.sparkSession, MAX_OPEN_FILES_KEY, MAX_OPEN_FILES
    ):
        yield rows.write.partitionBy(partition_by)


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write Snappy Parquet, partitioned by ``partition_by`` if that column exists, and read the output back.

    Rows are not repartitioned by that column first: with three editions, only three tasks would write.
    """
    is_partitioned = partition_by in df.columns
    with (
        partitioned_writer(df, partition_by)
        if is_partitioned
        else nullcontext(df.write)
    ) as writer:
        writer.mode("overwrite").option("compression", "snappy").parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.to(df.schema.toNullable()) if is_partitioned else stored_df


def replace_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite the partitions present in ``rows``, leaving other partitions untouched."""
    with partitioned_writer(rows, partition_by) as writer:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV part files in parallel, each with a header, and read the output back."""
    df.write.mode("overwrite").options(
        **WRITE_OPTIONS, maxRecordsPerFile=MAX_CSV_RECORDS_PER_FILE
    ).csv(path)
    return csv_reader(df.sparkSession).csv(path, df.schema)


def write_summary_csv(
    summary_df: DataFrame, path: str, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Write an aggregated table as one sorted CSV file for manual inspection, and read the output back.

    Only the aggregated rows go to a single task. For output that scales with the responses, see ``write_sorted_parts``.
    """
    single_partition_df = summary_df.repartition(1)
    sorted_df = (
        single_partition_df.sortWithinPartitions(*order_by)
        if order_by
        else single_partition_df
    )
    sorted_df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return csv_reader(summary_df.sparkSession).csv(path, summary_df.schema)


def write_sorted_parts(
    stored_df: DataFrame, path: str, order_by: Sequence[ColumnOrName]
) -> None:
    """Write a materialised table as globally sorted CSV part files, each with a header."""
    write_csv(stored_df.orderBy(*order_by), path)


def _list_part_files(df: DataFrame, directory: str) -> list[str]:
    """List the Spark part files in a directory, ordered by partition index."""
    names = [
        name
        for name in list_names(df.sparkSession, directory)
        if name.startswith("part-")
    ]
    return [
        join_path(directory, name)
        for name in sorted(names, key=lambda name: int(name.split("-")[1]))
    ]


def write_merged_csv(
    stored_df: DataFrame, path: str, order_by: Sequence[ColumnOrName]
) -> None:
    """Write a materialised table of any size as one sorted CSV file.

    Range partitions are sorted and written in parallel, then concatenated after the header. Concatenation is
    sequential, so prefer ``write_sorted_parts`` unless the consumer needs a single file.
    """
    spark = stored_df.sparkSession
    with temporary_store(spark) as scratch:
        run_concurrently(
            spark,
            lambda: stored_df.orderBy(*order_by)
            .write.options(**WRITE_OPTIONS)
            .csv(scratch.path("ranges"), header=False),
            lambda: stored_df.limit(0)
            .write.mode("overwrite")
            .options(**WRITE_OPTIONS)
            .csv(path),
        )
        [output_file] = _list_part_files(stored_df, path)
        concatenate_files(
            spark,
            _list_part_files(stored_df, scratch.path("ranges")),
            output_file,
            read_text(spark, output_file).encode(),
        )


def write_manifest(entries_df: DataFrame, path: str, *extra_columns: str) -> None:
    """Write manifest entries as JSON documents of bounded size, adding ``extra_columns`` to each file's metadata."""
    file_metadata = struct(
        col("file_name").alias("name"),
        col("expected_rows").alias("rows"),
        "sha256",
        *extra_columns,
    )
    entry = struct(
        RAW_EDITION,
        "edition",
        col("file_version").alias("version"),
        file_metadata.alias("file"),
    )
    bucket = pmod(
        F.hash("file_name"), lit(entries_df.count() // ENTRIES_PER_MANIFEST + 1)
    )
    documents_df = (
        entries_df.groupBy(bucket)
        .agg(sort_array(collect_list(entry)).alias("datasets"))
        .select("datasets")
    )
    documents_df.write.mode("overwrite").option("maxRecordsPerFile", 1).json(path)
