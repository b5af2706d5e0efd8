"""Helpers for reading file streams and running checkpointed streaming queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from crosswave.storage import Store, is_folder, escape_glob_path, require_path_exists


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file or directory as a stream with an explicit schema.

    By default a batch includes all available files, so a backlog is merged into the state in one pass.
    """
    require_path_exists(spark, path, "stream input")
    if not is_folder(spark, path):
        # The file source requires a directory or a glob, so wrap a single file in a glob that matches only it.
        folder, slash, name = path.rpartition("/")
        path = f"{escape_glob_path(folder)}{slash}{{{escape_glob_path(name)}}}"
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def start(
    writer: DataStreamWriter, store: Store, name: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointing to the same store as its output.

    With a trigger ``interval`` such as '1 minute' it keeps running. Otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", store.path("progress", name))
        .trigger(**trigger)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
