"""Streaming ingestion of the open edition's records into the bronze layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from crosswave.operators.crosswalk import build_question_dictionary
from crosswave.operators.deliveries import FILE_NAME, current_entries, file_contents
from crosswave.questionnaire import OPEN_EDITION, RAW_EDITION, RAW_FILE
from crosswave.sinks.files import write_parquet
from crosswave.sinks.records import checked_run_id
from crosswave.sources.bronze import arriving_dictionary, arriving_folder
from crosswave.sources.csv_files import cell_schema
from crosswave.sources.uploads import build_headers_df
from crosswave.storage import Store
from crosswave.streaming.runner import start


def build_record_schema(num_columns: int) -> str:
    """Return the DDL schema of incoming records: the source file plus ``num_columns`` string columns."""
    return f"{RAW_FILE} string, {cell_schema(num_columns)}"


def ingest(
    records: DataFrame,
    store: Store,
    edition: int = OPEN_EDITION,
    run_id: str | None = None,
    interval: str | None = None,
    header: Sequence[str] = (),
) -> StreamingQuery:
    """Append every record to bronze unchanged, adding its edition, ingestion timestamp and run ID.

    Readers follow the file sink's log of committed batches, which gives exactly-once output even if a batch is
    interrupted and retried. Silver needs the records' ``header``, unless the bronze job has loaded files of the
    same edition.
    """
    if header:
        dictionary = build_question_dictionary(
            build_headers_df(records.sparkSession, {edition: header})
        )
        write_parquet(dictionary, arriving_dictionary(store, edition))
    provenance = {
        RAW_EDITION: lit(edition),
        "ingested_at": current_timestamp(),
        "pipeline_run_id": lit(checked_run_id(run_id)),
    }
    writer = records.withColumns(provenance).writeStream.format("parquet")
    return start(
        writer.option("path", arriving_folder(store, edition)),
        store,
        f"bronze_{edition}",
        interval,
    )


def read_ingested(
    spark: SparkSession, store: Store, edition: int = OPEN_EDITION
) -> DataFrame:
    """Read the records of all committed batches."""
    return spark.read.parquet(arriving_folder(store, edition))


def compute_file_progress(
    ingested_df: DataFrame, manifest: DataFrame, edition: int = OPEN_EDITION
) -> DataFrame:
    """Reconcile each ingested file's row count with the manifest, marking it complete, short, over or unlisted."""
    expected_counts = current_entries(manifest).select(FILE_NAME, "expected_rows")
    status = (
        when(isnull("expected_rows"), "unlisted")
        .when(col("rows") == col("expected_rows"), "complete")
        .when(col("rows") < col("expected_rows"), "short")
        .otherwise("over")
    )
    files = file_contents({edition: ingested_df}).join(
        expected_counts, FILE_NAME, "left"
    )
    return files.select(
        col(FILE_NAME).alias(RAW_FILE),
        col("rows").alias("bronze_rows"),
        "filled_cells",
        "expected_rows",
        status.alias("status"),
    )
