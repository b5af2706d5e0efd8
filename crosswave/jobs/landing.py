"""Uploads to landing: copy valid answer files byte for byte and write the manifest bronze validates them against."""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, left, lit, sha2, when

from crosswave.operators.uploads import (
    FILE_BYTES,
    LANDED,
    OBJECT_KEY,
    validate_landing_files,
)
from crosswave.questionnaire import RAW_EDITION
from crosswave.sinks.files import write_manifest, write_parquet
from crosswave.storage import Store, join_path, qualify_path
from crosswave.tasks import create_file, file_exists, ship_package

log = logging.getLogger(__name__)

REPORT_COLUMNS = [
    OBJECT_KEY,
    RAW_EDITION,
    "edition",
    "size_bytes",
    "sha256",
    "expected_rows",
    "status",
]
# Number of hex digits from each digest used in a landed file's name.
FILENAME_HASH_LENGTH = 32


def land_uploads(
    uploads: DataFrame,
    headers: DataFrame,
    landing_path: str,
    manifest_path: str,
    store: Store,
) -> DataFrame:
    """Land uploads that pass ``validate_landing_files`` and write their manifest. Returns every answer file's status.

    Files are written to ``survey_year=YEAR/KEY-CONTENT.csv``, named by the hashes of their object key and content.
    Reruns are idempotent: existing files are skipped, and a changed upload gets a new name that replaces the old one
    in the manifest. The manifest and the ``checks/uploads`` report map each file name back to its object key.
    Each task writes the files it validated, so file content is never shuffled.
    """
    spark = uploads.sparkSession
    ship_package(spark)
    landing_uri = qualify_path(spark, landing_path)
    digests = [
        left(digest, lit(FILENAME_HASH_LENGTH))
        for digest in (sha2(OBJECT_KEY, 256), col("sha256"))
    ]
    name_col = when(col("status") == LANDED, format_string("%s-%s.csv", *digests))
    files = validate_landing_files(uploads, headers).select(
        *REPORT_COLUMNS, name_col.alias("file_name"), FILE_BYTES
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for year, file_name, content in zip(
                batch[RAW_EDITION], batch["file_name"], batch[FILE_BYTES]
            ):
                uri = join_path(landing_uri, f"{RAW_EDITION}={year}", str(file_name))
                if file_name.is_valid and not file_exists(uri):
                    with create_file(uri) as file:
                        file.write(content.as_buffer())
            yield batch.drop_columns(FILE_BYTES)

    report = write_parquet(
        files.mapInArrow(write_files, files.drop(FILE_BYTES).schema),
        store.path("checks", "uploads"),
    )
    landed = report.where(col("status") == LANDED)
    write_manifest(landed.withColumn("file_version", lit(1)), manifest_path, OBJECT_KEY)
    if rejected_count := report.where(col("status") != LANDED).count():
        log.warning(
            "%d uploaded answer files were refused; see %s",
            rejected_count,
            store.path("checks", "uploads"),
        )
    return report.select(REPORT_COLUMNS)
