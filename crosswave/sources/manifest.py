"""Reader for delivery manifests, in which the sender declares the files it delivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer

from crosswave.questionnaire import RAW_EDITION
from crosswave.storage import require_path_exists

DOCUMENT_SCHEMA = """
    datasets array<struct<
        survey_year: int, edition: string, version: int, file: struct<name: string, rows: bigint, sha256: string>
    >>
"""
MANIFEST_SCHEMA = f"file_name string, {RAW_EDITION} int, edition string, file_version int, expected_rows bigint, sha256 string"


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON manifest, or a directory of manifests, as one row per entry.

    A malformed or empty manifest yields one all-null row so that it isn't silently dropped.
    """
    require_path_exists(spark, path, "manifest")
    documents = (
        spark.read.schema(DOCUMENT_SCHEMA).option("multiLine", "true").json(path)
    )
    return documents.select(inline_outer("datasets")).select(
        col("file.name").alias("file_name"),
        RAW_EDITION,
        "edition",
        col("version").alias("file_version"),
        col("file.rows").alias("expected_rows"),
        col("file.sha256").alias("sha256"),
    )
