"""Queries that validate uploaded files and write the valid ones to the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from crosswave.jobs.landing import land_uploads
from crosswave.operators import uploads
from crosswave.sources.dataset import Dataset
from crosswave.storage import create_scratch_store


def resolve_edition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each upload folder contains exactly one response file per edition."""
    return uploads.match_edition_files(Dataset(spark, data_dir).uploads)


def probe_csv_dialect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the encoding and delimiter of each uploaded crosswalk sheet, or report why it can't be read."""
    return uploads.detect_sheet_dialects(Dataset(spark, data_dir).uploads)


def csv_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each uploaded response file would pass strict CSV parsing."""
    return uploads.validate_record_widths(Dataset(spark, data_dir).uploads)


def csv_permissive_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the uploaded response files, including malformed records."""
    return uploads.parse_records_permissively(Dataset(spark, data_dir).uploads)


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the uploaded response files, write their manifest and return each file's entry or rejection reason."""
    dataset = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    return land_uploads(
        dataset.uploads,
        dataset.headers,
        store.path("landing"),
        store.path("manifest"),
        store,
    )
