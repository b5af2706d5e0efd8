"""Tests for landing uploaded files and loading them from the resulting manifest."""

import csv
import io
import re
from hashlib import sha256
from crosswave.jobs.landing import land_uploads
from crosswave.plans.uploads import landing_manifest
from tests.support import to_multiset, rows, read_table_rows

# Synthetic uploads, defined as bytes to keep BOMs and line endings exact.
VALID_CSV = b'\xef\xbb\xbfid,text\r\n1,"a\r\nb"\r\n\r\n1,c'
UPLOADS = {
    "a/_2025-2026 or 2024-2025.CSV": VALID_CSV,
    "b/_2025-2026 or 2024-2025.CSV": VALID_CSV,
    "only a header 2024-2025.csv": b"id,text\n",
    "short 2024-2025.csv": b"id,text\n1\n",
    "another year 2025-2026.csv": VALID_CSV,
    "2024-2025/no period.csv": VALID_CSV,
    "crosswalk 2024-2025.csv": VALID_CSV,
}


def test_landing_manifest_matches_csv_module_reference(spark, larger_dir):
    known_headers = {
        (row["survey_year"], row["header_text"])
        for row in read_table_rows(larger_dir, "edition_headers")
    }
    expected = []
    for object_key, _, content in map(
        dict.values, read_table_rows(larger_dir, "uploads")
    ):
        file_name = object_key.rsplit("/")[-1].lower()
        periods = sorted(re.findall("2023-2024|2024-2025|2025-2026", file_name))
        if periods and file_name.endswith(".csv") and "crosswalk" not in file_name:
            year = int(periods[0][:4])
            header, *records = [
                *filter(None, csv.reader(io.StringIO(content.decode("utf-8-sig"), "")))
            ] or [[]]
            error_flags = {
                "empty": not records,
                "malformed": any(len(record) != len(header) for record in records),
                "unknown_header": any(
                    (year, column) not in known_headers for column in header
                ),
            }
            status = next(
                (error for error, found in error_flags.items() if found), "landed"
            )
            expected.append(
                (
                    object_key,
                    year,
                    periods[0],
                    len(content),
                    sha256(content).hexdigest(),
                    len(records),
                    status,
                )
            )
    assert rows(landing_manifest(spark, larger_dir)) == to_multiset(expected)
