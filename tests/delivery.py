"""A minimal synthetic file delivery for three survey editions: landing zone, manifest and crosswalk."""

import json
from dataclasses import dataclass
from pathlib import Path

from crosswave.operators.crosswalk import REQUIRED_SHEET_COLUMNS
from tests.support import write_csv_file

OLD_HEADER = [
    "('P0 ', 'Id')",
    "('P1_b ', 'Gênero')",
    "('P2_g ', 'Nível')",
    "('P4_d_1 ', 'SQL')",
    "('P4_f ', 'Cloud')",
]
NEW_HEADER = ["0.a_token", "2.g_nível", "1.b_gênero", "4.d.2 SQL"]
SPECIAL_CHARS_ANSWER = ' Pleno, "II"\r\nor \\ '
DUPLICATE_RECORD = ["1", "Feminino", "Júnior", "1", "Azure"]

FILES = {
    (2023, "a 2023-2024.csv"): [
        OLD_HEADER,
        DUPLICATE_RECORD,
        DUPLICATE_RECORD,
        ["2", "", SPECIAL_CHARS_ANSWER, "0", ""],
    ],
    (2024, "b 2024-2025.csv"): [
        NEW_HEADER,
        ["x", "Sênior", "Masculino", "Sim"],
        ["x ", "Pleno", "Masculino", "?"],
    ],
    (2025, "c 2025-2026.csv"): [NEW_HEADER, ["y", "junior", "feminino", "FALSE"]],
}

CROSSWALK = [
    ["0", "", "Id", OLD_HEADER[0], "", "", "", "", "id_resposta", "OK"],
    ["0.a", "", "", "", *["token", NEW_HEADER[0]] * 2, "id_resposta", "OK"],
    ["1.b", "", "Gênero", OLD_HEADER[1], *["gênero", NEW_HEADER[2]] * 2, "", "OK"],
    ["2.g", "", "Nível", OLD_HEADER[2], *["nível", NEW_HEADER[1]] * 2, "", "OK"],
    ["4.d.1", "", "SQL", OLD_HEADER[3], *["SQL", NEW_HEADER[3]] * 2, "", "AJUSTAR"],
    ["4.f", "", "Cloud preferida", OLD_HEADER[4], "", "", "", "", "", "OK"],
]


@dataclass
class Delivery:
    landing: str
    manifest: str
    crosswalk: str

    def put(self, year, name, records):
        write_csv_file(Path(self.landing) / f"survey_year={year}" / name, records)


def write_delivery(base_dir, files=None, row_count_overrides=None, crosswalk=None):
    """Write ``files``, a crosswalk and a manifest. The manifest lists actual row counts unless overridden."""
    files = FILES if files is None else files
    crosswalk_path = write_csv_file(
        base_dir / "crosswalk.csv",
        [REQUIRED_SHEET_COLUMNS, *(crosswalk or CROSSWALK)],
        delimiter=";",
    )
    delivery = Delivery(
        str(base_dir / "landing"), str(base_dir / "manifest.json"), crosswalk_path
    )
    for (year, name), records in files.items():
        delivery.put(year, name, records)
    row_counts = {key: len(records) - 1 for key, records in files.items()} | (
        row_count_overrides or {}
    )
    entries = [
        {
            "survey_year": year,
            "edition": str(year),
            "version": 1,
            "file": {"name": name, "rows": count, "sha256": "00"},
        }
        for (year, name), count in row_counts.items()
    ]
    Path(delivery.manifest).write_text(json.dumps({"datasets": entries}, indent=2))
    return delivery
