"""Tests for the gold, chart and report jobs."""

import csv
import json
from pathlib import Path

import pytest

from crosswave.errors import InputError
from crosswave.jobs.charts import run_charts
from crosswave.jobs.report import INDICATORS, headline_findings, run_report
from crosswave.plans import published_sql
from crosswave.sinks.files import write_csv
from crosswave.sources.dataset import Dataset
from tests.support import to_multiset, rows, run_sql, write_csv_file


def test_report_writes_every_indicator_and_flags_open_edition_as_partial(
    spark, tmp_path, awkward_dir, store, rules, lists
):
    write_csv(Dataset(spark, awkward_dir).responses, str(tmp_path / "export"))
    tables = run_report(
        spark, str(tmp_path / "export"), rules, lists, store, run_id="run"
    )

    assert list(tables) == list(INDICATORS)
    for name, table in tables.items():
        columns, expected = run_sql(getattr(published_sql, name.upper()), awkward_dir)
        assert rows(table, *columns, "partial") == to_multiset(
            (*row, row[0] == 2025) for row in expected
        )
    summary = json.loads(Path(store.path("metrics", "report", "run.json")).read_text())
    assert summary["unique_responses"] == headline_findings(tables).first().respondents


def test_headline_findings_use_empty_defaults_when_open_edition_is_missing(
    spark, tmp_path, store, rules, lists
):
    export_path = write_csv_file(
        tmp_path / "export.csv", [["ano_pesquisa", "id_resposta"], [2023, 1]]
    )
    findings = headline_findings(run_report(spark, export_path, rules, lists, store))
    assert rows(findings) == to_multiset(
        [(1, 0, "sem respostas", 0.0, 0.0, 0.0, None, None)]
    )


def test_report_can_be_limited_to_named_indicators(
    spark, tmp_path, store, rules, lists
):
    export_path = write_csv_file(
        tmp_path / "export.csv",
        [["ano_pesquisa", "id_resposta"], [2023, 1], [2023, 2, "x"]],
    )
    run_report(
        spark, export_path, rules, lists, store, only=["region_shares"], run_id="run"
    )
    summary = json.loads(Path(store.path("metrics", "report", "run.json")).read_text())
    assert (summary["unique_responses"], summary["malformed_records"]) == (1, 1)
    assert [directory.name for directory in Path(store.path("report")).iterdir()] == [
        "region_shares"
    ]
    with pytest.raises(InputError, match="unknown indicators: regions"):
        run_report(spark, export_path, rules, lists, store, only=["regions"])
