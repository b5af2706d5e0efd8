"""Tests for sources, sinks and temporary storage."""

import json
import os
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest

from crosswave.errors import QualityGateError, InputError
from crosswave.operators.crosswalk import REQUIRED_SHEET_COLUMNS
from crosswave.runtime import create_small_dataframe
from crosswave.sinks.files import write_csv, write_merged_csv, write_summary_csv
from crosswave.sinks.snapshots import SnapshotTable
from crosswave.sources.csv_files import read_csv, read_header
from crosswave.sources.export import load_respondents, read_export
from crosswave.sources.manifest import read_manifest
from crosswave.sources.sheets import read_crosswalk, read_lists, read_rules
from crosswave.sources.tables import read_table
from crosswave.sources.uploads import read_edition_folder
from crosswave.storage import exists, materialise, get_checkpoint_dir, temporary_store
from tests.support import (
    to_multiset,
    read_sheet_file,
    rows,
    read_table_rows,
    write_csv_file,
)

CSV_EDGE_CASE_TEXTS = [
    " padded\t",
    'a "b", c',
    '""',
    '"',
    "ends\\",
    "\\N",
    "a\nb",
    "a\r\nb",
    "\r",
]
CSV_EDGE_CASE_TEXTS += ["NULL", "#x", "\0", "😀", "x" * 30_000]
YEAR_VALUE_SCHEMA = "ano_pesquisa int, value string"


def test_csv_round_trip_preserves_strings_and_timestamps(spark, tmp_path):
    sent_at = datetime(2024, 11, 3, 1, 2, 3, 456789, tzinfo=timezone.utc)
    records = [(text, sent_at, text) for text in [*CSV_EDGE_CASE_TEXTS, None]]
    df = create_small_dataframe(spark, records, "a string, sent timestamp, z string")
    write_csv(df, str(tmp_path / "csv"))
    assert rows(write_csv(df, str(tmp_path / "csv"))) == rows(df)


def test_strict_read_fails_where_permissive_read_pads(spark, tmp_path):
    path = write_csv_file(tmp_path / "a.csv", [["a", "b"], [1], [1, 2, 3]])
    assert rows(read_csv(spark, path, strict=False)) == to_multiset(
        [("1", None), ("1", "2")]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(spark, path).collect()


def test_header_is_read_verbatim(spark, tmp_path):
    header = ["('P0 ', 'Id')", "same", "same", "", " two\nlines"]
    assert (
        read_header(
            spark,
            write_csv_file(tmp_path / "a [1].csv", [header], encoding="utf-8-sig"),
        )
        == header
    )


def test_summary_csv_is_single_sorted_file(spark, tmp_path):
    write_summary_csv(spark.range(50).repartition(5), str(tmp_path), ["id"])
    assert [int(record["id"]) for record in read_sheet_file(tmp_path)] == list(
        range(50)
    )


@pytest.mark.parametrize("size", [0, 500])
def test_merged_csv_concatenates_sorted_range_partitions(
    spark, tmp_path, many_partitions, size
):
    write_merged_csv(
        spark.range(size).selectExpr("id", "'a\\n,b' AS text").repartition(5),
        str(tmp_path),
        ["id"],
    )
    assert read_sheet_file(tmp_path) == [
        {"id": str(number), "text": "a\n,b"} for number in range(size)
    ]


def test_load_respondents_quarantines_malformed_records_and_preserves_embedded_crlf(
    spark, tmp_path, store
):
    # Synthetic export with CRLF line endings. One record has too many fields and one has too few.
    content = b'ano_pesquisa,id_resposta,comentario\r\n2025,1,"x\r\ny"\r\n2025,2,x,y,z\r\n2025,3\r\n'
    (tmp_path / "export.csv").write_bytes(content)
    assert rows(
        load_respondents(spark, str(tmp_path / "export.csv"), store), "comentario"
    ) == to_multiset([["x\r\ny"]])
    rejected_rows = spark.read.parquet(store.path("rejected", "export")).collect()
    assert sorted(record.strip() for (record,) in rejected_rows) == [
        "2025,2,x,y,z",
        "2025,3",
    ]


def test_load_respondents_casts_deduplicates_and_corrects_export(
    spark, tmp_path, store
):
    records = [
        ["ano_pesquisa", "id_resposta", "idade", "data_envio", "cloud_preferida"],
        ["2024.0", " 007", "31,5", "2024-10-01 12:00:00", " R "],
        ["2024", "007 ", "31", "01/10/2024 12:00", " R "],
        ["?", "8", "", "", ""],
    ]
    respondents_df = load_respondents(
        spark, Path(write_csv_file(tmp_path / "export.csv", records)).as_uri(), store
    )
    columns = [
        "ano_pesquisa",
        "id_resposta",
        "idade",
        "data_envio",
        "linguagem_corrigida",
        "tecnologia_data_lake",
    ]
    assert rows(respondents_df, *columns) == to_multiset(
        [(2024, "007", 31, datetime(2024, 10, 1, 12), "R", "")]
    )


def test_read_export_raises_on_missing_file_or_key_columns(spark, tmp_path):
    with pytest.raises(InputError, match="export not found"):
        read_export(spark, str(tmp_path / "nowhere.csv"))
    with pytest.raises(InputError, match="ano_pesquisa, id_resposta"):
        read_export(spark, write_csv_file(tmp_path / "export.csv", [["genero"], ["x"]]))


def test_read_export_raises_on_mismatched_part_file_headers(spark, tmp_path):
    write_csv_file(tmp_path / "1.csv", [["ano_pesquisa", "id_resposta"], [2024, 1]])
    write_csv_file(tmp_path / "2.csv", [["id_resposta", "ano_pesquisa"], [2, 2024]])
    with pytest.raises(Exception, match="FAILED_READ_FILE|header does not conform"):
        read_export(spark, str(tmp_path)).collect()


def test_manifest_has_one_row_per_entry(spark, tmp_path):
    entry = {
        "survey_year": 2024,
        "edition": "e",
        "version": 2,
        "file": {"name": "a.csv", "rows": 5, "sha256": "00"},
    }
    (tmp_path / "manifest.json").write_text(
        json.dumps({"sender": "x", "datasets": [entry]}, indent=2)
    )
    assert rows(read_manifest(spark, str(tmp_path / "manifest.json"))) == to_multiset(
        [("a.csv", 2024, "e", 2, 5, "00")]
    )


@pytest.mark.parametrize(
    ("encoding", "separator"), [("utf-8-sig", ","), ("latin-1", ";"), ("utf-8", "\t")]
)
def test_read_crosswalk_detects_encoding_and_delimiter(
    spark, tmp_path, encoding, separator
):
    records = [
        REQUIRED_SHEET_COLUMNS,
        ["1.b", "", 'Gênero; "a",\nb'],
        [""] * 10,
        ["1.c"],
    ]
    crosswalk_df = read_crosswalk(
        spark,
        write_csv_file(tmp_path / "sheet.csv", records, encoding, delimiter=separator),
    )
    assert rows(crosswalk_df, "line_no", "codigo", "rotulo_2023") == to_multiset(
        [(1, "1.b", 'Gênero; "a",\nb'), (3, "1.c", None)]
    )


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (b"PK\x03\x04", "workbook"),
        (b"a,b\n1,2", "no encoding"),
        (",".join(REQUIRED_SHEET_COLUMNS).encode(), "no lines"),
    ],
)
def test_invalid_crosswalk_raises_input_error(spark, tmp_path, content, reason):
    (tmp_path / "sheet.csv").write_bytes(content)
    with pytest.raises(InputError, match=reason):
        read_crosswalk(spark, str(tmp_path / "sheet.csv"))


def test_rules_and_category_lists_round_trip_through_csv(
    spark, tmp_path, sample_dir, rules, lists
):
    def export_to_csv(table_name):
        records = read_table_rows(sample_dir, table_name)[::-1]
        return write_csv_file(
            tmp_path / f"{table_name}.csv",
            [records[0].keys(), *[record.values() for record in records]],
        )

    assert read_rules(spark, export_to_csv("category_rules")) == rules
    assert (
        read_lists(spark, export_to_csv("category_lists"))["salario"]
        == lists["salario"]
    )


def test_read_edition_folder_requires_one_file_per_edition(spark, tmp_path):
    write_csv_file(tmp_path / "Answers 2023-2024.CSV", [["id", "a.b"], [1], [2, "x"]])
    raw_editions = read_edition_folder(spark, str(tmp_path), [2023])
    assert rows(raw_editions.tables[2023]) == to_multiset(
        [("Answers 2023-2024.CSV", "1", None), ("Answers 2023-2024.CSV", "2", "x")]
    )
    assert rows(raw_editions.headers) == to_multiset(
        [(2023, 0, "id"), (2023, 1, "a.b")]
    )

    write_csv_file(tmp_path / "2025-2026.csv", [[], []])
    assert read_edition_folder(spark, str(tmp_path), [2025]).tables[2025].isEmpty()

    write_csv_file(tmp_path / "old" / "2023-2024.csv", [["id"]])
    with pytest.raises(QualityGateError) as exc_info:
        read_edition_folder(spark, str(tmp_path), [2023, 2024])
    assert exc_info.value.problems == ["2023: 2 files", "2024: 0 files"]


def test_read_edition_folder_supports_part_file_directories(spark, tmp_path):
    for number in "12":
        write_csv_file(
            tmp_path / "in box.csv" / "all 2023-2024.csv" / f"{number}.csv",
            [["id", "a"], [number, "x"]],
        )
    df = read_edition_folder(spark, str(tmp_path / "in box.csv"), [2023]).tables[2023]
    assert rows(df) == to_multiset(
        [("all 2023-2024.csv", "1", "x"), ("all 2023-2024.csv", "2", "x")]
    )

    write_csv_file(
        tmp_path / "in box.csv" / "all 2023-2024.csv" / "3.csv",
        [["a", "id"], ["x", "3"]],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE|header does not conform"):
        read_edition_folder(spark, str(tmp_path / "in box.csv"), [2023]).tables[
            2023
        ].collect()


def test_readers_see_only_committed_versions(spark, store):
    table = SnapshotTable(spark, store.root)
    concurrent_writer = SnapshotTable(spark, store.root)
    table.replace(create_small_dataframe(spark, [(2024, "old")], YEAR_VALUE_SCHEMA))
    old_snapshot_df = table.read()
    table.stage(create_small_dataframe(spark, [(2024, "abandoned")], YEAR_VALUE_SCHEMA))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace(
            create_small_dataframe(spark, [(2024, "rival")], YEAR_VALUE_SCHEMA)
        )
    assert rows(SnapshotTable(spark, store.root).read()) == to_multiset([(2024, "old")])

    table.replace(create_small_dataframe(spark, [], YEAR_VALUE_SCHEMA))
    assert SnapshotTable(spark, store.root).read().isEmpty()
    assert rows(old_snapshot_df) == to_multiset([(2024, "old")])


def test_materialise_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialise(spark.range(3)).inputFiles()
    )


def test_temporary_store_deletes_only_its_own_directory(spark):
    checkpointed_df = materialise(spark.range(3))
    with temporary_store(spark) as temp_store:
        assert materialise(spark.range(2), temp_store).count() == 2
    assert not exists(spark, temp_store.root)
    assert checkpointed_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
