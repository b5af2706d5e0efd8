"""Tests for refreshing an edition and merging deliveries."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crosswave.errors import QualityGateError, InputError
from crosswave.jobs.updates import merge_delivery, refresh_edition, with_last_action
from crosswave.operators import duplicates
from crosswave.runtime import create_small_dataframe
from crosswave.sinks import respondents, snapshots
from crosswave.sinks.files import write_parquet
from crosswave.sinks.respondents import UpsertMetrics, RespondentTable
from tests.support import to_multiset, get_file_mtimes, get_executed_plan, rows

SCHEMA = "ano_pesquisa int, id_resposta string, row_no bigint, nivel string"
FIRST_BATCH = [(2024, "a", 1, "closed"), (2025, "a", 9, "old"), (2025, "b", 3, "stays")]
SECOND_BATCH = [(2025, " a", 5, None), (2025, "a", 4, "earlier"), (2025, "c", 6, "new")]
SECOND_BATCH += [(None, "d", 7, "x"), (2025, "", 8, "x")]


def test_refresh_overwrites_only_target_edition(spark, store):
    def make_df(*records):
        return create_small_dataframe(
            spark, records, "ano_pesquisa int, id_resposta string, data_envio timestamp"
        )

    write_parquet(
        make_df((2024, "a", None), (2025, "gone", None)), store.root, "ano_pesquisa"
    )
    closed_edition_mtimes = get_file_mtimes(Path(store.root) / "ano_pesquisa=2024")
    snapshot = make_df((2025, "b", None), (2025, "b ", None))

    refreshed = refresh_edition(spark, store.root, snapshot)
    assert rows(refreshed) == to_multiset(
        [(2024, 1, 1, 1, None, False), (2025, 1, 2, 1, None, True)]
    )
    assert (2025, 2, 2, 1, None, True) in rows(
        refresh_edition(spark, store.root, snapshot)
    )
    with pytest.raises(QualityGateError, match="rows of 2024"):
        refresh_edition(spark, store.root, make_df((2024, "z", None)))
    assert (
        get_file_mtimes(Path(store.root) / "ano_pesquisa=2024") == closed_edition_mtimes
    )


@pytest.mark.parametrize(
    ("records", "schema", "reason"),
    [
        (
            [(2025, "a", 1, 7)],
            SCHEMA.replace("nivel string", "nivel int"),
            "nivel is int, but is stored as string",
        ),
        (
            [(2025, "a", 1, "x")],
            SCHEMA.replace("nivel", "level"),
            "lacks the column nivel\n.*no column level",
        ),
        ([], SCHEMA, "it is empty, but 2 rows are stored"),
    ],
)
def test_refresh_rejects_invalid_snapshot_before_overwriting(
    spark, store, records, schema, reason
):
    write_parquet(
        create_small_dataframe(spark, FIRST_BATCH, SCHEMA), store.root, "ano_pesquisa"
    )
    before = get_file_mtimes(store.root)
    with pytest.raises(QualityGateError, match=reason):
        refresh_edition(
            spark, store.root, create_small_dataframe(spark, records, schema)
        )
    assert get_file_mtimes(store.root) == before


def test_merge_replaces_entire_rows_without_rewriting_other_editions(spark, store):
    table = RespondentTable(spark, store.root)
    assert merge_delivery(
        table, create_small_dataframe(spark, FIRST_BATCH, SCHEMA)
    ) == UpsertMetrics(3, 0, 0)
    closed_edition_parts = {part for part in table.version.parts if part[1] == 2024}

    assert merge_delivery(
        table, create_small_dataframe(spark, SECOND_BATCH, SCHEMA)
    ) == UpsertMetrics(1, 1, 2)
    expected = [
        (*FIRST_BATCH[0], "kept"),
        (2025, "a", 5, None, "updated"),
        (*FIRST_BATCH[2], "kept"),
        (*SECOND_BATCH[2], "inserted"),
    ]
    reopened = RespondentTable(spark, store.root)
    assert rows(with_last_action(reopened)) == to_multiset(expected)
    assert reopened.version.notes == {
        "inserted": 1,
        "updated": 1,
        "rejected": 2,
        "superseded": 1,
    }
    assert closed_edition_parts < reopened.version.parts

    merge_delivery(table, create_small_dataframe(spark, SECOND_BATCH, SCHEMA))
    assert rows(with_last_action(table).drop("action")) == to_multiset(
        row[:4] for row in expected
    )


def test_merge_failure_before_commit_leaves_table_unchanged(spark, store, monkeypatch):
    merge_delivery(
        RespondentTable(spark, store.root),
        create_small_dataframe(spark, FIRST_BATCH, SCHEMA),
    )

    def fail_commit(*_):
        raise OSError("stopped")

    monkeypatch.setattr(snapshots, "commit_text", fail_commit)
    with pytest.raises(OSError, match="stopped"):
        merge_delivery(
            RespondentTable(spark, store.root),
            create_small_dataframe(spark, SECOND_BATCH, SCHEMA),
        )
    assert rows(
        with_last_action(RespondentTable(spark, store.root)).drop("action")
    ) == to_multiset(FIRST_BATCH)


@pytest.mark.parametrize("pushed_ids", [0, 500])
def test_single_update_writes_one_row_without_modifying_existing_files(
    spark, store, many_partitions, monkeypatch, pushed_ids
):
    monkeypatch.setattr(respondents, "PUSHED_IDS", pushed_ids)
    table = RespondentTable(spark, store.root)
    initial_rows = [(2025, str(i), 1, "old") for i in range(200)]
    merge_delivery(table, create_small_dataframe(spark, initial_rows, SCHEMA))
    for level in ("newer", "newest"):
        before = get_file_mtimes(store.path("data"))
        assert merge_delivery(
            table, create_small_dataframe(spark, [(2025, "0", 2, level)], SCHEMA)
        ) == UpsertMetrics(0, 1, 0)
        after = get_file_mtimes(store.path("data"))
        assert len(before) > 8 and before.items() < after.items()
        assert [
            pq.read_metadata(path).num_rows
            for path in after.keys() - before
            if path.suffix == ".parquet"
        ] == [1]
    assert rows(with_last_action(table).drop("action")) == to_multiset(
        [(2025, "0", 2, "newest"), *initial_rows[1:]]
    )


def test_compaction_runs_separately_and_merge_supports_schema_evolution(spark, store):
    table = RespondentTable(spark, store.root)
    merge_delivery(table, create_small_dataframe(spark, FIRST_BATCH, SCHEMA))
    merge_delivery(
        table,
        create_small_dataframe(spark, [(2025, "a", 1, "x", 7)], f"{SCHEMA}, extra int"),
    )
    closed_edition_parts = {part for part in table.version.parts if part[1] == 2024}
    assert table.unused_folders() == []

    table.compact()
    assert closed_edition_parts < table.version.parts and len(table.version.parts) == 2
    assert table.read_parts(table.version.parts).count() == 3
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "ano_pesquisa=2025"
    ] * 2
    assert merge_delivery(
        table, create_small_dataframe(spark, [(2025, "b", 1, "y")], SCHEMA)
    ) == UpsertMetrics(0, 1, 0)
    assert rows(table.read(), "nivel", "extra") == to_multiset(
        [("closed", None), ("x", 7), ("y", None)]
    )


def test_merge_rejects_incompatible_schema_with_descriptive_error(spark, store):
    table = RespondentTable(spark, store.root)
    delivery = create_small_dataframe(spark, FIRST_BATCH, SCHEMA)
    merge_delivery(table, delivery)
    with pytest.raises(QualityGateError, match="nivel is bigint"):
        merge_delivery(table, delivery.withColumn("nivel", delivery.row_no))
    with pytest.raises(InputError, match="id_resposta"):
        merge_delivery(table, delivery.drop("id_resposta"))


@pytest.mark.parametrize(
    "receipt", ["id AS row_no", "timestamp_seconds(id) AS data_envio"]
)
def test_large_delivery_is_merged_in_partitions_of_bounded_size(
    spark, store, monkeypatch, write_sorts, receipt
):
    monkeypatch.setattr(duplicates, "CELLS_PER_LOT", 4 * 200)
    id_expr = "if(id < 3000, string(id), 'shared') AS id_resposta"
    delivery = spark.range(4000).selectExpr(
        "int(2024 + id % 2) AS ano_pesquisa", id_expr, receipt, "id AS answer"
    )
    table = RespondentTable(spark, store.root)

    assert merge_delivery(
        table, delivery.union(delivery.where("answer > 3900"))
    ) == UpsertMetrics(3002, 0, 0)
    expected = [(2024 + i % 2, str(i), i) for i in range(3000)]
    expected += [(2024, "shared", 3998), (2025, "shared", 3999)]
    assert rows(table.read(), "ano_pesquisa", "id_resposta", "answer") == to_multiset(
        expected
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(store.root).rglob("*.parquet")
        )
        <= 200 / 2
    )
    assert write_sorts == [False]


def test_skewed_key_is_repartitioned_and_partially_deduplicated_before_key_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(duplicates, "CELLS_PER_LOT", 2 * 100)
    responses = spark.range(1000).selectExpr(
        "if(id < 10, id, null) AS person", "id AS row_no"
    )
    deduplicated = duplicates.deduplicate_wide_rows(
        responses, ["person"], ["row_no"], "row_no"
    )
    assert rows(deduplicated) == to_multiset([*zip(range(10), range(10)), (None, 10)])
    plan_steps = re.findall(
        r"Sort|Partial|hashpartitioning\((?:person|row_no)",
        get_executed_plan(deduplicated),
    )
    assert plan_steps[-4:] == [
        "hashpartitioning(person",
        "Partial",
        "Sort",
        "hashpartitioning(row_no",
    ]


def test_refresh_writes_snapshot_without_sorting(spark, store, write_sorts):
    write_parquet(
        create_small_dataframe(spark, FIRST_BATCH, SCHEMA), store.root, "ano_pesquisa"
    )
    refresh_edition(
        spark, store.root, create_small_dataframe(spark, SECOND_BATCH[:3], SCHEMA)
    )
    stored = spark.read.parquet(store.root)
    assert rows(
        stored, "ano_pesquisa", "id_resposta", "row_no", "nivel"
    ) == to_multiset(FIRST_BATCH[:1] + SECOND_BATCH[:3])
    assert write_sorts == [False, False]
