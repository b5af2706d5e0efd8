"""Streaming results match batch results regardless of batch boundaries, ordering, redeliveries and restarts."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crosswave.plans import streams_sql
from crosswave.sinks.snapshots import SnapshotTable
from crosswave.sources.dataset import Dataset
from crosswave.streaming import bronze, respondents, submissions
from crosswave.streaming.runner import read_file_stream, await_all
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_file_mtimes,
    rows,
    read_table_rows,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def delete_last_checkpoint_commit(store):
    """Simulate a crash after the last micro-batch is written but before it is committed to the checkpoint."""
    for commits_dir in Path(store.path("progress")).glob("*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def deliver_with_crash_and_restart(batches, inbox, store, start_queries):
    """Process the first batch, simulate a crash, then restart the stream with the remaining batches."""
    pq.write_table(batches[0], inbox / "0.parquet")
    await_all(start_queries())
    delete_last_checkpoint_commit(store)
    for batch_id, batch in enumerate(batches[1:], 1):
        pq.write_table(batch, inbox / f"{batch_id}.parquet")
    queries = start_queries()
    await_all(queries)
    for query in queries:
        assert [progress.batchId for progress in query.recentProgress] == list(
            range(len(batches))
        )


def make_out_of_order_batches(data_dir):
    """Split the responses into three overlapping batches, with each respondent's earliest row arriving last."""
    table = pq.read_table(f"{data_dir}/respondents.parquet").sort_by(
        [("row_no", "descending")]
    )
    return [table.slice(0, 250), table.slice(200, 250), table.slice(400)]


def read_response_stream(spark, inbox, data_dir):
    return read_file_stream(
        spark, str(inbox), Dataset(spark, data_dir).responses.schema, files_per_batch=1
    )


def test_bronze_ingests_every_record_exactly_once(spark, awkward_dir, inbox, store):
    table = pq.read_table(f"{awkward_dir}/edition_2025.parquet")
    records = read_file_stream(
        spark,
        str(inbox),
        bronze.build_record_schema(table.num_columns - 1),
        files_per_batch=1,
    )
    batches = [table.slice(60), table.slice(0, 30), table.slice(30, 30)]
    deliver_with_crash_and_restart(
        batches, inbox, store, lambda: [bronze.ingest(records, store, run_id="run")]
    )

    ingested = bronze.read_ingested(spark, store)
    expected = [
        (*record.values(), 2025, "run")
        for record in read_table_rows(awkward_dir, "edition_2025")
    ]
    assert rows(
        ingested.dropna(subset="ingested_at").drop("ingested_at")
    ) == to_multiset(expected)
    progress = bronze.compute_file_progress(
        ingested, Dataset(spark, awkward_dir).manifest
    )
    assert_matches_sql(progress, streams_sql.STREAM_BRONZE_INGEST, awkward_dir)


def test_respondent_upserts_handle_late_rows_and_quarantine_invalid_keys(
    spark, awkward_dir, inbox, store
):
    responses = read_response_stream(spark, inbox, awkward_dir)
    batches = make_out_of_order_batches(awkward_dir)
    deliver_with_crash_and_restart(
        batches,
        inbox,
        store,
        lambda: respondents.start_respondent_upserts(responses, store),
    )

    columns = "ano_pesquisa id_resposta row_no data_envio genero regiao nivel faixa_salarial".split()
    table = respondents.get_respondent_table(spark, store).read()
    assert_matches_sql(
        table.select(columns), streams_sql.STREAM_RESPONDENT_TABLE, awkward_dir
    )
    rejected = [
        (row["row_no"], "blank_id" if row["ano_pesquisa"] else "missing_edition")
        for batch in batches
        for row in batch.to_pylist()
        if not row["ano_pesquisa"] or not (row["id_resposta"] or "").strip()
    ]
    assert rows(
        spark.read.parquet(store.path("live", "quarantine")), "row_no", "reason"
    ) == to_multiset(rejected)


def test_shares_are_published_after_each_batch(spark, awkward_dir, inbox, store, rules):
    responses = read_response_stream(spark, inbox, awkward_dir)
    batches = make_out_of_order_batches(awkward_dir)
    deliver_with_crash_and_restart(
        batches,
        inbox,
        store,
        lambda: [respondents.start_share_updates(responses, rules, store)],
    )

    shares = respondents.get_shares_table(spark, store)
    assert shares.version.number == len(batches) + 1
    assert_matches_sql(
        shares.read().drop("ano_pesquisa"),
        streams_sql.STREAM_OPEN_EDITION_SHARES,
        awkward_dir,
    )


def test_daily_counts_include_each_submission_once(spark, awkward_dir, inbox, store):
    responses = read_response_stream(spark, inbox, awkward_dir)
    batches = make_out_of_order_batches(awkward_dir)
    deliver_with_crash_and_restart(
        batches, inbox, store, lambda: [submissions.count_submissions(responses, store)]
    )
    assert_matches_sql(
        submissions.get_daily_counts_table(spark, store).read(),
        streams_sql.STREAM_DAILY_SUBMISSIONS,
        awkward_dir,
    )


@pytest.mark.parametrize("job", ["respondents", "shares", "daily"])
def test_small_batch_after_large_batch_is_written_incrementally(
    spark, larger_dir, inbox, store, rules, job
):
    table = pq.read_table(f"{larger_dir}/respondents.parquet")
    new_record = {
        "ano_pesquisa": 2025,
        "id_resposta": "new",
        "row_no": 10**9,
        "data_envio": datetime(2025, 11, 1),
    }
    responses = read_response_stream(spark, inbox, larger_dir)
    start_queries, state_table_name = {
        "respondents": (
            lambda: respondents.start_respondent_upserts(responses, store),
            "respondents",
        ),
        "shares": (
            lambda: [respondents.start_share_updates(responses, rules, store)],
            "gender_and_level_answers",
        ),
        "daily": (
            lambda: [submissions.count_submissions(responses, store)],
            "receipts",
        ),
    }[job]
    pq.write_table(table, inbox / "large.parquet")
    await_all(start_queries())
    before = get_file_mtimes(store.path("live"))
    redelivered_and_new = pa.concat_tables(
        [table[:3], pa.Table.from_pylist([new_record], table.schema)]
    )
    pq.write_table(redelivered_and_new, inbox / "small.parquet")
    await_all(start_queries())

    after = get_file_mtimes(store.path("live"))
    rows_written = {
        path: pq.read_metadata(path).num_rows
        for path in after.keys() - before
        if path.suffix == ".parquet"
    }
    assert before.items() < after.items()
    assert (
        sum(
            count
            for path, count in rows_written.items()
            if state_table_name in path.parts
        )
        == 1
    )
    assert sum(rows_written.values()) < len(table) / 20
    assert (
        SnapshotTable(spark, store.path("live", state_table_name))
        .changes_since(1)
        .count()
        == 1
    )
