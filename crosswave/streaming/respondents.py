"""Streaming updates of the deduplicated respondent table and the open edition's shares.

The row with the lowest receipt number is kept however late it arrives, so there is no watermark, and state is
persisted in a table rather than a state store. Taking the minimum is idempotent, so redelivered rows and replayed
batches have no effect.
"""

from operator import lt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from crosswave.functions.rules import RuleBook
from crosswave.indicators.gold import build_diversity_from_counts
from crosswave.operators.counting import sum_counts
from crosswave.operators.respondents import (
    RESPONDENT_KEY,
    deduplicate_responses,
    filter_invalid_keys,
)
from crosswave.questionnaire import COUNT, EDITION, OPEN_EDITION, ROW_NO
from crosswave.sinks.respondents import PREVIOUS, RespondentTable
from crosswave.sinks.snapshots import SnapshotTable
from crosswave.storage import Store
from crosswave.streaming.runner import start
from crosswave.streaming.totals import apply_pending_deltas

SHARE_DIMENSIONS = ("nivel", "genero")


def get_respondent_table(spark: SparkSession, store: Store) -> RespondentTable:
    """Return the live table with one row per respondent."""
    return RespondentTable(spark, store.path("live", "respondents"))


def get_shares_table(spark: SparkSession, store: Store) -> SnapshotTable:
    """Return the live table of the open edition's gender shares by level."""
    return SnapshotTable(spark, store.path("live", "gender_by_level"))


def start_respondent_upserts(
    responses: DataFrame, store: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Upsert each batch into the respondent table, and quarantine rows with invalid keys.

    Using two streams lets each filter during its scan. A single stream with two sinks would materialise every
    row of a batch twice.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        get_respondent_table(batch_df.sparkSession, store).upsert(
            deduplicate_responses(batch_df), lt
        )

    quarantine = (
        filter_invalid_keys(responses)
        .writeStream.format("parquet")
        .option("path", store.path("live", "quarantine"))
    )
    return [
        start(
            responses.writeStream.foreachBatch(upsert_batch),
            store,
            "respondents",
            interval,
        ),
        start(quarantine, store, "quarantine", interval),
    ]


def _compute_count_deltas(changes: DataFrame) -> DataFrame:
    """Emit +1 for each changed respondent's current group and -1 for their previous group, if any."""
    increments = changes.select(EDITION, *SHARE_DIMENSIONS, lit(1).alias(COUNT))
    return increments.union(
        changes.where(isnotnull(PREVIOUS)).select(EDITION, f"{PREVIOUS}.*", lit(-1))
    )


def _aggregate_nonempty_groups(terms: DataFrame) -> DataFrame:
    return sum_counts(terms, EDITION, *SHARE_DIMENSIONS).where(col(COUNT) > 0)


def start_share_updates(
    responses: DataFrame,
    rules: RuleBook,
    store: Store,
    edition: int = OPEN_EDITION,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish one edition's gender shares by level after each batch.

    Counts of the raw gender and level answers are updated incrementally from respondent changes. A late-arriving
    earlier row therefore moves its respondent to another group, and rule changes apply to all respondents from the
    next batch on.
    """

    def update_shares(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        answers_table = RespondentTable(
            spark, store.path("live", "gender_and_level_answers")
        )
        counts_table = SnapshotTable(
            spark, store.path("live", "gender_and_level_counts")
        )
        answers_table.upsert(
            deduplicate_responses(batch_df), lt, remember=SHARE_DIMENSIONS
        )
        apply_pending_deltas(
            counts_table,
            answers_table,
            _compute_count_deltas,
            _aggregate_nonempty_groups,
        )
        get_shares_table(spark, store).replace(
            build_diversity_from_counts(counts_table.read(), rules)
        )

    projected_df = responses.where(col(EDITION) == edition).select(
        *RESPONDENT_KEY, ROW_NO, *SHARE_DIMENSIONS
    )
    return start(
        projected_df.writeStream.foreachBatch(update_shares),
        store,
        "gender_by_level",
        interval,
    )
