"""Streaming submission counts per edition and day, for monitoring an ongoing survey."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    shiftright,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from crosswave.functions.cells import utc_date
from crosswave.functions.text import is_non_blank
from crosswave.questionnaire import EDITION, RESPONSE_ID, ROW_NO, SENT_AT
from crosswave.sinks.snapshots import SnapshotTable
from crosswave.storage import Store, materialise, temporary_store
from crosswave.streaming.runner import start
from crosswave.streaming.totals import apply_pending_deltas

BLOCK_KEY_COLUMNS = ["block", EDITION, "send_date", "has_id"]


def get_daily_counts_table(spark: SparkSession, store: Store) -> SnapshotTable:
    """Return the live table of daily submission counts."""
    return SnapshotTable(spark, store.path("live", "daily_submissions"))


def _build_receipt_bitmaps(responses: DataFrame) -> DataFrame:
    """Encode each day's submissions as one bitmap (``bits``) per block of 64 receipt numbers.

    Setting a bit is idempotent, so a redelivered row counts once. Unlike ``dropDuplicates``, this
    combines duplicates before the shuffle and stores one row for up to 64 submissions.
    """
    valid_df = responses.where(isnotnull(EDITION) & isnotnull(SENT_AT))
    return valid_df.groupBy(
        shiftright(ROW_NO, 6).alias("block"),
        EDITION,
        utc_date(SENT_AT).alias("send_date"),
        is_non_blank(RESPONSE_ID).alias("has_id"),
    ).agg(expr(f"bit_or(shiftleft(1L, int({ROW_NO} & 63)))").alias("bits"))


def _exclude_seen_receipts(blocks: DataFrame, receipts: SnapshotTable) -> DataFrame:
    """Clear the bits already recorded in ``receipts`` and drop empty blocks.

    Receipt numbers increase over time, so filtering on the block range skips most stored files.
    """
    if not receipts.exists:
        return blocks
    min_block, max_block = blocks.agg(F.min("block"), F.max("block")).first()
    matched_df = (
        receipts.read()
        .where(col("block").between(min_block, max_block))
        .join(blocks, BLOCK_KEY_COLUMNS, "left_semi")
    )
    seen_df = matched_df.groupBy(BLOCK_KEY_COLUMNS).agg(bit_or("bits").alias("known"))
    new_bits = col("bits").bitwiseAND(bitwise_not(coalesce("known", lit(0))))
    return (
        blocks.join(seen_df, BLOCK_KEY_COLUMNS, "left")
        .select(*BLOCK_KEY_COLUMNS, new_bits.alias("bits"))
        .where("bits != 0")
    )


def _count_block_submissions(blocks: DataFrame) -> DataFrame:
    count = bit_count("bits")
    without_id = when(col("has_id"), 0).otherwise(count)
    return blocks.select(
        EDITION, "send_date", count.alias("submissions"), without_id.alias("without_id")
    )


def _aggregate_daily_counts(terms: DataFrame) -> DataFrame:
    daily_df = terms.groupBy(EDITION, "send_date").agg(
        *[F.sum(name).alias(name) for name in ("submissions", "without_id")]
    )
    return daily_df.withColumn(
        "running_total",
        F.sum("submissions").over(Window.partitionBy(EDITION).orderBy("send_date")),
    )


def count_submissions(
    responses: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Publish the submission count, missing-ID count and running total per UTC day after each batch.

    Late data counts towards its event date however late it arrives, so there is no watermark. Each batch appends
    only unseen receipt numbers and increments the daily counts by those, so replaying a batch is idempotent.
    """

    def update_daily_counts(batch_df: DataFrame, _batch_id: int) -> None:
        spark = batch_df.sparkSession
        receipts = SnapshotTable(spark, store.path("live", "receipts"))
        with temporary_store(spark) as scratch:
            receipts.append(
                _exclude_seen_receipts(
                    materialise(_build_receipt_bitmaps(batch_df), scratch), receipts
                )
            )
        apply_pending_deltas(
            get_daily_counts_table(spark, store),
            receipts,
            _count_block_submissions,
            _aggregate_daily_counts,
        )

    projected_df = responses.select(EDITION, RESPONSE_ID, ROW_NO, SENT_AT)
    return start(
        projected_df.writeStream.foreachBatch(update_daily_counts),
        store,
        "daily_submissions",
        interval,
    )
