"""A merge-on-read table with one row per respondent, where an upsert writes only the changed rows.

Each upsert appends a directory, and an updated row references the commit that holds the row it replaces. Superseded
rows are filtered out on read until ``compact`` rewrites the table without them.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, isnotnull, isnull, lit, struct

from crosswave.errors import QualityGateError
from crosswave.operators.columns import union_by_name, find_type_conflicts
from crosswave.operators.respondents import RESPONDENT_KEY
from crosswave.questionnaire import EDITION, RESPONSE_ID, ROW_NO
from crosswave.runtime import broadcast_if_small
from crosswave.sinks.snapshots import CHANGED_IN, COMMIT, SnapshotTable

# Metadata columns on an updated row: the commit of the row it replaces, and the requested values from that row.
REPLACES = "replaces"
PREVIOUS = "previous"

# Maximum number of IDs to push down to the Parquet reader, which then skips pages that can't contain them.
PUSHED_IDS = 500


@dataclass(frozen=True)
class UpsertMetrics:
    """Row counts for an upsert."""

    inserted: int
    updated: int
    rejected: int


class RespondentTable(SnapshotTable):
    """The respondent table at its latest version."""

    @property
    def _superseded(self) -> int:
        """The number of stored rows that have been replaced by later upserts."""
        return self.version.notes.get("superseded", 0)

    def _current(self, predicate: Column) -> DataFrame:
        stored_df = self.read_parts(self.version.parts).where(predicate)
        if not self._superseded:
            return stored_df
        # A row may reference a directory that has since been removed by compaction.
        replaced_part_exists = concat_ws("/", REPLACES, EDITION).isin(
            [f"{commit}/{edition}" for commit, edition in self.version.parts]
        )
        superseded_df = stored_df.where(
            isnotnull(REPLACES) & replaced_part_exists
        ).select(*RESPONDENT_KEY, col(REPLACES).alias(COMMIT))
        current_df = stored_df.join(
            broadcast_if_small(superseded_df, self._superseded),
            [*RESPONDENT_KEY, COMMIT],
            "left_anti",
        )
        return current_df.select(stored_df.columns)

    def read(self) -> DataFrame:
        """Return the current row for each respondent."""
        return self._current(lit(True)).drop(COMMIT)

    def _stored_rows_of(self, source_df: DataFrame) -> DataFrame:
        keys_df = source_df.select(RESPONDENT_KEY)
        if len(collected_keys := keys_df.take(PUSHED_IDS + 1)) <= PUSHED_IDS:
            ids, editions = (
                {key[column] for key in collected_keys}
                for column in (RESPONSE_ID, EDITION)
            )
            return self._current(
                col(RESPONSE_ID).isin(ids) & col(EDITION).isin(editions)
            )
        return self._current(lit(True)).join(keys_df, RESPONDENT_KEY, "left_semi")

    def upsert(
        self,
        source_df: DataFrame,
        should_replace: Callable[[Column, Column], Column],
        rejected: int = 0,
        remember: Sequence[str] = (),
    ) -> UpsertMetrics:
        """Insert new respondents and fully replace existing rows where ``should_replace(new row_no, stored row_no)``.

        Matching reads only the stored keys, and existing files are never modified. Updated rows keep the old values
        of the ``remember`` columns in ``previous``. The metrics are committed with the new version.
        """
        version = self.version
        if self.exists and (
            conflicts := find_type_conflicts(source_df.schema, version.schema)
        ):
            raise QualityGateError(
                "the delivery doesn't fit the stored table", conflicts
            )
        empty_df = source_df.limit(0).withColumn(COMMIT, lit(""))
        stored_df = self._stored_rows_of(source_df) if self.exists else empty_df
        previous_columns = [struct(*remember).alias(PREVIOUS)] if remember else []
        target_df = stored_df.select(
            *RESPONDENT_KEY,
            col(COMMIT).alias(REPLACES),
            col(ROW_NO).alias("stored_row_no"),
            *previous_columns,
        )
        should_write = isnull(REPLACES) | should_replace(
            col(ROW_NO), col("stored_row_no")
        )
        changed_df = (
            source_df.join(target_df, RESPONDENT_KEY, "left")
            .where(should_write)
            .withColumn(CHANGED_IN, lit(version.number + 1))
        )
        changed_df = changed_df.select(
            *source_df.columns,
            *[PREVIOUS] * len(previous_columns),
            REPLACES,
            CHANGED_IN,
        )
        staged_parts = self.stage(changed_df)

        written_count, updated_count = (
            self.read_parts(staged_parts, changed_df.schema)
            .agg(count("*"), count(REPLACES))
            .first()
        )
        metrics = UpsertMetrics(written_count - updated_count, updated_count, rejected)
        schema = (
            union_by_name([changed_df, self.read()]).schema
            if self.exists
            else changed_df.schema
        )
        self.commit(
            schema,
            staged_parts | version.parts,
            **asdict(metrics),
            superseded=self._superseded + updated_count,
        )
        return metrics

    def compact(self, **notes: object) -> None:
        """Rewrite the editions that have changed since their last compaction, dropping superseded rows."""
        super().compact(**notes, superseded=0)
