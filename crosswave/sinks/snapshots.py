"""Versioned Parquet tables, partitioned by edition, with atomic commits.

Each write stages new partition directories, then commits a small version file listing the table's directories::

    data/commit=ID/ano_pesquisa=2025/part-*.parquet
    versions/0000000007.json

Readers use the latest version, so a failure at any point leaves either the old or the new snapshot. Only one writer
at a time is supported. Directories are immutable and never deleted; ``unused_folders`` lists cleanup candidates.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from crosswave.errors import InputError
from crosswave.questionnaire import EDITION
from crosswave.sinks.files import partitioned_writer
from crosswave.storage import commit_text, join_path, list_names, read_text

COMMIT = "commit"
# In append-only change tables, the version that added the row.
CHANGED_IN = "changed_in"

Part = tuple[str, int]


def _parse_commit_version(commit_id: str) -> int:
    return int(commit_id.removeprefix("v").split("-")[0])


@dataclass(frozen=True)
class Version:
    """Snapshot metadata: the schema, partitions as (commit ID, edition) pairs, and writer-supplied notes."""

    number: int = 0
    schema: StructType | None = None
    parts: frozenset[Part] = frozenset()
    notes: dict = field(default_factory=dict)


class SnapshotTable:
    """A table pinned to the latest version at the time it was opened, or to this instance's last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._data = join_path(root, "data")
        self._versions = join_path(root, "versions")
        self.version = self._newest_version()

    def _newest_version(self) -> Version:
        version_files = [
            name
            for name in list_names(self._spark, self._versions)
            if not name.startswith(".")
        ]
        if not version_files:
            return Version()
        metadata = json.loads(
            read_text(self._spark, join_path(self._versions, version_files[-1]))
        )
        parts = frozenset(map(tuple, metadata["parts"]))
        return Version(
            metadata["number"],
            StructType.fromJson(metadata["schema"]),
            parts,
            metadata["notes"],
        )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version.schema is not None

    def _folder(self, part: Part) -> str:
        commit_id, year = part
        return join_path(self._data, f"{COMMIT}={commit_id}", f"{EDITION}={year}")

    def _parts_of(self, commit_id: str) -> frozenset[Part]:
        names = list_names(self._spark, join_path(self._data, f"{COMMIT}={commit_id}"))
        return frozenset(
            (commit_id, int(name.split("=")[1]))
            for name in names
            if name.startswith(f"{EDITION}=")
        )

    def read_parts(
        self, parts: Iterable[Part], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given partitions, including the ``commit`` column. Staged partitions require a ``schema``."""
        if schema is None and not self.exists:
            raise InputError(f"no table has been stored in {self._data}")
        schema = StructType(
            [*(schema or self.version.schema), StructField(COMMIT, StringType())]
        )
        paths = map(self._folder, sorted(parts))
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*paths)
            .select(*schema.names)
        )

    def read(self) -> DataFrame:
        """Read all rows of the current snapshot."""
        return self.read_parts(self.version.parts).drop(COMMIT)

    def changes_since(self, number: int) -> DataFrame:
        """Return the rows added after version ``number``, pruning partitions from earlier commits."""
        newer_df = self.read_parts(
            part
            for part in self.version.parts
            if _parse_commit_version(part[0]) > number
        )
        return newer_df.where(col(CHANGED_IN) > number)

    def stage(self, rows: DataFrame) -> frozenset[Part]:
        """Write ``rows`` to new partitions, invisible to readers until committed. Editions must be non-null."""
        commit_id = f"v{self.version.number + 1}-{uuid.uuid4().hex}"
        with partitioned_writer(rows, EDITION) as writer:
            writer.parquet(join_path(self._data, f"{COMMIT}={commit_id}"))
        return self._parts_of(commit_id)

    def commit(
        self, schema: StructType, parts: frozenset[Part], **notes: object
    ) -> None:
        """Atomically commit a new version consisting of ``parts``."""
        number = self.version.number + 1
        metadata = {
            "number": number,
            "schema": schema.jsonValue(),
            "parts": sorted(parts),
            "notes": notes,
        }
        commit_text(
            self._spark,
            join_path(self._versions, f"{number:010d}.json"),
            json.dumps(metadata),
        )
        self.version = Version(number, schema, parts, notes)

    def replace(self, rows: DataFrame, **notes: object) -> None:
        """Atomically overwrite the table with ``rows``."""
        self.commit(rows.schema, self.stage(rows), **notes)

    def append(self, rows: DataFrame) -> None:
        """Atomically append ``rows``, setting ``changed_in`` to the new version number."""
        versioned_df = rows.withColumn(CHANGED_IN, lit(self.version.number + 1))
        self.commit(versioned_df.schema, self.version.parts | self.stage(versioned_df))

    def compact(self, **notes: object) -> None:
        """Compact each edition that spans multiple directories into one directory of evenly sized files."""
        part_counts = Counter(year for _, year in self.version.parts)
        if fragmented_years := [
            year for year, count in part_counts.items() if count > 1
        ]:
            rows = (
                self.read()
                .where(col(EDITION).isin(fragmented_years))
                .hint("rebalance", EDITION)
            )
            unchanged_parts = {
                part for part in self.version.parts if part[1] not in fragmented_years
            }
            self.commit(
                self.version.schema,
                self.stage(rows) | unchanged_parts,
                **{**self.version.notes, **notes},
            )

    def unused_folders(self) -> list[str]:
        """List directories needed only by older versions. They can be deleted once those versions have no readers."""
        commits = [name.split("=")[1] for name in list_names(self._spark, self._data)]
        finished = [
            commit
            for commit in commits
            if _parse_commit_version(commit) <= self.version.number
        ]
        return sorted(
            self._folder(part)
            for commit in finished
            for part in self._parts_of(commit) - self.version.parts
        )
