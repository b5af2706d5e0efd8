"""Access to a directory of questionnaire tables, each stored as ``NAME.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crosswave.functions.rules import CategoryLists, RuleBook
from crosswave.operators.respondents import deduplicate_responses
from crosswave.operators.wide import Questions, RawEditions, Tables, locate_questions
from crosswave.questionnaire import EDITIONS
from crosswave.runtime import map_concurrently
from crosswave.sources.manifest import MANIFEST_SCHEMA
from crosswave.sources.sheets import read_lists, read_rules
from crosswave.sources.uploads import HEADERS_SCHEMA
from crosswave.storage import join_path


class Dataset:
    """Lazily loaded tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return join_path(self.root, f"{table}.parquet")

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table, using its stored schema unless one is given."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(table))

    @cached_property
    def responses(self) -> DataFrame:
        """The response table as delivered, including duplicates and invalid keys."""
        return self.read("respondents")

    @cached_property
    def people(self) -> DataFrame:
        """Responses deduplicated to one row per respondent."""
        return deduplicate_responses(self.responses)

    @cached_property
    def rules(self) -> RuleBook:
        """The keyword rules."""
        return read_rules(self.spark, self.path("category_rules"))

    @cached_property
    def lists(self) -> CategoryLists:
        """The category lists used in reports."""
        return read_lists(self.spark, self.path("category_lists"))

    @cached_property
    def editions(self) -> Tables:
        """The raw table of each edition."""
        return map_concurrently(
            self.spark, lambda year: self.read(f"edition_{year}"), EDITIONS
        )

    @cached_property
    def headers(self) -> DataFrame:
        """The CSV header of every raw column."""
        return self.read("edition_headers", HEADERS_SCHEMA)

    @cached_property
    def raw(self) -> RawEditions:
        """The raw editions with their headers."""
        return RawEditions(self.editions, self.headers)

    @cached_property
    def crosswalk(self) -> DataFrame:
        """The active crosswalk."""
        return self.read("crosswalk")

    @cached_property
    def draft(self) -> DataFrame:
        """The draft crosswalk."""
        return self.read("crosswalk_draft")

    @cached_property
    def questions(self) -> Questions:
        """The raw columns of each question in each edition, resolved from the crosswalk."""
        return locate_questions(self.crosswalk, self.headers)

    @cached_property
    def manifest(self) -> DataFrame:
        """All manifest entries, including superseded ones."""
        return self.read("manifest", MANIFEST_SCHEMA)

    @cached_property
    def uploads(self) -> DataFrame:
        """The files in the upload area."""
        return self.read(
            "uploads", "object_key string, modified_at timestamp, file_bytes binary"
        )
