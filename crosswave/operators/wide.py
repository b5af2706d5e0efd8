"""Raw editions with hundreds of positional columns.

One expression per column makes plans that take longer to compile than to run. So the cells of a row are
packed into an array, and a single expression is applied to all of them.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, isnotnull, lit, posexplode

from crosswave.functions.codes import is_flag_code
from crosswave.operators.columns import (
    raw_column_name,
    raw_column_ordinals,
    union_by_name,
)
from crosswave.operators.crosswalk import (
    CODE,
    LINE,
    unpivot_editions,
    match_exact_headers,
)
from crosswave.questionnaire import (
    EDITION,
    RAW_EDITION,
    RAW_FILE,
    RESPONSE_ID,
    SOURCE_FILE,
)
from crosswave.runtime import collect_small

CELLS = "cells"
CELL = "cell"
POSITION = "position"

# The raw table of each edition, by year.
Tables = Mapping[int, DataFrame]


@dataclass(frozen=True)
class RawEditions:
    """The raw table of each edition (``source_file``, ``c000`` onward) and the headers of their columns."""

    tables: Tables
    headers: DataFrame


@dataclass
class Question:
    """A question, with the position and the label of its column in each edition that asked it."""

    code: str
    line: int
    is_option: bool = False
    ordinals: dict[int, int] = field(default_factory=dict)
    labels: dict[int, str | None] = field(default_factory=dict)

    @property
    def parent(self) -> str:
        """The code without its last segment: the multi-select question that an option belongs to."""
        return self.code.rpartition(".")[0]

    @property
    def section(self) -> str:
        """The first segment of the code."""
        return self.code.partition(".")[0]


Questions = Mapping[str, Question]


def locate_questions(sheet: DataFrame, headers: DataFrame) -> Questions:
    """The questions of a crosswalk that have a column in some edition, by code and in sheet order."""
    located = match_exact_headers(unpivot_editions(sheet), headers).where(
        isnotnull("ordinal")
    )
    entries = located.select(
        LINE, RAW_EDITION, CODE, is_flag_code(CODE), "ordinal", "label"
    )
    questions: dict[str, Question] = {}
    for line, year, code, is_option, ordinal, label in sorted(
        collect_small(entries, "the crosswalk")
    ):
        question = questions.setdefault(code, Question(code, line, is_option))
        question.ordinals.setdefault(year, ordinal)
        question.labels.setdefault(year, label)
    return questions


def count_rows_by_edition(tables: Tables) -> dict[int, int]:
    """The rows of each edition, from one job."""
    years = union_by_name(
        table.select(lit(year).alias(EDITION)) for year, table in tables.items()
    )
    return dict.fromkeys(tables, 0) | dict(
        collect_small(years.groupBy(EDITION).count(), "the editions")
    )


def cell_array(
    table: DataFrame, ordinals: Iterable[int | None] | None = None
) -> Column:
    """The cells at ``ordinals``, by default all, as an array. A position that the table lacks gives null."""
    present = raw_column_ordinals(table)
    known = set(present)
    names = [
        raw_column_name(at) if at in known else "null"
        for at in (present if ordinals is None else ordinals)
    ]
    return expr(f"cast(array({', '.join(names)}) as array<string>)")


def pack_rows(tables: Tables) -> DataFrame:
    """All rows of all editions, each with its edition, its file and all of its ``cells``."""
    return union_by_name(
        table.select(
            lit(year).alias(RAW_EDITION), RAW_FILE, cell_array(table).alias(CELLS)
        )
        for year, table in tables.items()
    )


def pack_questions(tables: Tables, **groups: Sequence[Mapping[int, int]]) -> DataFrame:
    """All rows of all editions with their edition, file and raw id, and one array per keyword.

    A group lists its questions, each as the ordinal of its column per edition. A question has the same
    position in every edition's array, and is null where it wasn't asked. Other columns are never read.
    """
    return union_by_name(
        table.select(
            lit(year).alias(EDITION),
            col(RAW_FILE).alias(SOURCE_FILE),
            get(cell_array(table, [0]), 0).alias(RESPONSE_ID),
            *[
                cell_array(table, [at.get(year) for at in group]).alias(name)
                for name, group in groups.items()
            ],
        )
        for year, table in tables.items()
    )


def posexplode_cells(cells: str = CELLS) -> Column:
    """A generator of one row per element of an array, as ``position`` and ``cell``."""
    return posexplode(cells).alias(POSITION, CELL)
