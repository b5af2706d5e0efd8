"""Readers for the small reference tables that analysts maintain: crosswalk, keyword rules and category lists.

Each can be Parquet or a .csv file exported from a spreadsheet.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull
from pyspark.sql.types import StructType

from crosswave.errors import InputError
from crosswave.functions.rules import CategoryLists, Rule, RuleBook, RuleSet
from crosswave.operators.columns import require_columns
from crosswave.operators.crosswalk import CODE, LINE, REQUIRED_SHEET_COLUMNS
from crosswave.operators.uploads import parse_sheet_lines, with_dialect
from crosswave.runtime import collect_small
from crosswave.sources.uploads import read_uploads
from crosswave.storage import escape_glob_path, require_path_exists

RULES_SCHEMA = (
    "rule_set string, rule_order int, test_kind string, term string, also_term string, unless_term string, "
    "category string"
)
LISTS_SCHEMA = "list_name string, category string, display_order int"


def read_sheet(
    spark: SparkSession, path: str, required_columns: tuple[str, ...]
) -> DataFrame:
    """Read a CSV sheet as string columns plus ``line_no``, using ``required_columns`` to detect its dialect."""
    dialect_df = with_dialect(
        read_uploads(spark, escape_glob_path(path)), required_columns
    )
    lines = parse_sheet_lines(dialect_df)
    header = lines.where(col(LINE) == 0).first()
    if header is None:
        if not dialect_df.where(col("status") == "zip").isEmpty():
            raise InputError(f"{path} is a workbook or an archive; export it as CSV")
        raise InputError(
            f"no encoding and separator gives {path} the columns {', '.join(required_columns)}"
        )
    positions = {
        name: header.cells.index(name) for name in header.cells if name and name != LINE
    }
    columns = [
        get("cells", position).alias(name) for name, position in positions.items()
    ]
    return lines.where(col(LINE) > 0).select(LINE, *columns)


def _is_csv(path: str) -> bool:
    return path.lower().endswith(".csv")


def read_crosswalk(spark: SparkSession, path: str) -> DataFrame:
    """Read the crosswalk rows with a non-null code. Raise if there are none or a required column is missing."""
    require_path_exists(spark, path, "crosswalk")
    sheet = (
        read_sheet(spark, path, REQUIRED_SHEET_COLUMNS)
        if _is_csv(path)
        else spark.read.parquet(path)
    )
    crosswalk = require_columns(
        sheet, [LINE, *REQUIRED_SHEET_COLUMNS], "the crosswalk"
    ).where(isnotnull(CODE))
    if crosswalk.isEmpty():
        raise InputError(f"the crosswalk has no lines: {path}")
    return crosswalk


def _read_settings(
    spark: SparkSession, path: str, schema: str, description: str
) -> list:
    require_path_exists(spark, path, description)
    if not _is_csv(path):
        return collect_small(spark.read.schema(schema).parquet(path), description)
    fields = StructType.fromDDL(schema)
    sheet = read_sheet(spark, path, tuple(fields.names))
    return collect_small(
        sheet.select(*[col(field.name).cast(field.dataType) for field in fields]),
        description,
    )


def read_rules(spark: SparkSession, path: str) -> RuleBook:
    """Read the keyword rules, grouped by rule set and sorted by rule order. A null term becomes an empty string."""
    rule_sets = defaultdict(list)
    for row in sorted(
        _read_settings(spark, path, RULES_SCHEMA, "keyword rules"),
        key=lambda row: row.rule_order,
    ):
        rule_sets[row.rule_set].append(
            Rule(
                row.test_kind,
                row.term or "",
                row.category,
                row.also_term,
                row.unless_term,
            )
        )
    return RuleBook({name: RuleSet(rules) for name, rules in rule_sets.items()})


def read_lists(spark: SparkSession, path: str) -> CategoryLists:
    """Read the category lists used in reports."""
    return CategoryLists(_read_settings(spark, path, LISTS_SCHEMA, "category lists"))
