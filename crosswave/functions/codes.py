"""Question codes: dot-separated segments, where 4.d.2 is an option of question 4.d in section 4."""

from pyspark.sql import Column
from pyspark.sql.functions import size, split, substring_index

from crosswave.functions.expressions import ColumnOrName, as_column

# The response id was a serial number (0) before it became a form token (0.a).
ID_CODES = ("0", "0.a")
SEND_TIME_CODE = "0.d"
AGE_CODE = "1.a"

# Three-segment codes that hold a category, such as the age band, rather than an option flag.
CATEGORY_SUBCODES = ("1.a.1", "1.i.1", "1.i.2", "1.k.1", "1.k.2", "4.a.1")

# Sections included in the analysis, and the residence and origin questions excluded from them.
ANALYSED_SECTIONS = ("0", "1", "2", "3", "4", "5", "6", "7", "8")
UNANALYSED_CODES = ("1.g", "1.h", "1.j", "1.k", "1.k.1", "1.k.2")


def section(code: ColumnOrName) -> Column:
    """Return the first segment of a question code."""
    return substring_index(code, ".", 1)


def is_subcode(code: ColumnOrName) -> Column:
    """Check whether the code has three or more segments."""
    return size(split(code, r"\.")) >= 3


def is_flag_code(code: ColumnOrName) -> Column:
    """Check whether the code is an option of a multi-select question."""
    return is_subcode(code) & ~as_column(code).isin(*CATEGORY_SUBCODES)


def is_analysed(code: ColumnOrName) -> Column:
    """Check whether the question is included in the silver table."""
    return section(code).isin(*ANALYSED_SECTIONS) & ~as_column(code).isin(
        *UNANALYSED_CODES
    )
