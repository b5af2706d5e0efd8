"""Parse CSV content stored in a column, for upload directories where each small file has its own header.

Records end in LF or CRLF, and empty lines are skipped. A cell that starts with a double quote may contain
separators, line breaks and doubled quotes. All patterns use possessive quantifiers, so they run in linear time
and cannot overflow the stack on long cells.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    decode,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

from crosswave.functions.expressions import ColumnOrName, as_column
from crosswave.functions.text import empty_as_null

_QUOTED = r'"(?:[^"]++|"")*+"'


def _cell_pattern(separator: str) -> str:
    return rf"(?:{_QUOTED})?+(?:[^{separator}\r\n]++|\r(?!\n))*+"


def decode_utf8(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8 and strip any leading byte order mark. Invalid bytes become replacement characters."""
    return regexp_replace(
        make_valid_utf8(as_column(content).cast("string")), "\\A\ufeff", ""
    )


def decode_latin1(content: ColumnOrName) -> Column:
    """Decode bytes as Latin-1, which accepts any byte sequence."""
    return decode(content, "ISO-8859-1")


def _record_pattern(separator: str) -> str:
    cell = _cell_pattern(separator)
    return rf"(?!\r?\n|\z){cell}(?:[{separator}]{cell})*+"


def records(text: ColumnOrName, separator: str = ",") -> Column:
    """Split CSV text into raw records, including the header."""
    return regexp_extract_all(text, lit(_record_pattern(separator)), 0)


def extract_header_record(text: ColumnOrName, separator: str = ",") -> Column:
    """Return the header record, or an empty string if there are no records."""
    return regexp_extract(text, _record_pattern(separator), 0)


def split_raw_cells(record: ColumnOrName, separator: str = ",") -> Column:
    """Split a record into cells, preserving their quotes."""
    pattern = lit(f"[{separator}]({_cell_pattern(separator)})")
    return regexp_extract_all(concat(lit(separator), record), pattern, 1)


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    return empty_as_null(when(is_quoted, unquoted).otherwise(cell))


def cells(record: ColumnOrName, separator: str = ",") -> Column:
    """Parse a record into cell values. Only quoting is removed, and empty cells become null."""
    return transform(split_raw_cells(record, separator), _unquote)
