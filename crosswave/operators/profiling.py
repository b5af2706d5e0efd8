"""Data profiling for the raw editions: sizes, null counts, flag columns and duplicates.

Nulls and empty strings are treated as the same value, as in the source CSV files.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    get,
    isnotnull,
    lit,
    octet_length,
    row_number,
    shiftleft,
    when,
)

from crosswave.functions.cells import is_numeric_flag, read_flag
from crosswave.functions.headers import positional_name
from crosswave.functions.numbers import percent
from crosswave.functions.text import empty_as_null, is_non_blank
from crosswave.operators.columns import raw_column_name, raw_column_ordinals
from crosswave.operators.counting import sum_counts_where, count_combinations
from crosswave.operators.duplicates import cells_digest, deduplicate_by_key
from crosswave.operators.ranking import RANK
from crosswave.operators.wide import (
    CELL,
    CELLS,
    POSITION,
    RawEditions,
    Tables,
    cell_array,
    posexplode_cells,
    pack_rows,
)
from crosswave.questionnaire import RAW_EDITION, RAW_FILE
from crosswave.runtime import create_small_dataframe

MASK_BITS = 64


def _counts_by_ordinal(tables: Tables, counts_df: DataFrame) -> DataFrame:
    """Map counts from array position to column ``ordinal``, filling in zeros for the columns of an empty edition."""
    positions = [
        (year, *pair)
        for year, df in tables.items()
        for pair in enumerate(raw_column_ordinals(df))
    ]
    columns_df = create_small_dataframe(
        counts_df.sparkSession,
        positions,
        f"{RAW_EDITION} int, {POSITION} int, ordinal int",
    )
    return (
        columns_df.join(counts_df, [RAW_EDITION, POSITION], "left")
        .drop(POSITION)
        .fillna(0)
    )


def count_empty_cells(tables: Tables) -> DataFrame:
    """Count total ``rows`` and null or empty values (``null_count``) per edition and column."""
    cells_df = pack_rows(tables).select(RAW_EDITION, posexplode_cells())
    row_count = count("*")
    counts_df = cells_df.groupBy(RAW_EDITION, POSITION).agg(
        row_count.alias("rows"),
        (row_count - count_if(octet_length(CELL) > 0)).alias("null_count"),
    )
    return _counts_by_ordinal(tables, counts_df)


def rank_columns_by_nulls(raw_editions: RawEditions, top_n: int = 10) -> DataFrame:
    """Return each edition's columns with their headers, ranked by descending null count."""
    null_count_window = Window.partitionBy(RAW_EDITION).orderBy(
        desc("null_count"), "ordinal"
    )
    ranked_df = (
        count_empty_cells(raw_editions.tables)
        .join(raw_editions.headers, [RAW_EDITION, "ordinal"], "left")
        .select(
            RAW_EDITION,
            "ordinal",
            "header_text",
            "null_count",
            percent("null_count", "rows", 1).alias("null_percent"),
            row_number().over(null_count_window).alias(RANK),
        )
    )
    return ranked_df.withColumn("top_ten", col(RANK) <= top_n)


def _hash_rows(tables: Tables, *extra_cols: Column) -> DataFrame:
    return pack_rows(tables).select(
        RAW_EDITION, RAW_FILE, cells_digest(CELLS).alias("digest"), *extra_cols
    )


def _non_empty_bitmask(start: int) -> Column:
    """Build a bitmask over ``MASK_BITS`` cells from position ``start``, with a bit set for each non-empty cell."""

    def append_bit(mask: Column, cell: Column) -> Column:
        return shiftleft(mask, 1).bitwiseOR(
            when(octet_length(cell) > 0, 1).otherwise(0)
        )

    return aggregate(
        F.slice(CELLS, start + 1, MASK_BITS), lit(0).cast("bigint"), append_bit
    )


def profile_editions(tables: Tables) -> DataFrame:
    """Count rows, columns, files, exact duplicates, empty cells and empty columns per edition.

    Cells are scanned once, reducing each row to a digest and bitmasks of its non-empty cells.
    """
    column_counts = {year: len(raw_column_ordinals(df)) for year, df in tables.items()}
    masks = {
        f"filled_{start}": _non_empty_bitmask(start)
        for start in range(0, max(column_counts.values()) or 1, MASK_BITS)
    }
    hashed_df = _hash_rows(tables, *[mask.alias(name) for name, mask in masks.items()])
    counts_df = hashed_df.groupBy(RAW_EDITION).agg(
        count("*").alias("row_count"),
        countDistinct(RAW_FILE).alias("file_count"),
        countDistinct("digest").alias("distinct_rows"),
        F.sum(sum(map(bit_count, masks))).alias("filled_cells"),
        sum(bit_count(bit_or(name)) for name in masks).alias("filled_columns"),
    )
    editions_df = create_small_dataframe(
        hashed_df.sparkSession,
        column_counts.items(),
        f"{RAW_EDITION} int, column_count int",
    )
    return (
        editions_df.join(counts_df, RAW_EDITION, "left")
        .fillna(0)
        .select(
            RAW_EDITION,
            "row_count",
            "column_count",
            "file_count",
            (col("row_count") - col("distinct_rows")).alias("exact_duplicates"),
            (col("row_count") * col("column_count") - col("filled_cells")).alias(
                "null_cells"
            ),
            (col("column_count") - col("filled_columns")).alias("empty_columns"),
        )
    )


def classify_flag_columns(tables: Tables) -> DataFrame:
    """Classify each column as empty, numeric flag, spelled-out flag or other, based on all of its values."""
    value_counts_df = count_combinations(
        pack_rows(tables)
        .select(RAW_EDITION, posexplode_cells())
        .where(isnotnull(CELL)),
        RAW_EDITION,
        POSITION,
        CELL,
    )
    counts_df = value_counts_df.groupBy(RAW_EDITION, POSITION).agg(
        sum_counts_where(is_non_blank(CELL)).alias("filled"),
        sum_counts_where(is_numeric_flag(CELL)).alias("numeric_cells"),
        sum_counts_where(isnotnull(read_flag(CELL))).alias("flag_cells"),
    )
    non_blank_count = col("filled")
    classification = (
        when(non_blank_count == 0, "empty")
        .when(col("numeric_cells") == non_blank_count, "numeric_flag")
        .when(col("flag_cells") == non_blank_count, "spelled_flag")
        .otherwise("other")
    )
    return _counts_by_ordinal(tables, counts_df).select(
        RAW_EDITION,
        "ordinal",
        positional_name("ordinal").alias("bronze_column"),
        "filled",
        "numeric_cells",
        "flag_cells",
        classification.alias("verdict"),
    )


def find_duplicate_groups(tables: Tables) -> DataFrame:
    """Find groups of exact duplicate rows within each edition, shuffling digests instead of full rows."""
    hashed_df = _hash_rows(tables, empty_as_null(get(CELLS, 0)).alias("response_id"))
    group_cols = ["digest", RAW_EDITION, "response_id"]
    per_file_df = hashed_df.groupBy(*group_cols, RAW_FILE).count()
    groups_df = per_file_df.groupBy(*group_cols).agg(
        F.sum("count").alias("copies"),
        (F.sum("count") - 1).alias("removed"),
        count("*").alias("file_count"),
        F.min(RAW_FILE).alias("kept_file"),
    )
    return groups_df.where(col("copies") > 1).drop("digest")


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Drop exact duplicates from a raw edition, keeping the row whose source file name sorts first."""
    packed_df = df.select(RAW_FILE, cell_array(df).alias(CELLS))
    deduplicated_df = deduplicate_by_key(packed_df, [cells_digest(CELLS)], [RAW_FILE])
    cell_exprs = [
        f"{CELLS}[{position}] as {raw_column_name(ordinal)}"
        for position, ordinal in enumerate(raw_column_ordinals(df))
    ]
    return deduplicated_df.selectExpr(RAW_FILE, *cell_exprs)
