"""Benchmark decontamination with a broadcast hash set of test n-grams, using only DataFrame functions.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each sliding window of a
document's words is hashed and looked up map-side, and hash matches are verified against the benchmark's words.
Only the matches and one row per document are shuffled.
"""

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from crosswave.llm.frames import (
    document_texts,
    deduplicate_by_id,
    unique_column_name,
    store,
)
from crosswave.runtime import broadcast_if_small
from crosswave.storage import temporary_store

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 256 << 20
# Hash table overhead per window and per item ID, excluding their text.
ENTRY_BYTES = 64
# Non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def _extract_words(text: Column) -> Column:
    # For ASCII-only text, lower() is equivalent to translate() and much faster.
    is_ascii = octet_length(text) == length(text)
    lowered = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowered, lit(f"[^{SEPARATORS}]+"), 0)


def _hash_words(words_col: str) -> Column:
    """Hash each word. Window keys are built from these hashes, so overlapping windows don't reread the word."""
    return transform(words_col, lambda word: xxhash64(word))


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window with its hash ``key``, its ``size`` in words and the IDs of items containing it."""
    items = benchmark.select(
        col("item_id").cast("string"),
        _extract_words(col("text").cast("string")).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window = explode(
        transform(starts, lambda start: F.slice("words", start, window_words))
    )
    windows = items.where(size("words") > 0).select("item_id", window.alias("window"))
    key = xxhash64(_hash_words("window")).alias("key")
    ngram = array_join("window", " ").alias("ngram")
    return windows.groupBy(key, ngram, size("window").alias("size")).agg(
        collect_set("item_id").alias("item_ids")
    )


def _match_windows(
    texts: DataFrame, windows: DataFrame, window_sizes: list[int]
) -> DataFrame:
    """Return one row per verified match with its word positions, keeping at least one row per document."""
    words_df = texts.select(
        "doc_id", _extract_words(col("text")).alias("words")
    ).withColumn("hashes", _hash_words("words"))
    last_start = greatest(size("words") - min(window_sizes), lit(0))
    doc_windows = words_df.withColumn(
        "start", explode_outer(sequence(lit(0), last_start))
    )
    doc_windows = doc_windows.withColumn("length", explode_outer(lit(window_sizes)))
    window, hashes = (
        F.slice(name, col("start") + 1, col("length")) for name in ("words", "hashes")
    )
    joined_df = doc_windows.join(
        broadcast(windows), xxhash64(hashes) == col("key"), "left"
    )
    is_match = col("key").isNotNull() & (array_join(window, " ") == col("ngram"))
    return joined_df.where(is_match | (col("start") == 0)).select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        when(is_match, sequence("start", col("start") + col("size") - 1)).alias(
            "positions"
        ),
        when(is_match, col("item_ids")).alias("item_ids"),
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into half-open ranges."""
    starts = F.filter(
        positions, lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's benchmark overlap: ``n_words``, ``n_hit`` (matched words), ``spans`` and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive words of an item, or
    the whole item if it is shorter; items with no words have no windows. ``spans`` are the maximal half-open ranges
    of matched words, and ``item_ids`` are the distinct IDs of matching items, as sorted strings. Items with a null ID
    still produce matches but aren't listed. Null text is treated as empty.

    The size of the window set is estimated before broadcasting. If it exceeds ``max_broadcast_bytes``, it is
    hash-partitioned into subsets that fit, and the corpus is scanned once per subset.

    Documents with a null ID are dropped, duplicate IDs keep the minimum text value, extra columns are ignored,
    and empty input returns no rows.
    """
    texts = document_texts(docs)
    with temporary_store(docs.sparkSession) as temp_store:
        windows = store(_benchmark_windows(benchmark, window_words), temp_store)
        entry_bytes = (
            octet_length(concat_ws("", "ngram", "item_ids"))
            + (size("item_ids") + 1) * ENTRY_BYTES
        )
        total_bytes, window_sizes = windows.agg(
            F.sum(entry_bytes), collect_set("size")
        ).first()
        num_passes = math.ceil((total_bytes or 1) / max_broadcast_bytes)
        subsets = [
            windows.where(pmod("key", lit(num_passes)) == i) for i in range(num_passes)
        ]
        match_dfs = [
            store(_match_windows(texts, subset, window_sizes or [window_words]))
            for subset in subsets
        ]
    matches = reduce(DataFrame.union, match_dfs).groupBy("doc_id", "n_words")
    matches = matches.agg(
        _sorted_union(collect_list("positions")).alias("positions"),
        _sorted_union(collect_set("item_ids")).alias("item_ids"),
    )
    n_hit = size("positions").cast("long").alias("n_hit")
    return matches.select(
        "doc_id",
        "n_words",
        n_hit,
        _positions_to_spans(col("positions")).alias("spans"),
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window and return the rest unchanged."""
    contaminated = store(
        find_contamination(docs, benchmark, window_words)
        .where("n_hit > 0")
        .select("doc_id")
    )
    clean_docs = deduplicate_by_id(docs).join(
        broadcast_if_small(contaminated, contaminated.count()), "doc_id", "anti"
    )
    return clean_docs.to(docs.schema)


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each contaminated span, first word through last, from ``text``. Clean documents are returned unchanged."""
    spans_col = unique_column_name(docs, "spans")
    tokens_col = unique_column_name(docs, "pieces")
    matches = find_contamination(docs, benchmark, window_words).where("n_hit > 0")
    df = deduplicate_by_id(docs).join(
        matches.select("doc_id", col("spans").alias(spans_col)), "doc_id", "left"
    )
    tokens = regexp_extract_all("text", lit(f"[^{SEPARATORS}]+|[{SEPARATORS}]+"), 0)
    df = df.withColumn(tokens_col, when(col(spans_col).isNotNull(), tokens))
    # Words and separators alternate, so word i is token 2i, or 2i + 1 if the text starts with a separator.
    offset = get(tokens_col, 0).rlike(f"^[{SEPARATORS}]").cast("int")
    starts = array_prepend(
        transform(spans_col, lambda span: 2 * span["end"] - 1 + offset), 0
    )
    ends = array_append(
        transform(spans_col, lambda span: 2 * span["start"] + offset), size(tokens_col)
    )
    clean_tokens = flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(tokens_col, start + 1, end - start)
        )
    )
    return df.withColumn("text", coalesce(array_join(clean_tokens, ""), "text")).to(
        docs.schema
    )
