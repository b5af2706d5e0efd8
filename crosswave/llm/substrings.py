"""Exact removal of passages that an earlier document already has, with Burrows-Wheeler indexes of small shards.

A *window* is a string of the minimum length. Equal windows must meet in one shard, so each window picks an *anchor*
within itself by a rule that sees only its own bytes (the mod-minimizer of Groot Koerkamp and Pibiri, 2024).
Neighbouring windows mostly pick the same anchor, and travel together as a *segment*.

1. The anchors' hashes are sorted. A segment whose anchor is in no other document stays at home.
2. The other segments are sharded by anchor, and equal ones are sent only from their first document.
3. Each shard is indexed. Its classes of suffixes tell which windows occur in no earlier document.
4. All other windows of those segments are repeats, and the bytes that they cover are cut.

Hashes only choose where bytes are compared, so a collision costs time and never changes the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sha2,
    shiftright,
    sort_array,
    substring,
    transform,
    unhex,
    xxhash64,
)

from crosswave.errors import InputError
from crosswave.llm.batches import (
    Batches,
    as_bytes,
    iter_chunks,
    expand_ranges,
    concat_text_bytes,
    map_batches,
    run_starts,
)
from crosswave.llm.burrows_wheeler import prefix_classes
from crosswave.llm.frames import document_texts, store
from crosswave.runtime import broadcast_if_small
from crosswave.storage import Store, temporary_store

MIN_BYTES = 50
SHARD_BYTES = 1 << 18
SKEW_THRESHOLD_BYTES = 1 << 20
BLOCK_WINDOWS = 1 << 15
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A segment is one number: its start in the document, then 16 bits each for its anchor's offset and its windows.
FIELD_MASK = 0xFFFF


@dataclass(frozen=True)
class _AnchorScheme:
    """How windows of ``length`` bytes pick their anchors."""

    length: int

    @property
    def choices(self) -> int:
        """The number of offsets at which a window's anchor may start."""
        return (self.length - 6) // 2

    @property
    def anchor_bytes(self) -> int:
        """The length of an anchor."""
        return self.length - self.choices + 1

    def anchors(self, words: np.ndarray, windows: int) -> np.ndarray:
        """Where the anchor of each window starts: at its short string of least hash, modulo ``choices``."""
        span = 2 * self.choices
        positions = np.arange(windows + span - 1, dtype=np.uint64)
        short_strings = words[: len(positions)] << 8 * (span + 7 - self.length)
        least = (short_strings * HASH_MULTIPLIER >> 32 << 32) | positions
        covered = 1
        while covered < span:
            step = min(covered, span - covered)
            least = np.minimum(least[:-step], least[step:])
            covered = covered + step
        least = least.astype(np.int32)
        return least - np.int32(self.choices) * (
            least - np.arange(windows, dtype=np.int32) >= self.choices
        )

    def hashes(self, words: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each anchor."""
        hashes = np.zeros(len(anchors), np.uint64)
        for offset in [*range(0, self.anchor_bytes - 8, 8), self.anchor_bytes - 8]:
            hashes = (hashes ^ words[anchors + offset]) * HASH_MULTIPLIER
            hashes ^= hashes >> 29
        return hashes


def _iter_segment_blocks(
    texts: pa.Array, anchoring: _AnchorScheme
) -> Iterator[np.ndarray]:
    """Blocks of segments as three rows: the number of the text, the segment, and the hash of its anchor."""
    data, bounds = concat_text_bytes(texts)
    words = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    window_ends = bounds[1:] - anchoring.length + 1
    breaks = np.sort(np.concatenate([bounds, window_ends]))
    for first in range(0, window_ends[-1], BLOCK_WINDOWS):
        count = min(BLOCK_WINDOWS, window_ends[-1] - first)
        anchors = anchoring.anchors(words[first:], count)
        opens = np.append(True, anchors[1:] != anchors[:-1])
        opens[
            breaks[slice(*np.searchsorted(breaks, [first, first + count]))] - first
        ] = True
        starts = np.flatnonzero(opens)
        offsets = anchors[starts] - starts
        windows = np.diff(starts, append=count)
        starts += first
        numbers = np.searchsorted(bounds, starts, "right") - 1
        segments = (starts - bounds[numbers]) << 32 | offsets << 16 | windows
        hashes = anchoring.hashes(words, starts + offsets).view(np.int64)
        yield np.stack([numbers, segments, hashes]).compress(
            starts < window_ends[numbers], axis=1
        )


def _keyed_segments(batches: Batches, anchoring: _AnchorScheme) -> Iterator[tuple]:
    """All segments, with an even key from their anchor's hash.

    Where a chunk has an anchor in several documents, the segments between its first and its last are known to be
    shared. Each gets an odd key of its own, so that a frequent anchor reaches its task only twice per chunk.
    """
    for chunk in iter_chunks(batches, "text"):
        if blocks := list(_iter_segment_blocks(chunk["text"], anchoring)):
            numbers, segments, hashes = np.concatenate(blocks, axis=1)
            ids = chunk["doc_id"].to_numpy()[numbers]
            codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
            places = np.arange(len(codes))
            first = np.full(len(codes), len(codes))
            last = np.zeros(len(codes), np.int64)
            np.minimum.at(first, codes, places)
            np.maximum.at(last, codes, places)
            first, last = first[codes], last[codes]
            between = (first < places) & (places < last) & (ids[first] != ids[last])
            yield np.where(
                between, (ids << 24) + (segments >> 40 << 1) | 1, hashes & ~1
            ), ids, segments


def _filter_shared_anchors(batches: Batches) -> Iterator[tuple]:
    """Of segments sorted by key, those with an odd key or with the key of another document's segment."""
    undecided, known_key = [], 1
    for batch in batches:
        rows = pa.concat_batches([*undecided, batch])
        keys = rows["key"].to_numpy()
        ids = rows["doc_id"].to_numpy()
        starts = run_starts(keys)
        shared = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
        shared |= (keys[starts] & 1 == 1) | (keys[starts] == known_key)
        # The last key may go on in the next batch. Its rows wait only while they are all from one document.
        undecided, known_key = (
            ([], keys[-1]) if shared[-1] else ([rows[starts[-1] :]], known_key)
        )
        yield tuple(
            rows.filter(np.repeat(shared, np.diff(starts, append=len(keys)))).columns[
                1:
            ]
        )


def _find_candidate_segments(texts: DataFrame, anchoring: _AnchorScheme) -> DataFrame:
    """Each document's ``segments`` whose anchor another document has too."""
    # Sorted input gives a repeated task the same chunks, and so the same keys.
    ordered = texts.sortWithinPartitions("doc_id")
    keyed = map_batches(
        ordered, _keyed_segments, "key long, doc_id long, segment long", anchoring
    )
    by_key = keyed.repartition("key").sortWithinPartitions("key")
    shared = map_batches(by_key, _filter_shared_anchors, "doc_id long, segment long")
    return (
        shared.repartition("doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_list("segment")).alias("segments"))
    )


def _keep_first_document_rows(rows: DataFrame, content: str) -> DataFrame:
    """Of rows with equal content, those with the smallest id. Each task applies this before the shuffle as well."""
    rank = F.rank().over(Window.partitionBy(content).orderBy("doc_id"))
    return rows.withColumn("rank", rank).where("rank = 1").drop("rank")


def _unpack_segment_field(shift: int, mask: int = FIELD_MASK) -> Column:
    return shiftright("segment", shift).bitwiseAND(mask).cast("int")


def _deduplicate_segments(
    texts: DataFrame, candidates: DataFrame, anchoring: _AnchorScheme
) -> DataFrame:
    """Each distinct candidate's ``content`` and ``anchor`` hash, and its ``starts`` in its first document."""
    originals = _keep_first_document_rows(
        texts.select("doc_id", unhex(sha2("text", 256)).alias("digest")), "digest"
    )
    wanted = texts.join(
        candidates.join(originals.hint("merge"), "doc_id", "semi").hint("merge"),
        "doc_id",
    )
    start = _unpack_segment_field(32, -1)
    offset = _unpack_segment_field(16)
    windows = _unpack_segment_field(0)
    content = substring("text", start + 1, windows + anchoring.length - 1).alias(
        "content"
    )
    segments = wanted.withColumn("segment", explode("segments")).groupBy(
        content, "doc_id", offset.alias("offset")
    )
    distinct = _keep_first_document_rows(
        segments.agg(collect_list(start).alias("starts")), "content"
    )
    anchor = xxhash64(substring("content", col("offset") + 1, anchoring.anchor_bytes))
    return distinct.select("doc_id", "starts", "content", anchor.alias("anchor"))


def _partition_by_anchor(
    segments: DataFrame, length: int, crowded_bytes: int, scratch: Store
) -> DataFrame:
    """Segments sorted by anchor. Those of a crowded anchor are split into windows, each its own anchor."""
    sizes = segments.groupBy("anchor").agg(
        (F.sum(F.length("content")) > crowded_bytes).alias("crowded")
    )
    crowded = store(sizes.where("crowded").select("anchor"), scratch)
    crowded = broadcast_if_small(crowded, crowded.count())
    split = segments.join(crowded, "anchor", "semi")
    split = split.withColumn(
        "shift", explode(sequence(lit(0), F.length("content") - length))
    )
    window = substring("content", col("shift") + 1, length)
    starts = transform("starts", lambda start: start + col("shift"))
    windows = split.select("doc_id", starts.alias("starts"), window.alias("content"))
    windows = _keep_first_document_rows(windows, "content").withColumn(
        "anchor", xxhash64("content")
    )
    rows = segments.join(crowded, "anchor", "anti").unionByName(windows)
    return rows.repartition("anchor").sortWithinPartitions("anchor")


def _iter_shards(batches: Batches) -> Batches:
    """Segments sorted by anchor, in slices of about ``SHARD_BYTES`` that part no anchor."""
    held = []
    for chunk in iter_chunks(batches, "content", SHARD_BYTES):
        last_anchor = run_starts(chunk["anchor"].to_numpy())[-1]
        if last_anchor:
            yield pa.concat_batches([*held, chunk[:last_anchor]])
            held = []
        held.append(chunk[last_anchor:])
    if held:
        yield pa.concat_batches(held)


def _is_first_window(segments: pa.RecordBatch, length: int) -> np.ndarray:
    """For each window of each segment, whether its document has the smallest id in its class of suffixes."""
    data, bounds = concat_text_bytes(segments["content"])
    rows, positions = expand_ranges(bounds[:-1], bounds[1:] - length + 1)
    ids = segments["doc_id"].to_numpy()[rows]
    classes = prefix_classes(data, length)[positions]
    smallest = np.full(len(data) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, classes, ids)
    return smallest[classes] == ids


def _first_occurrences(batches: Batches, length: int) -> Iterator[tuple]:
    """The ranges of windows, as start and end in one number, that no document with a smaller id has."""
    for shard in _iter_shards(batches):
        _, bounds = concat_text_bytes(shard["content"])
        rows, positions = expand_ranges(bounds[:-1], bounds[1:] - length + 1)
        ids = shard["doc_id"].to_numpy()[rows]
        is_first = np.ones(len(rows), bool)
        # A segment that is left alone under its anchor has nothing to be compared with.
        same_anchor = np.diff(shard["anchor"].to_numpy()) == 0
        accompanied = np.append(same_anchor, False) | np.append(False, same_anchor)
        is_first[accompanied[rows]] = _is_first_window(
            shard.filter(accompanied), length
        )
        firsts = np.flatnonzero(is_first)
        opens = run_starts(positions[firsts] - np.arange(len(firsts)))
        heads = firsts[opens]
        sizes = np.diff(opens, append=len(firsts))
        # Each run of first windows lies wherever its document has the segment.
        places = shard["starts"].take(rows[heads])
        runs = pc.list_parent_indices(places).to_numpy()
        starts = (
            places.flatten().to_numpy() + (positions[heads] - bounds[rows[heads]])[runs]
        )
        yield ids[heads][runs], starts << 32 | starts + sizes[runs]


def _removed_spans(segments: np.ndarray, firsts: np.ndarray, length: int) -> list[int]:
    """The alternating starts and ends of the bytes under those windows of ``segments`` that aren't ``firsts``."""
    starts = segments >> 32
    edges = np.concatenate(
        [starts, starts + (segments & FIELD_MASK), firsts >> 32, firsts & 0xFFFFFFFF]
    )
    # The first occurrences lie within the segments, so what is left has its edges where an odd number coincide.
    edges, counts = np.unique(edges, return_counts=True)
    edges = edges[counts & 1 == 1]
    edges[1::2] += length - 1
    apart = np.ones(len(edges), bool)
    apart[1:-1] = np.repeat(edges[1:-1:2] < edges[2::2], 2)
    return edges[apart].tolist()


def _remove_spans(batches: Batches, length: int) -> Iterator[tuple]:
    for chunk in iter_chunks(batches, "text"):
        texts = as_bytes(chunk["text"]).to_pylist()
        spans = []
        kept = []
        for text, segments, firsts in zip(texts, chunk["segments"], chunk["firsts"]):
            edges = []
            if segments.is_valid:
                edges = _removed_spans(
                    segments.values.to_numpy(), firsts.values.to_numpy(), length
                )
            spans.append(list(zip(edges[::2], edges[1::2])))
            kept.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *edges[1::2]], [*edges[::2], None])
                )
            )
        yield chunk["doc_id"], list(map(len, texts)), spans, kept


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    crowded_bytes: int = SKEW_THRESHOLD_BYTES,
) -> DataFrame:
    """Cut every byte under a string of ``min_bytes`` that also starts in a document with a smaller id.

    Returns ``doc_id``, the ``n_bytes`` of its UTF-8 text, the maximal removed ``spans`` as half-open byte ranges,
    and the ``kept`` bytes, which may hold part of a character at a cut. Strings are judged on the input and never
    cross documents. Repeats within one document stay, and so do shorter texts; a null text keeps no bytes.

    ``crowded_bytes`` bounds the segments of one anchor that are indexed together, and doesn't change the result.

    Rows without an id are left out, a repeated id counts once with its smallest text, other columns are ignored,
    and an empty table gives no rows.
    """
    if not 8 <= min_bytes <= FIELD_MASK:
        raise InputError(f"the minimum length must be between 8 and {FIELD_MASK} bytes")
    anchoring = _AnchorScheme(min_bytes)
    texts = document_texts(docs).withColumn("text", col("text").cast("binary"))
    with temporary_store(docs.sparkSession) as scratch:
        candidates = store(_find_candidate_segments(texts, anchoring), scratch)
        segments = store(
            _deduplicate_segments(texts, candidates, anchoring), scratch, "zstd"
        )
        shards = _partition_by_anchor(segments, min_bytes, crowded_bytes, scratch)
        firsts = map_batches(
            shards, _first_occurrences, "doc_id long, range long", min_bytes
        )
        firsts = (
            firsts.repartition("doc_id")
            .groupBy("doc_id")
            .agg(collect_list("range").alias("firsts"))
        )
        marks = candidates.join(firsts.hint("merge"), "doc_id", "left")
        marks = store(marks.withColumn("firsts", coalesce("firsts", array())))
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        texts.join(marks.hint("merge"), "doc_id", "left"),
        _remove_spans,
        schema,
        min_bytes,
    )
