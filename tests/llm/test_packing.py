"""Tests for sequence packing with the minimum bin slack heuristic."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32

from crosswave.llm.packing import (
    Piece,
    PendingPieces,
    solve_subset_sum,
    pack_documents,
    padded_sequences,
)
from crosswave.llm.queries import packed_pieces
from tests.llm.brute_force import encode_text
from tests.llm.corpus import documents, prose, make_documents_with_bad_ids
from tests.support import rows, read_table_rows


def assert_valid_packing(pieces, texts, capacity):
    """Assert that each token is in exactly one piece and sequences have no gaps. Return the overall fill ratio."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert by_document.keys() == texts.keys()
    for doc_id, doc_pieces in by_document.items():
        ids = np.array(encode_text(texts[doc_id], 1), "<u4")
        assert [*(piece.start for piece in doc_pieces), len(ids)] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]
        for piece in doc_pieces:
            assert (piece.doc_tokens, piece.ids_crc32) == (
                len(ids),
                zlib.crc32(ids[piece.start :][: piece.length]),
            )
    total_tokens = 0
    for offsets, lengths in (zip(*sorted(spans)) for spans in by_sequence.values()):
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= capacity
        total_tokens += sum(lengths)
    return total_tokens / capacity / len(by_sequence)


def pack_lengths(lengths, max_slack):
    pending = PendingPieces()
    for doc_id, length in enumerate(lengths):
        pending.add(Piece(doc_id, length, 0, np.arange(length)))
    return [
        [len(piece.ids) for piece in window]
        for window in pending.windows(10, max_slack)
    ]


def test_query_packs_all_tokens_with_little_padding(spark, larger_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(larger_dir, "documents")
    }
    assert assert_valid_packing(packed_pieces(spark, larger_dir), texts, 2048) > 0.995


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 80))
def test_subset_sum_matches_brute_force(lengths, capacity):
    length_counts = Counter(lengths)
    selected = solve_subset_sum(
        sorted(length_counts),
        {length: range(count) for length, count in length_counts.items()},
        capacity,
    )
    sums = [
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    ]
    assert selected <= length_counts
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_fills_windows_exactly_where_first_fit_decreasing_needs_extra_window():
    assert pack_lengths([5, 4, 3, 3, 3, 2], max_slack=0) == [[5, 3, 2], [4, 3, 3]]


def test_splits_piece_only_when_no_subset_meets_max_slack():
    assert pack_lengths([7, 7, 7, 9], max_slack=0.3) == [[9], [7], [7], [7]]
    assert pack_lengths([7, 7, 7, 9], max_slack=0.1) == [[9], [7, 3], [7, 3], [1]]


def test_packing_of_edge_case_documents_is_independent_of_partitioning(spark):
    texts = {n: prose(n % 20, n % 7) for n in range(60)} | {
        60: None,
        61: " a" * 63,
        62: prose(1, 30_000),
    }
    pieces = pack_documents(
        make_documents_with_bad_ids(spark, texts), capacity=64, pool_documents=25
    )
    assert_valid_packing(pieces.withColumn("ids_crc32", crc32("ids")), texts, 64)
    assert rows(pieces) == rows(
        pack_documents(documents(spark, texts, 1), capacity=64, pool_documents=25)
    )
    assert pack_documents(documents(spark, {})).isEmpty()


def test_duplicates_just_over_half_capacity_still_fill_sequences(spark):
    texts = dict.fromkeys(range(300), " a" * 34)
    pieces = pack_documents(documents(spark, texts), capacity=64).withColumn(
        "ids_crc32", crc32("ids")
    )
    assert assert_valid_packing(pieces, texts, 64) > 0.99


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = pack_documents(
        documents(spark, {1: " a" * 4, 2: "", 3: " b" * 3}), capacity=8, max_slack=1
    )
    padded = padded_sequences(pieces, capacity=8, pad_id=9).collect()
    sequences = {
        tuple(row.doc_ids): np.frombuffer(row.ids, "<u4").tolist() for row in padded
    }
    assert sequences == {
        (1, 2): [*encode_text(" a" * 4, 1), 1, 9, 9],
        (3,): encode_text(" b" * 3, 1),
    }
