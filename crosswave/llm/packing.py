"""Pack documents into training sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

Each document first fills as many full sequences as it can. The remainders in a pool of documents are then packed one
sequence at a time: the longest is placed first, and a subset-sum over the other lengths selects the multiset that best
fills the free space. A remainder is split again only if this still leaves too much slack. Documents are assigned to
pools by hashing their id, so pools are small, evenly mixed and deterministic.
"""

from bisect import bisect_right, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping, Sized
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from crosswave.errors import InputError
from crosswave.llm.batches import Batches, iter_chunks, columns, map_batches
from crosswave.llm.frames import document_texts
from crosswave.llm.tokenising import get_encoder, read_tokenizer

SEQUENCE_CAPACITY = 2048
EOS_TOKEN_ID = 1
POOL_DOCUMENTS = 2048
MAX_SLACK = 0.01
TOKEN_ID_DTYPE = np.dtype("<u4")
OUTPUT_BATCH_SIZE = 512
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at ``start``."""

    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into two pieces after the first ``length`` tokens."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def solve_subset_sum(
    lengths: list[int], pieces_by_length: Mapping[int, Sized], capacity: int
) -> Counter:
    """Return the multiset of available piece lengths with the largest sum not exceeding ``capacity``.

    ``lengths`` must be the sorted keys of ``pieces_by_length``. Sums are tracked in a bitset, where bit s is set if
    sum s is reachable. Long pieces are tried first to save the short ones for the final sequences.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        history.append((length, reachable))
        for _ in range(min(len(pieces_by_length[length]), capacity // length)):
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected_lengths = Counter()
    for length, previous_reachable in reversed(history):
        while not previous_reachable >> total & 1:
            total -= length
            selected_lengths[length] += 1
    return selected_lengths


class PendingPieces:
    """Pieces not yet assigned to a sequence, queued by length."""

    def __init__(self):
        self._waiting = defaultdict(deque)
        self._lengths = []

    def add(self, piece: Piece) -> None:
        """Append a piece to the FIFO queue for its length."""
        if len(piece.ids) not in self._waiting:
            insort(self._lengths, len(piece.ids))
        self._waiting[len(piece.ids)].append(piece)

    def _take(self, length: int) -> Piece:
        piece = self._waiting[length].popleft()
        if not self._waiting[length]:
            del (
                self._waiting[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        return piece

    def windows(self, capacity: int, max_slack: float) -> Iterator[list[Piece]]:
        """Drain the queues into sequences. Only the last may have an unused fraction above ``max_slack``."""
        while self._lengths:
            sequence = [self._take(self._lengths[-1])]
            selected_lengths = solve_subset_sum(
                self._lengths, self._waiting, capacity - len(sequence[0].ids)
            )
            sequence += map(
                self._take, sorted(selected_lengths.elements(), reverse=True)
            )
            slack = capacity - sum(len(piece.ids) for piece in sequence)
            if slack > max_slack * capacity and self._lengths:
                head, tail = self._take(self._lengths[-1]).split(slack)
                sequence.append(head)
                self.add(tail)
            yield sequence


def _pack_pool(
    documents: Iterable[tuple], capacity: int, max_slack: float
) -> Iterator[list[Piece]]:
    """Pack a pool into sequences. Full sequences are yielded immediately, so only remainders are buffered."""
    remainders = PendingPieces()
    for _, doc_id, token_ids in documents:
        remainder = Piece(doc_id, len(token_ids), 0, token_ids)
        while len(remainder.ids) >= capacity:
            full_piece, remainder = remainder.split(capacity)
            yield [full_piece]
        if len(remainder.ids):
            remainders.add(remainder._replace(ids=remainder.ids.copy()))
    yield from remainders.windows(capacity, max_slack)


def _assign_piece_offsets(
    sequences: Iterable[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        offset = 0
        for doc_id, doc_tokens, start, token_ids in sequence:
            yield doc_id, start, len(
                token_ids
            ), doc_tokens, sequence_id, offset, token_ids.astype(
                TOKEN_ID_DTYPE, copy=False
            ).tobytes()
            offset += len(token_ids)


def _tokenise_documents(
    batches: Batches, tokenizer: Broadcast, end_id: int
) -> Iterator[tuple]:
    for chunk in iter_chunks(batches, "text"):
        token_ids = get_encoder(tokenizer.value).encode(chunk["text"], end_id)
        yield from zip(
            chunk["pool"].to_pylist(), chunk["doc_id"].to_pylist(), token_ids
        )


def _pack_partition(
    batches: Batches, tokenizer: Broadcast, end_id: int, capacity: int, max_slack: float
) -> Iterator[tuple]:
    for pool, documents in groupby(
        _tokenise_documents(batches, tokenizer, end_id), itemgetter(0)
    ):
        yield from columns(
            _assign_piece_offsets(
                _pack_pool(documents, capacity, max_slack), pool << 32
            ),
            OUTPUT_BATCH_SIZE,
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = EOS_TOKEN_ID,
    pool_documents: int = POOL_DOCUMENTS,
    max_slack: float = MAX_SLACK,
) -> DataFrame:
    """Tokenise the documents, append ``end_id`` to each, and pack them into sequences, returning one row per piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. Its ``ids`` are
    little-endian uint32 values, placed at ``offset`` in ``sequence_id``. Sequence ids are unique but not consecutive.
    Empty or null text produces only ``end_id``. Remainders of equal length are placed in document id order.

    Only the last sequence of a pool may have an unused fraction above ``max_slack``. At 1, remainders are never split.

    Rows with a null id are dropped, and duplicate ids are resolved by keeping the smallest text. Other columns are
    ignored. Empty input produces empty output.
    """
    if capacity < 1 or pool_documents < 1 or max_slack < 0:
        raise InputError(
            "capacity and pool size must be positive, and the slack not negative"
        )
    spark = docs.sparkSession
    texts = document_texts(docs)
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer_file))
    n_pools = texts.count() // pool_documents + 1
    n_partitions = min(n_pools, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Assign pools round-robin: with only a few pools per partition, hash partitioning would cause heavy skew.
    pooled_df = texts.withColumn("pool", pmod(xxhash64("doc_id"), lit(n_pools)))
    pooled_df = pooled_df.repartitionById(
        n_partitions, (col("pool") % n_partitions).cast("int")
    ).sortWithinPartitions("pool", "doc_id")
    return map_batches(
        pooled_df,
        _pack_partition,
        PIECES_SCHEMA,
        tokenizer,
        end_id,
        capacity,
        max_slack,
    )


def padded_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``.

    Sequences are padded to ``capacity``, except those whose length is a power of two, which form shorter batches.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        token_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        when(bit_count("n_tokens") == 1, token_ids).otherwise(padded_ids).alias("ids"),
    )
