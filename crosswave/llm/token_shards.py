"""Write and read binary token shards in training order.

Documents are sorted by id, each followed by an EOS token, and concatenated into one token stream that is split into
fixed-length sequences. A keyed Feistel permutation assigns each sequence its slot in the training order, and each
range of slots is one file of raw little-endian token ids. A trainer reads the files sequentially and can resume at
any slot with a single seek.

A complete output folder contains ``shard-NUMBER.bin``, the Parquet tables ``documents`` (each document's position in
the stream) and ``checksums``, and ``manifest.json``, which is written last.
"""

import json
import math
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    substring,
    when,
)
from tokenizers import Tokenizer

from crosswave.errors import InputError
from crosswave.llm.batches import (
    CHUNK_BYTES,
    Batches,
    iter_chunks,
    map_batches,
    records,
)
from crosswave.llm.feistel import Permutation
from crosswave.llm.frames import document_texts, store, write_table
from crosswave.llm.tokenising import get_encoder, read_tokenizer
from crosswave.runtime import broadcast_if_small
from crosswave.storage import (
    Store,
    commit_text,
    join_path,
    require_empty_folder,
    qualify_path,
    read_text,
    require_path_exists,
    temporary_store,
)
from crosswave.tasks import create_file, open_file

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 8192
EOS_TOKEN = "<|endoftext|>"
NUM_PASSES = 4
MANIFEST = "manifest.json"


@dataclass(frozen=True)
class ShardLayout:
    """Manifest metadata that a reader needs to locate any slot."""

    tokens: int
    sequence_tokens: int
    shard_sequences: int
    id_bytes: int
    end_id: int
    key: str

    @property
    def sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.tokens // self.sequence_tokens)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * self.id_bytes

    @property
    def order(self) -> Permutation:
        """The invertible mapping from a sequence's number in the stream to its slot."""
        return Permutation(self.sequences, self.key)


def shard_file_path(folder: str, shard: int) -> str:
    """Return the path of a shard file."""
    return join_path(folder, f"shard-{shard:08d}.bin")


def _int_div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _tokenise_partition(
    batches: Batches, tokenizer: Broadcast, end_id: int, id_bytes: int
) -> Iterator[tuple]:
    """Tokenise a sorted partition, identified by its first ``doc_id``, and track each document's offset within it."""
    first_doc_id, position = None, 0
    for chunk in iter_chunks(batches, "text"):
        first_doc_id = chunk["doc_id"][0] if first_doc_id is None else first_doc_id
        encoded_docs = get_encoder(tokenizer.value).encode(chunk["text"], end_id)
        lengths = np.array([len(ids) for ids in encoded_docs])
        ends = position + np.cumsum(lengths)
        packed = [ids.astype(f"<u{id_bytes}").tobytes() for ids in encoded_docs]
        yield chunk["doc_id"], pa.repeat(
            first_doc_id, len(packed)
        ), ends - lengths, lengths, packed
        position = ends[-1]


def _build_token_stream(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_bytes: int, scratch: Store
) -> DataFrame:
    """Return each document's token ``ids``, ``n_tokens`` and ``position`` in the stream."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    sorted_texts = (
        document_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    schema = "doc_id long, range long, position long, n_tokens long, ids binary"
    tokenised = store(
        map_batches(
            sorted_texts, _tokenise_partition, schema, tokenizer, end_id, id_bytes
        ),
        scratch,
        "zstd",
    )
    # There is one row per partition, so a running sum over an unpartitioned window is cheap.
    ranges = tokenised.groupBy("range").agg(F.sum("n_tokens").alias("size"))
    range_offset = F.sum("size").over(Window.orderBy("range")) - col("size")
    ranges = store(ranges.select("range", range_offset.alias("before")), scratch)
    with_offsets = tokenised.join(broadcast_if_small(ranges, ranges.count()), "range")
    return with_offsets.select(
        "doc_id", (col("before") + col("position")).alias("position"), "n_tokens", "ids"
    )


def with_sequence_numbers(documents: DataFrame, layout: ShardLayout) -> DataFrame:
    """Explode each document into one row per ``sequence`` it overlaps, based on its ``position`` and ``n_tokens``."""
    first = col("position")
    last = col("position") + col("n_tokens") - 1
    sequence_numbers = sequence(
        _int_div(first, layout.sequence_tokens), _int_div(last, layout.sequence_tokens)
    )
    return documents.withColumn("sequence", explode(sequence_numbers))


def _pieces(stream: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split documents at sequence boundaries, returning each piece's ``slot``, ``start`` in the stream and ``ids``."""

    @arrow_udf("long")
    def sequence_to_slot(sequences: pa.Array) -> pa.Array:
        return pa.array(layout.order.forward(sequences.to_numpy()))

    start = greatest("position", col("sequence") * layout.sequence_tokens)
    end = least(
        col("position") + col("n_tokens"),
        (col("sequence") + 1) * layout.sequence_tokens,
    )
    ids = substring(
        "ids",
        (start - col("position")) * layout.id_bytes + 1,
        (end - start) * layout.id_bytes,
    )
    padding = layout.end_id.to_bytes(layout.id_bytes, "little") * (
        -layout.tokens % layout.sequence_tokens
    )
    padded = when(end == layout.tokens, concat(ids, lit(padding))).otherwise(ids)
    pieces = with_sequence_numbers(stream, layout).select(
        "sequence", start.alias("start"), padded.alias("ids")
    )
    # Mark the UDF non-deterministic so that the optimiser doesn't duplicate it into filters on its result.
    return pieces.select(
        sequence_to_slot.asNondeterministic()("sequence").alias("slot"), "start", "ids"
    )


def _write_shards(batches: Batches, folder: str) -> Iterator[tuple]:
    for shard, pieces in groupby(records(batches, "ids"), itemgetter(0)):
        size = checksum = 0
        with create_file(shard_file_path(folder, shard)) as file:
            for _, ids in pieces:
                size, checksum = size + file.write(ids), zlib.crc32(ids, checksum)
        yield [shard], [size], [checksum]


def _write_shard_range(
    pieces: DataFrame, layout: ShardLayout, shards: range, folder: str
) -> None:
    """Write a range of shards. Slots are dense, so partition boundaries are computed rather than sampled."""
    num_partitions = min(
        len(shards), int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    shard = _int_div(col("slot"), layout.shard_sequences)
    partition_id = _int_div((shard - shards.start) * num_partitions, len(shards)).cast(
        "int"
    )
    partitioned = pieces.where(shard.between(shards[0], shards[-1])).repartitionById(
        num_partitions, partition_id
    )
    sorted_pieces = partitioned.sortWithinPartitions("slot", "start").select(
        shard.alias("shard"), "ids"
    )
    checksums = map_batches(
        sorted_pieces, _write_shards, "shard long, n_bytes long, crc32 long", folder
    )
    write_table(
        checksums, join_path(folder, "checksums", f"first_shard={shards.start}")
    )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    key: str,
    tokenizer_file: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
    end_token: str = EOS_TOKEN,
    waves: int = NUM_PASSES,
) -> ShardLayout:
    """Tokenise the documents and write them to a new ``folder`` in the training order determined by ``key``.

    Token ids take two bytes if the vocabulary fits, otherwise four. An empty or null text produces only the EOS id,
    which also pads the stream's last sequence. The same documents and key always give byte-identical output. Shards
    are written in up to ``waves`` passes, so that only a fraction of the tokens is shuffled at a time.

    Rows with a null id are dropped, duplicate ids keep only their smallest text, and other columns are ignored.
    Empty input writes a manifest and no shards.
    """
    spark = docs.sparkSession
    folder = require_empty_folder(spark, folder)
    tokenizer_json = read_tokenizer(spark, tokenizer_file)
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
    if end_token not in vocabulary:
        raise InputError(f"the tokenizer has no token {end_token}")
    end_id = vocabulary[end_token]
    id_bytes = 2 if max(vocabulary.values()) < 1 << 16 else 4
    with temporary_store(spark) as scratch:
        stream = _build_token_stream(docs, tokenizer_json, end_id, id_bytes, scratch)
        num_tokens = (
            write_table(stream.drop("ids"), join_path(folder, "documents"))
            .agg(F.sum("n_tokens"))
            .first()[0]
        )
        layout = ShardLayout(
            num_tokens or 0, sequence_tokens, shard_sequences, id_bytes, end_id, key
        )
        pieces = _pieces(stream, layout)
        shards_per_pass = math.ceil(layout.shards / waves) or 1
        for start in range(0, layout.shards, shards_per_pass):
            _write_shard_range(
                pieces,
                layout,
                range(layout.shards)[start : start + shards_per_pass],
                folder,
            )
    commit_text(
        spark, join_path(folder, MANIFEST), json.dumps(asdict(layout), indent=2)
    )
    return layout


def read_layout(spark: SparkSession, folder: str) -> ShardLayout:
    """Read a folder's manifest. Raises if it is missing, which means the shards are incomplete."""
    require_path_exists(
        spark, join_path(folder, MANIFEST), "the manifest of finished token shards"
    )
    return ShardLayout(**json.loads(read_text(spark, join_path(folder, MANIFEST))))


def _read_shards(
    batches: Batches, folder: str, layout: ShardLayout, first_slot: int
) -> Iterator[tuple]:
    stride = layout.stride
    slots_per_chunk = CHUNK_BYTES // layout.stride + 1
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        shard_start = shard * layout.shard_sequences
        slots = np.arange(
            max(shard_start, first_slot),
            min(shard_start + layout.shard_sequences, layout.sequences),
        )
        with open_file(shard_file_path(folder, shard)) as file:
            if (
                file.size()
                != min(layout.shard_sequences, layout.sequences - shard_start) * stride
            ):
                raise InputError(
                    f"{shard_file_path(folder, shard)} doesn't have the size that the manifest implies"
                )
            for start in range(0, len(slots), slots_per_chunk):
                chunk_slots = slots[start : start + slots_per_chunk]
                offsets = (chunk_slots - shard_start) * stride
                data = file.read_at(len(chunk_slots) * stride, offsets[0])
                ids = [
                    data[offset : offset + stride]
                    for offset in range(0, len(data), stride)
                ]
                yield chunk_slots, layout.order.backward(chunk_slots), np.full(
                    len(chunk_slots), shard
                ), offsets, ids


def read_token_shards(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Read sequences from ``first_slot`` onwards as ``slot``, ``sequence``, ``shard``, ``byte_offset`` and ``ids``."""
    layout = read_layout(spark, folder)
    shards = range(first_slot // layout.shard_sequences, layout.shards)
    num_partitions = max(
        1, min(len(shards), int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    schema = "slot long, sequence long, shard long, byte_offset long, ids binary"
    shard_ids = spark.range(
        shards.start, max(shards.start, shards.stop), numPartitions=num_partitions
    )
    return map_batches(
        shard_ids, _read_shards, schema, qualify_path(spark, folder), layout, first_slot
    )
