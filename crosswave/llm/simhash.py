"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Identical fingerprints are deduplicated first, so exact copies add no search cost. A single tree of all fingerprints
would be large and prune poorly, so they are bucketed using the pigeonhole principle (Manku et al., WWW 2007): two
fingerprints within Hamming distance r differ in at most r of their blocks. Each bucket is indexed by a BK-tree, and
tasks build the trees in shards of bounded size. The search is exact.
"""

import math
import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from crosswave.errors import InputError
from crosswave.llm.batches import Batches, as_bytes, iter_chunks, map_batches, records
from crosswave.llm.bk_trees import BITS, Forest
from crosswave.llm.frames import (
    salted_join,
    document_texts,
    deduplicate_by_id,
    store,
    aggregate_by_key,
    split_shards,
)
from crosswave.llm.links import UnionFind, with_component_ids
from crosswave.storage import Store, temporary_store

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SHARD_NODES = 8192
TREE_NODES = 512
MAX_BROADCAST_BYTES = 16 << 20
PASSAGE_BYTES = 1 << 18
WHITESPACE_PATTERN = re.compile(rb"\s")


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles, processing the text in chunks to limit memory use."""
    words, start, is_short = [], 0, True
    while start < len(text):
        separator = WHITESPACE_PATTERN.search(text, start + PASSAGE_BYTES)
        end = separator.start() if separator else len(text)
        words += text[start:end].lower().split()
        if (num_shingles := len(words) - shingle_words + 1) > 0:
            shingles = map(
                b" ".join, zip(*[words[shift:] for shift in range(shingle_words)])
            )
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", num_shingles
            )
            words, is_short = words[num_shingles:], False
        start = end
    if words and is_short:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], "<u8")


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Iterator[tuple]:
    for chunk in iter_chunks(batches, "text"):
        bit_weights = np.zeros((chunk.num_rows, BITS), np.int64)
        for doc_weights, text in zip(bit_weights, as_bytes(chunk["text"]).to_pylist()):
            for hashes in _shingle_hashes(text, shingle_words):
                bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
                doc_weights += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
        yield chunk["doc_id"], np.packbits(bit_weights > 0).view("<i8")


def bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Larger inputs get more and wider masks, which keeps a tree of unrelated fingerprints near ``TREE_NODES`` nodes.
    """
    target_bits = math.log2(max(num_fingerprints / TREE_NODES, 1))
    num_matching = next(
        (n for n in (1, 2, 3) if BITS * n / (n + max_distance) >= target_bits), 4
    )
    num_blocks = num_matching + max_distance
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, num_blocks))
        for first_bit in range(num_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, num_matching)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_shard(entries: pa.Table) -> pa.Table:
    forest = Forest.build(
        *[entries[name].to_numpy() for name in ("node", "fingerprint", "bucket")]
    )
    return (
        entries.select(["shard", "part", "parts"])
        .slice(0, 1)
        .append_column("trees", [[forest.to_bytes()]])
    )


def _build_shard_trees(
    nodes: DataFrame, max_distance: int, shard_nodes: int, scratch: Store
) -> DataFrame:
    """Build one row of serialised ``trees`` per shard part. A skewed bucket has a tree in every part of its shard."""
    num_nodes = nodes.count()
    masks = bucket_masks(num_nodes, max_distance)
    buckets = array(
        *[xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks]
    )
    entries = nodes.select("node", "fingerprint", explode(buckets).alias("bucket"))
    entries = entries.withColumn(
        "shard", pmod("bucket", lit(2 * num_nodes * len(masks) // shard_nodes + 1))
    )
    parts = split_shards(entries, ["shard"], "node", shard_nodes, scratch).groupBy(
        "shard", "part"
    )
    return store(
        parts.applyInArrow(
            _build_shard, "shard long, part long, parts long, trees binary"
        ),
        scratch,
    )


def _search_shards(batches: Batches, max_distance: int) -> Iterator[tuple]:
    for row in records(batches, "trees"):
        probes, forest = map(Forest.from_bytes, row)
        ids = np.concatenate([probes.ids, forest.ids])
        components = UnionFind(ids)
        for probe, node in forest.search(
            probes.fingerprints, probes.buckets, max_distance
        ):
            components.link(probe, len(probes.ids) + node)
        roots = components.leaders()
        yield ids[ids != roots], roots[ids != roots]


def _find_similarity_edges(
    shards: DataFrame, max_distance: int, max_broadcast_bytes: int
) -> DataFrame:
    """Find edges by querying each part's fingerprints against its own trees and those of its shard's earlier parts."""
    earlier_parts = sequence(lit(0), "part")
    later_parts = sequence("part", col("parts") - 1)
    keys = ["shard", "probe_part", "tree_part"]
    probes = (
        shards.select("shard", "part", explode(earlier_parts), "trees")
        .toDF(*keys, "probes")
        .repartition(*keys)
    )
    trees = shards.select("shard", explode(later_parts), "part", "trees").toDF(
        *keys, "trees"
    )
    tree_bytes = (
        shards.agg(F.sum(length("trees") * (col("parts") - col("part")))).first()[0]
        or 0
    )
    trees = (
        broadcast(trees) if tree_bytes <= max_broadcast_bytes else trees.hint("merge")
    )
    search_pairs = probes.join(trees, keys).select("probes", "trees")
    return map_batches(
        search_pairs, _search_shards, "node long, leader long", max_distance
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_nodes: int = SHARD_NODES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's 64-bit ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace, and A-Z are lower-cased. A fingerprint bit is set if it is set in more than
    half of the shingles' XXH64 hashes, so a tie gives 0. A text shorter than a shingle counts as one shingle.
    A null text or one without words has fingerprint 0 and is clustered like any other. Two fingerprints share an
    edge if their Hamming distance is at most ``max_distance``.

    The shard trees are broadcast if their total size is at most ``max_broadcast_bytes``. Otherwise a sort-merge
    join shuffles them to the tasks that probe them. Neither this threshold nor ``shard_nodes`` affects the result.

    Rows with a null id are dropped, duplicate ids keep only their smallest text, and other columns are ignored.
    Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance <= BITS // 4:
        raise InputError(
            f"a shingle needs a word, and the distance must be between 0 and {BITS // 4} bits"
        )
    texts = document_texts(docs)
    fingerprints = store(
        map_batches(
            texts, _compute_fingerprints, "doc_id long, fingerprint long", shingle_words
        )
    )
    with temporary_store(docs.sparkSession) as scratch:
        nodes = store(
            aggregate_by_key(fingerprints, "fingerprint", node=F.min("doc_id")), scratch
        )
        edges = _find_similarity_edges(
            _build_shard_trees(nodes, max_distance, shard_nodes, scratch),
            max_distance,
            max_broadcast_bytes,
        )
        clusters = store(with_component_ids(nodes, edges, scratch))
    return salted_join(fingerprints, clusters, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the document with the smallest id in each ``cluster_by_simhash`` cluster, unchanged."""
    duplicates = (
        cluster_by_simhash(docs, shingle_words, max_distance)
        .where("doc_id != component_id")
        .select("doc_id")
    )
    return (
        deduplicate_by_id(docs)
        .join(duplicates.hint("merge"), "doc_id", "anti")
        .to(docs.schema)
    )
