"""Near-duplicate embedding detection using multiprobe cross-polytope LSH and cosine similarity verification.

Identical vectors are deduplicated first. Each distinct vector is assigned to one shard per hash table, and oversized
shards are split into parts that are compared pairwise. A pair is counted only in the first table where it collides,
which any task can determine from the two vectors. Tasks therefore return a link count and a component representative
per vector instead of a list of pairs.

Larger corpora need more tables. They are processed in waves of a few tables each to limit shuffle disk usage.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from crosswave.errors import InputError
from crosswave.llm.batches import Batches, map_batches, run_starts
from crosswave.llm.cross_polytope import Hasher, is_candidate_pair, probes_home_bucket
from crosswave.llm.frames import (
    GROUP_ROWS,
    salted_join,
    deduplicate_by_id,
    store,
    aggregate_by_key,
    split_shards,
)
from crosswave.llm.links import UnionFind, with_component_ids
from crosswave.storage import Store, temporary_store

MIN_COSINE = 0.95
MISS_RATE = 0.001
PART_VECTORS = 8192
PART_COMPONENTS = 1 << 22
BATCH_PAIRS = 1 << 19
TABLES_PER_PASS = 2
SHARD_KEY = ("length", "table", "shard")


def _vector_digest(embedding: Column) -> Column:
    """Return a SHA-256 digest for exact deduplication, or null unless the vector is finite and nonzero."""
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists(embedding, lambda value: value != 0)
    return when(is_valid, unhex(sha2(embedding.cast("string"), 256)))


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each row by a power of two to avoid overflow."""
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _with_cells(batches: Batches, hasher: Hasher) -> Iterator[tuple]:
    for batch in batches:
        for length in batch["length"].unique():
            rows = batch.filter(pc.equal(batch["length"], length))
            vectors = _to_scaled_matrix(rows["embedding"])
            cells = np.stack(
                [hasher.cells(vectors, table) for table in range(hasher.tables)], axis=1
            )
            yield *rows.columns, cells.tolist()


def _iter_candidate_buckets(
    probes: np.ndarray, queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple]:
    """Yield the query and target row indices of each bucket where a query collides with another row."""
    targets = targets[np.argsort(probes[targets, 0])]
    starts = run_starts(probes[targets, 0])
    ends = np.append(starts[1:], len(targets))[: len(starts)]
    probe_keys = probes[queries].ravel()
    order = np.argsort(probe_keys)
    probe_rows, probe_keys = queries[order // probes.shape[1]], probe_keys[order]
    probe_starts, probe_ends = (
        np.searchsorted(probe_keys, probes[targets[starts], 0], side)
        for side in ("left", "right")
    )
    pair_counts = (probe_ends - probe_starts) * (ends - starts) - np.isin(
        targets[starts], queries
    )
    for bucket in np.flatnonzero(pair_counts):
        yield probe_rows[probe_starts[bucket] : probe_ends[bucket]], targets[
            starts[bucket] : ends[bucket]
        ]


def _verified_pairs(
    vectors: np.ndarray, buckets: Iterator[tuple], min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield bounded batches of (query, target) row pairs that share a bucket and meet the cosine threshold."""
    norms = np.linalg.norm(vectors, axis=1)
    matches = []
    match_count = 0
    for bucket_queries, targets in buckets:
        step = max(1, BATCH_PAIRS // len(targets))
        target_matrix = vectors[targets].T
        for start in range(0, len(bucket_queries), step):
            queries = bucket_queries[start : start + step]
            cosines = (
                vectors[queries]
                @ target_matrix
                / (norms[queries, None] * norms[targets])
            )
            rows, columns = np.nonzero(
                (cosines >= min_cosine) & (queries[:, None] != targets)
            )
            if len(rows):
                matches.append((queries[rows], targets[columns]))
                match_count += len(rows)
            if match_count >= BATCH_PAIRS:
                yield np.concatenate(matches, axis=1)
                matches, match_count = [], 0
    if matches:
        yield np.concatenate(matches, axis=1)


def _drop_previously_compared_pairs(
    vectors: np.ndarray, pairs: np.ndarray, hasher: Hasher, table: int
) -> np.ndarray:
    for earlier_table in range(table):
        if not pairs.size:
            break
        is_paired = np.bincount(pairs.ravel(), minlength=len(vectors)) > 0
        compact_indices = np.cumsum(is_paired) - 1
        pairs = pairs[
            :,
            ~is_candidate_pair(
                hasher.probes(vectors[is_paired], earlier_table),
                *compact_indices[pairs],
            ),
        ]
    return pairs


def _compare_tile(tile: pa.Table, hasher: Hasher, min_cosine: float) -> pa.Table:
    """Compute link counts and component representatives within one part of a shard, or between two of its parts."""
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    nodes, copies, parts = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    vectors = _to_scaled_matrix(tile["embedding"])
    probes = hasher.probes(vectors, table)
    components = UnionFind(nodes)
    link_counts = np.zeros(len(nodes), np.int64)
    for query_part, target_part in {(low, high), (high, low)}:
        buckets = _iter_candidate_buckets(
            probes,
            np.flatnonzero(parts == query_part),
            np.flatnonzero(parts == target_part),
        )
        for pairs in _verified_pairs(vectors, buckets, min_cosine):
            queries, targets = _drop_previously_compared_pairs(
                vectors, pairs, hasher, table
            )
            is_canonical = (queries < targets) | ~probes_home_bucket(
                probes, targets, queries
            )
            queries = queries[is_canonical]
            targets = targets[is_canonical]
            np.add.at(link_counts, queries, copies[targets])
            np.add.at(link_counts, targets, copies[queries])
            components.link(queries, targets)
    return pa.table(
        {"node": nodes, "leader": components.leaders(), "links": link_counts}
    ).filter(link_counts > 0)


def _build_tiles(
    vectors_df: DataFrame,
    hasher: Hasher,
    num_shards: int,
    capacity: int,
    scratch: Store,
) -> DataFrame:
    """Replicate each vector once per ``table`` and per (``low``, ``high``) pair of shard parts that includes it."""
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [*vectors_df.dtypes, ("cells", "array<long>")]
    )
    hashed_df = store(map_batches(vectors_df, _with_cells, schema, hasher), scratch)
    entries_df = hashed_df.select(
        *vectors_df.columns, posexplode("cells").alias("table", "cell")
    )
    entries_df = entries_df.withColumn(
        "shard", pmod(xxhash64("cell"), lit(num_shards))
    ).drop("cell")
    tiles_df = split_shards(entries_df, SHARD_KEY, "node", capacity, scratch)
    tiles_df = tiles_df.withColumn("other", explode(sequence(lit(0), col("parts") - 1)))
    tiles_df = tiles_df.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    )
    return tiles_df.drop("parts", "other")


def _find_similarity_edges(
    tiles_df: DataFrame,
    hasher: Hasher,
    min_cosine: float,
    wave_tables: int,
    scratch: Store,
) -> DataFrame:
    """Return each linked node's component ``leader`` per tile, and the count of ``links`` first found in that tile."""

    def process_wave(first_table: int) -> DataFrame:
        groups = tiles_df.where(
            col("table").between(first_table, first_table + wave_tables - 1)
        ).groupBy(*SHARD_KEY, "low", "high")
        schema = "node long, leader long, links long"
        return store(
            groups.applyInArrow(
                lambda tile: _compare_tile(tile, hasher, min_cosine), schema
            ),
            scratch,
        )

    return reduce(
        DataFrame.union, map(process_wave, range(0, hasher.tables, wave_tables))
    )


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    part_vectors: int = PART_VECTORS,
    seed: int = 0,
    wave_tables: int = TABLES_PER_PASS,
) -> DataFrame:
    """Return each vector's degree (``n_links``) and the smallest id in its connected component (``component_id``).

    Linked vectors have a cosine similarity of at least ``min_cosine`` in double precision. The number of hash tables
    is chosen so that, at any corpus size, a pair exactly at the threshold is missed with probability about
    ``miss_rate``. Vectors that are null, empty or zero, or that contain a null or non-finite value, have no links.
    Vectors of different lengths are never linked.

    ``wave_tables`` is the number of tables searched at once. Higher values use more disk and fewer jobs without
    changing the result.

    Rows with a null id are dropped, duplicate ids keep only their smallest vector, and other columns are ignored.
    Empty input produces an empty result.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise InputError("the cosine and the miss rate must lie between 0 and 1")
    if wave_tables < 1:
        raise InputError("a wave needs at least one table")
    vectors_df = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    metadata_cols = {
        "digest": _vector_digest(col("embedding")),
        "length": size("embedding"),
    }
    digests_df = store(vectors_df.withColumns(metadata_cols).drop("embedding"))
    valid_df = digests_df.where(col("digest").isNotNull())
    with temporary_store(embeddings.sparkSession) as scratch:
        nodes_df = store(
            aggregate_by_key(valid_df, "digest", "length", node=F.min("vec_id")),
            scratch,
        )
        num_nodes, min_length, max_length = nodes_df.agg(
            count("*"), F.min("length"), F.max("length")
        ).first()
        length_range = min_length or 1, max_length or 1
        capacity = max(1, min(part_vectors, PART_COMPONENTS // length_range[1]))
        num_shards = 4 * num_nodes // capacity + 1
        hasher = Hasher.tuned(num_shards, length_range, min_cosine, miss_rate, seed)
        distinct_df = nodes_df.select(
            "node", col(GROUP_ROWS).alias("copies"), "length"
        ).hint("merge")
        tiles_df = _build_tiles(
            distinct_df.join(vectors_df.toDF("node", "embedding"), "node"),
            hasher,
            num_shards,
            capacity,
            scratch,
        )
        links_df = _find_similarity_edges(
            tiles_df, hasher, min_cosine, wave_tables, scratch
        )
        components_df = with_component_ids(
            nodes_df.drop("length"), links_df.select("node", "leader"), scratch
        )
        components_df = components_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")).hint("merge"),
            "node",
            "left",
        )
        components_df = store(
            components_df.withColumn(
                "n_links", coalesce("links", lit(0)) + col(GROUP_ROWS) - 1
            )
        )
    clustered_df = salted_join(
        valid_df.drop("length"), components_df, "digest", "vec_id"
    ).select("vec_id", "n_links", "component_id")
    return clustered_df.union(
        digests_df.where(col("digest").isNull()).select(
            "vec_id", lit(0).cast("long"), "vec_id"
        )
    )
