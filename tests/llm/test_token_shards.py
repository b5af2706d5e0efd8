"""Tests for the keyed permutation and for writing and reading training token shards."""

import zlib

import numpy as np
import pytest

from crosswave.errors import InputError
from crosswave.llm.feistel import Permutation
from crosswave.llm.queries import training_order
from crosswave.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.brute_force import encode_text
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    make_documents_with_bad_ids,
)
from tests.support import read_table_rows

END_ID = 50256
TEXTS = {n * 3 - 20: prose(n, n) for n in range(40)} | {500: None, 501: prose(0, 5000)}
SMALL_SHARD_SETTINGS = {"sequence_tokens": 32, "shard_sequences": 100}


def build_expected_sequences(texts, length):
    stream = [
        token
        for doc_id in sorted(texts)
        for token in encode_text(texts[doc_id], END_ID)
    ]
    return np.array(stream + [END_ID] * (-len(stream) % length), "<u2").reshape(
        -1, length
    )


def read_shard_bytes(shard_dir):
    return [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("token shards")
    return shard_dir, write_token_shards(
        make_documents_with_bad_ids(spark, TEXTS),
        str(shard_dir),
        "key",
        **SMALL_SHARD_SETTINGS
    )


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_permutation_is_pseudorandom_key_dependent_and_needs_no_lookup_table():
    indices = np.arange(5000)
    slots = Permutation(5000, "one").forward(indices)
    assert (
        abs(
            np.corrcoef([indices, slots, Permutation(5000, "two").forward(indices)])
            - np.eye(3)
        ).max()
        < 0.06
    )
    large_permutation = Permutation(10**15, "one")
    assert list(large_permutation.backward(large_permutation.forward(indices))) == list(
        indices
    )
    with pytest.raises(ValueError, match="below 3"):
        Permutation(3, "one").forward([3])


def test_shards_contain_token_stream_in_permuted_order(spark, written):
    shard_dir, layout = written
    expected = build_expected_sequences(TEXTS, 32)
    shards = read_shard_bytes(shard_dir)
    assert [len(shard) for shard in shards[:-1]] == [100 * 64] * (layout.shards - 1)
    actual = np.frombuffer(b"".join(shards), "<u2").reshape(-1, 32)
    assert np.array_equal(
        actual[layout.order.forward(np.arange(len(actual)))], expected
    )
    checksums = collect_by_id(spark.read.parquet(str(shard_dir / "checksums")), "crc32")
    assert checksums == dict(enumerate(map(zlib.crc32, shards)))


def test_reading_resumes_at_any_slot(spark, written):
    shard_dir, layout = written
    expected = build_expected_sequences(TEXTS, 32)
    actual = collect_by_id(
        read_token_shards(spark, str(shard_dir), first_slot=137), "sequence", "ids"
    )
    assert sorted(actual) == list(range(137, layout.sequences))
    assert all(ids == expected[sequence].tobytes() for sequence, ids in actual.values())
    assert read_token_shards(spark, str(shard_dir), first_slot=10**6).isEmpty()


def test_output_is_independent_of_partitions_and_waves_and_truncation_is_detected(
    spark, written, tmp_path
):
    write_token_shards(
        documents(spark, TEXTS, 1),
        str(tmp_path),
        "key",
        **SMALL_SHARD_SETTINGS,
        waves=1
    )
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])
    # Simulate a truncated shard.
    (tmp_path / "shard-00000001.bin").write_bytes(b"\0" * 64)
    with pytest.raises(Exception, match="size that the manifest implies"):
        read_token_shards(spark, str(tmp_path)).collect()


def test_rejects_incomplete_or_non_empty_directory_and_writes_no_shards_for_empty_table(
    spark, tmp_path
):
    with pytest.raises(InputError, match="manifest"):
        read_token_shards(spark, str(tmp_path))
    assert write_token_shards(documents(spark, {}), str(tmp_path), "key").shards == 0
    assert read_token_shards(spark, str(tmp_path)).isEmpty()
    with pytest.raises(InputError, match="not empty"):
        write_token_shards(documents(spark, {}), str(tmp_path), "key")


def test_query_lists_every_sequence_in_token_stream(spark, sample_dir, many_partitions):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    expected = build_expected_sequences(texts, 2048)
    slots = training_order(spark, sample_dir).collect()
    assert sorted(row.slot for row in slots) == list(range(len(expected)))
    assert {row.sequence: row.ids_crc32 for row in slots} == dict(
        enumerate(map(zlib.crc32, expected))
    )
    assert {doc_id for row in slots for doc_id in row.doc_ids} == texts.keys()
