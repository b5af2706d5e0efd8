"""Tests for exact substring deduplication and its Burrows-Wheeler index."""

from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosswave.llm.burrows_wheeler import bounded_lcp, prefix_classes, suffix_array
from crosswave.llm.queries import repeated_passages
from crosswave.llm.substrings import remove_repeated_substrings
from tests.llm.brute_force import remove_repeated_bytes
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    make_documents_with_bad_ids,
)
from tests.support import read_table_rows


def removed(docs, **options):
    results = collect_by_id(
        remove_repeated_substrings(docs, **options), "spans", "kept"
    )
    return {
        doc_id: ([tuple(span.values()) for span in spans], kept_bytes)
        for doc_id, (spans, kept_bytes) in results.items()
    }


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=150), st.integers(1, 60))
def test_suffix_array_and_bounded_lcp_match_brute_force(text, threshold):
    symbols = np.array([*text, 0])
    suffixes = sorted(symbols[start:].tolist() for start in range(len(symbols)))
    order = suffix_array(symbols)
    assert [symbols[start:].tolist() for start in order] == suffixes
    expected = [
        0,
        *(
            min(len(commonprefix(pair)), threshold)
            for pair in zip(suffixes, suffixes[1:])
        ),
    ]
    assert bounded_lcp(symbols[order - 1], threshold).tolist() == expected


def test_prefix_classes_handle_all_byte_values():
    data = bytes(range(256)) * 2 + b"\0" * 9
    classes = prefix_classes(np.frombuffer(data, np.uint8), 4).tolist()
    prefixes = [data[start : start + 4] for start in range(len(data))]
    assert len(set(classes)) == len(set(prefixes)) == len(set(zip(classes, prefixes)))


def test_query_matches_brute_force(spark, larger_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(larger_dir, "documents")
    }
    expected = {
        doc_id: (
            len(texts[doc_id].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in remove_repeated_bytes(texts).items()
    }
    assert (
        collect_by_id(
            repeated_passages(spark, larger_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_handles_length_threshold_document_boundaries_and_edge_case_rows(spark):
    passage = "".join(map(chr, range(48, 98)))
    long_text = prose(1, 60_000)
    texts = {
        -5: passage,
        1: passage[:49] + "!" + passage[1:],
        2: passage[:25],
        3: passage[25:],
        4: passage * 2,
    }
    texts |= {
        5: None,
        6: "",
        7: prose(2) * 3,
        8: "é" * 400,
        9: "è" + "é" * 30 + "ê",
        10: long_text,
        11: long_text,
    }
    texts |= {12: f"x{long_text[100_000:]}y", 13: "\0" * 3000, 14: "\0" * 51 + "z"}
    texts |= {15: "-" * 70_000, 16: "-" * 40_000}
    actual = removed(make_documents_with_bad_ids(spark, texts))
    assert actual == remove_repeated_bytes(texts)
    assert [actual[doc_id][0] for doc_id in (-5, 1, 3, 4, 7)] == [
        [],
        [],
        [],
        [(0, 100)],
        [],
    ]
    assert removed(documents(spark, {})) == {}


def test_texts_shorter_than_window_are_unchanged(spark):
    texts = dict.fromkeys(range(20), "the same few words")
    assert removed(documents(spark, texts).coalesce(1)) == remove_repeated_bytes(texts)


@pytest.mark.parametrize(
    ("min_bytes", "crowded_bytes"), [(50, 1 << 20), (50, 200), (8, 1 << 20), (21, 100)]
)
def test_texts_built_from_shared_passages_match_brute_force(
    spark, tiny_batches, min_bytes, crowded_bytes
):
    rng = Random(min_bytes)
    passages = [prose(seed, 14) for seed in range(6)] + ["ab" * 40]

    def make_random_text():
        return "".join(
            rng.choice(passages)[rng.randrange(20) : rng.randrange(30, 90)]
            for _ in range(6)
        )

    texts = {doc_id: make_random_text() for doc_id in rng.sample(range(10**12), 80)}
    actual = removed(
        documents(spark, texts), min_bytes=min_bytes, crowded_bytes=crowded_bytes
    )
    assert actual == remove_repeated_bytes(texts, min_bytes)
