"""Tests for benchmark decontamination."""

import pytest
from pyspark.sql.functions import lit

from crosswave.llm import decontamination, queries_sql
from crosswave.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from crosswave.llm.queries import benchmark_overlap
from crosswave.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    with_clashing_columns,
    make_documents_with_bad_ids,
)
from tests.support import assert_matches_sql, get_executed_plan

QUESTION = prose(1, 14)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, "Short one"),
    (3, "Été"),
    (4, "?!"),
    (5, None),
    (None, "nameless item"),
]
TEXTS = {
    1: f"({QUESTION}) and then SHORT... one, short one.",
    2: " ".join(QUESTION.split()[:9]),
    3: "été isn't Été",
    4: None,
    5: "",
    6: f"{prose(2, 100_000)}\n{'-'.join(QUESTION.split()[2:12])}",
    7: "a nameless_item",
    8: "short",
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(
        create_small_dataframe(spark, items, "item_id long, text string")
    )


def test_benchmark_overlap_matches_sql(spark, larger_dir):
    assert_matches_sql(
        benchmark_overlap(spark, larger_dir), queries_sql.BENCHMARK_OVERLAP, larger_dir
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 700])
def test_single_and_multi_pass_contamination_match_brute_force(
    spark, max_broadcast_bytes
):
    actual = find_contamination(
        make_documents_with_bad_ids(spark, TEXTS),
        benchmark(spark),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = collect_by_id(actual, "n_words", "n_hit", "spans", "item_ids")
    for doc_id, (n_words, positions, item_ids) in brute_force.contamination(
        TEXTS, BENCHMARK_ITEMS
    ).items():
        actual_n_words, n_hit, spans, actual_item_ids = actual.pop(doc_id)
        assert [
            pos for span in spans for pos in range(span["start"], span["end"])
        ] == positions
        assert (actual_n_words, n_hit, actual_item_ids) == (
            n_words,
            len(positions),
            item_ids,
        )
    assert not actual


def test_removes_only_contaminated_documents_or_spans(spark):
    docs_df = make_documents_with_bad_ids(spark, TEXTS)
    filtered_df = drop_contaminated(docs_df, benchmark(spark))
    redacted_df = cut_contaminated_spans(docs_df, benchmark(spark))
    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    assert collect_by_id(filtered_df, "text") == {
        doc_id: TEXTS[doc_id] for doc_id in (2, 4, 5, 8)
    }
    assert collect_by_id(redacted_df, "text") == TEXTS | {
        1: "() and then .",
        3: "été isn't ",
        6: f"{prose(2, 100_000)}\n",
        7: "a ",
    }


def test_empty_inputs_produce_no_matches(spark):
    result_df = find_contamination(
        documents(spark, {1: "two words"}), benchmark(spark, [])
    )
    assert collect_by_id(result_df, "n_words", "n_hit", "spans", "item_ids") == {
        1: (2, 0, [], [])
    }
    assert drop_contaminated(documents(spark, {}), benchmark(spark)).isEmpty()


def test_matching_ignores_hash_collisions_and_does_not_shuffle_corpus(spark):
    # Simulate a hash collision by pairing one n-gram's hash with another n-gram's text.
    windows_df = decontamination._benchmark_windows(
        benchmark(spark, [(1, "a b")]), 10
    ).withColumn("ngram", lit("c d"))
    result_df = decontamination._match_windows(
        spark.range(2).selectExpr("id doc_id", "'a b' text"), windows_df, [2]
    )
    assert collect_by_id(result_df, "positions") == {0: None, 1: None}
    corpus_plan = get_executed_plan(result_df).split("BroadcastQueryStage")[0]
    assert (
        "BroadcastHashJoin" in corpus_plan
        and "Exchange" not in corpus_plan
        and "Python" not in corpus_plan
    )
