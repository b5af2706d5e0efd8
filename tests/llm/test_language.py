"""Tests for language identification."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from crosswave.llm import language
from crosswave.llm.language import (
    filter_by_language_score,
    train_language_model,
    with_language,
)
from crosswave.llm.queries import document_languages
from crosswave.runtime import create_small_dataframe
from tests.llm.corpus import collect_by_id, documents, prose, with_clashing_columns
from tests.support import to_multiset, get_executed_plan, rows, read_table_rows

LABELLED_TEXTS = [
    ("the cat sat on the mat", "en"),
    ("this is the house", "en"),
    ("die Katze saß auf der Matte", "de"),
    ("кошка сидела на ковре", "ru"),
    ("no label", None),
    (None, "xx"),
    ("12 + 3", "xx"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_small_dataframe(spark, LABELLED_TEXTS, "text string, lang string")
    )


def count_ngrams(text):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3, 4)
        for i in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_identifies_language_of_held_out_documents(spark, larger_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(larger_dir, "documents")
    }
    predictions = collect_by_id(
        document_languages(spark, larger_dir), "held_out", "lang_pred", "score"
    )
    is_correct = [
        lang == labels[doc_id]
        for doc_id, (held_out, lang, _) in predictions.items()
        if held_out
    ]
    assert predictions.keys() == labels.keys()
    assert 0.2 < len(is_correct) / len(labels) < 0.3
    assert np.mean(is_correct) > 0.98
    assert all(0 <= score <= 1 for _, _, score in predictions.values())


def test_score_matches_naive_bayes_posterior(spark, model):
    likelihoods = {}
    for lang in ("de", "en", "ru"):
        texts = [text for text, label in LABELLED_TEXTS if label == lang]
        counts = count_ngrams(" ".join(texts))
        total = counts.total() + 0.1 * language.BUCKETS
        likelihoods[lang] = len(texts) * math.prod(
            (counts[ngram] + 0.1) / total for ngram in count_ngrams("Ta!").elements()
        )
    [(lang, score)] = collect_by_id(
        with_language(documents(spark, {1: "Ta!"}), model), "lang_pred", "score"
    ).values()
    assert lang == max(likelihoods, key=likelihoods.get)
    assert score == pytest.approx(
        likelihoods[lang] / sum(likelihoods.values()), rel=1e-4
    )


def test_ngrams_span_block_boundaries_but_not_text_boundaries():
    texts = ["", "Ab", prose(1, 30_000), "?", "c"]
    totals = np.zeros(len(texts), int)
    for text_indices, _, counts in language._sparse_ngram_counts(texts):
        np.add.at(totals, text_indices, counts)
    assert totals.tolist() == [count_ngrams(text).total() for text in texts]


def test_with_language_handles_edge_case_rows(spark, model):
    mostly_russian = "the cat " * 20_000 + "кошка сидела " * 60_000
    records = [
        (1, None),
        (2, ""),
        (3, "42 !"),
        (None, "DIE KATZE"),
        (5, "the"),
        (5, "the"),
        (6, mostly_russian),
    ]
    docs_df = with_clashing_columns(documents(spark, records)).withColumn(
        "score", lit("theirs")
    )
    predictions_df = with_language(docs_df, model)
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (None, "de"),
        (5, "en"),
        (5, "en"),
        (6, "ru"),
    ]
    assert rows(predictions_df, "doc_id", "lang_pred") == to_multiset(expected)
    assert set(
        rows(predictions_df.where("lang_pred = 'und'"), "score", "prediction")
    ) == {(0.0, "theirs")}
    assert rows(filter_by_language_score(docs_df, model)) == rows(
        docs_df.where("doc_id is null or doc_id > 3")
    )


def test_tie_resolves_alphabetically_and_is_filtered_out(spark):
    tied_model = train_language_model(
        create_small_dataframe(
            spark, [("same", "b"), ("same", "a")], "text string, lang string"
        )
    )
    assert collect_by_id(
        with_language(documents(spark, {1: "same"}), tied_model), "lang_pred", "score"
    ) == {1: ("a", 0.5)}
    assert filter_by_language_score(documents(spark, {1: "same"}), tied_model).isEmpty()


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, model
):
    empty_model = train_language_model(
        create_small_dataframe(spark, [], "text string, lang string")
    )
    docs_df = documents(spark, {1: "word", 2: "1"})
    assert collect_by_id(with_language(docs_df, empty_model), "lang_pred", "score") == {
        1: ("und", 0),
        2: ("und", 0),
    }
    assert collect_by_id(filter_by_language_score(docs_df, empty_model), "text") == {
        1: "word"
    }
    assert with_language(documents(spark, {}), model).isEmpty()


def test_filter_evaluates_udf_once_without_shuffle(spark, sample_dir, model):
    plan = get_executed_plan(
        filter_by_language_score(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), model
        )
    )
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
