"""End-to-end tests for the five pipeline stages, using a synthetic corpus with a test case for each stage."""

import pytest

import corpus_pipeline
from crosswave.llm.frames import store
from crosswave.runtime import create_small_dataframe
from tests.llm.corpus import collect_by_id, prose, with_clashing_columns
from tests.llm.test_packing import assert_valid_packing

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = prose("question", 20)


def write_tables(spark, data_dir, records):
    with_clashing_columns(
        create_small_dataframe(spark, records, DOCUMENTS_SCHEMA)
    ).write.parquet(str(data_dir / "documents.parquet"))
    create_small_dataframe(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_texts = {n: prose(n, 900) for n in range(8)}
    texts = {n: f"{text}\nShare this on page {n}" for n, text in clean_texts.items()}
    texts |= {
        10: None,
        11: "12345",
        20: clean_texts[3],
        21: f"{clean_texts[4]} end",
        30: f"{prose(30)} {QUESTION} {prose(31)}",
    }
    records = [
        (n, text, None if n == 2 else "xx", None, len(text or ""))
        for n, text in texts.items()
    ]
    data_dir = write_tables(
        spark, tmp_path, [*records, records[5], (None, "no id", "xx", "s", None)]
    )

    docs, remaining_bad_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, store(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        remaining_bad_ids[name] = {
            row.doc_id for row in docs.collect()
        } - clean_texts.keys()
    assert remaining_bad_ids == {
        "language_id": {None, 20, 21, 30},
        "line_dedup": {20, 21, 30},
        "simhash_near_dedup": {30},
        "decontamination": set(),
    }
    expected = clean_texts | {0: texts[0]}
    assert collect_by_id(docs, "text", "n_chars") == {
        n: (text, len(text)) for n, text in expected.items()
    }
    assert_valid_packing(corpus_pipeline.run(spark, data_dir), expected, 2048)


@pytest.mark.parametrize("records", [[], [(None,) * 5]])
def test_corpus_without_text_produces_no_pieces(spark, tmp_path, records):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, records)).isEmpty()
