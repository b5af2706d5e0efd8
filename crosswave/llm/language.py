"""Language identification using multinomial naive Bayes over hashed character n-grams.

Features are the lowercased 1- to 4-grams of each word, padded with a boundary marker at both ends. Tasks build a
sparse text-by-bucket count matrix. Training sums this matrix per language over all labelled texts; prediction
multiplies it by the broadcast log-probability matrix.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, arrow_udf, col, lit

from crosswave.llm.batches import (
    Batches,
    as_strings,
    iter_chunks,
    map_batches,
    run_starts,
)
from crosswave.llm.frames import unique_column_name
from crosswave.runtime import collect_small
from crosswave.tasks import ship_package

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
# At four bytes per bucket, this limits the broadcast model to 128 MB.
MAX_LANGUAGES = 256
# Characters per block, chosen so that a text index and a bucket can be packed into 32 bits.
BLOCK_SIZE = 1 << (32 - BUCKET_BITS)
BOUNDARY = ord(" ")
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: sorted language labels, their log-priors and their per-bucket log-probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks, and maps the rest to ``BOUNDARY``."""
    table = np.full(sys.maxunicode + 1, BOUNDARY, np.uint32)
    for code_point in range(len(table)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


def _sparse_ngram_counts(
    texts: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the count matrix in blocks of (text index, bucket, count), sorted by text. A text may span blocks."""
    joined = " ".join(["", *texts, " " * MAX_NGRAM_LENGTH])
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    for start in range(0, offsets[-1], BLOCK_SIZE):
        size = min(BLOCK_SIZE, offsets[-1] - start)
        first_text, last_text = (
            np.searchsorted(offsets, [start, start + size - 1], "right") - 1
        )
        lengths = np.diff(
            np.clip(offsets[first_text : last_text + 2], start, start + size)
        )
        text_index_bits = np.repeat(
            np.arange(len(lengths), dtype=np.uint32) << BUCKET_BITS, lengths
        )
        code_points = _case_folding_table().take(
            np.frombuffer(
                joined[start : start + size + MAX_NGRAM_LENGTH].encode("utf-32-le"),
                "<u4",
            )
        )
        in_word = code_points != BOUNDARY
        # An n-gram may start or end with a boundary, but cannot have one in the middle or contain only boundaries.
        in_word_0, in_word_1, in_word_2 = (
            in_word[shift : shift + size] for shift in range(3)
        )
        hashes, packed_keys = np.ones(size, np.uint32), []
        for shift, is_valid in enumerate(
            [in_word_0, in_word_0 | in_word_1, in_word_1, in_word_1 & in_word_2]
        ):
            hashes = (
                hashes ^ hashes >> 15 ^ code_points[shift : shift + size]
            ) * HASH_MULTIPLIER
            packed_keys.append(
                (text_index_bits | hashes >> (32 - BUCKET_BITS)).compress(is_valid)
            )
        packed_keys = np.sort(np.concatenate(packed_keys))
        starts = run_starts(packed_keys)
        unique_keys = packed_keys[starts].astype(np.int64)
        yield first_text + (unique_keys >> BUCKET_BITS), unique_keys & (
            BUCKETS - 1
        ), np.diff(starts, append=len(packed_keys))


def _count_by_language(batches: Batches) -> Iterator[tuple]:
    totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for chunk in iter_chunks(batches, "text"):
        for language in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            for _, buckets, counts in _sparse_ngram_counts(as_strings(texts)):
                np.add.at(totals[language.as_py()], buckets, counts)
    for language, counts in totals.items():
        buckets = np.flatnonzero(counts)
        yield pa.repeat(language, len(buckets)), buckets, counts[buckets]


def train_language_model(
    labelled_docs: DataFrame, smoothing: float = 0.1
) -> LanguageModel:
    """Train the classifier on the full ``text`` and the ``lang`` label of every row, including duplicates.

    Rows with a null ``lang`` or no letters are ignored. If no rows remain, the model has no languages.
    """
    examples = labelled_docs.select(
        col("text").cast("string"), col("lang").cast("string")
    )
    examples = examples.where(col("lang").isNotNull() & col("text").rlike(LETTER))
    doc_counts = dict(
        sorted(
            collect_small(
                examples.groupBy("lang").count(), "the list of languages", MAX_LANGUAGES
            )
        )
    )
    partial_counts = map_batches(
        examples, _count_by_language, "lang string, bucket long, count long"
    )
    lang_index = (
        array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")) - 1
    )
    count_table = (
        partial_counts.groupBy(lang_index.cast("short"), col("bucket").cast("int"))
        .sum("count")
        .toArrow()
    )
    lang_indices, buckets, totals = (
        column.to_numpy() for column in count_table.columns
    )
    counts = np.full((len(doc_counts), BUCKETS), smoothing)
    counts[lang_indices, buckets] += totals
    priors = np.array(list(doc_counts.values()), float)
    log_probabilities = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        tuple(doc_counts), np.log(priors / priors.sum()), log_probabilities
    )


def _predict(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    if not model.languages:
        return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
    scores = np.tile(model.log_priors, (len(texts), 1))
    for text_indices, buckets, counts in _sparse_ngram_counts(texts):
        starts = run_starts(text_indices)
        log_likelihoods = model.log_probabilities.take(buckets, axis=1) * counts
        scores[text_indices[starts]] += np.add.reduceat(
            log_likelihoods, starts, axis=1
        ).T
    posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
    return (
        np.where(
            has_letter, np.array(model.languages)[scores.argmax(axis=1)], UNDETERMINED
        ),
        posterior * has_letter,
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = [pa.array([], result_type)]
        for chunk in iter_chunks([pa.record_batch({"text": texts})], "text"):
            columns = map(
                pa.array, _predict(broadcast_model.value, as_strings(chunk["text"]))
            )
            predictions.append(
                pa.StructArray.from_arrays(list(columns), fields=list(result_type))
            )
        return pa.concat_arrays(predictions)

    return predict_language(col("text").cast("string"))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` (the most likely language) and ``score`` (its posterior probability).

    Reads only ``text`` and does not shuffle. The result is ``und`` with a score of 0 if the text is null or has no
    letters, or if the model has no languages. Ties go to the first language in sort order. Long texts are not
    truncated. Duplicate rows and rows with a null id are processed normally. Empty input produces empty output.
    """
    temp_column = unique_column_name(docs, "prediction")
    scored_docs = docs.withColumn(
        temp_column, _prediction_column(docs.sparkSession, model)
    )
    return scored_docs.withColumns(
        {field: col(temp_column)[field] for field in ("lang_pred", "score")}
    ).drop(temp_column)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the rows whose predicted language scores above ``min_score``, with their columns unchanged.

    A model with no languages cannot score text, so in that case only rows without any letters are dropped.
    """
    if not model.languages:
        return docs.where(col("text").rlike(LETTER))
    return docs.where(_prediction_column(docs.sparkSession, model)["score"] > min_score)
