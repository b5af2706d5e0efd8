"""Encode whole documents as token ids using a ``tokenizers`` file.

A byte-level BPE tokenizer never merges across the whitespace before a word, or the comma or full stop after it. Texts
are split at those boundaries and each worker caches the encoding of each distinct word, which gives the same ids
several times faster. Other tokenizers fall back to encoding whole texts.
"""

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crosswave.errors import InputError
from crosswave.llm.batches import as_strings, iter_chunks, concat_text_bytes
from crosswave.storage import read_text, require_path_exists

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 << 20
REMEMBERED_BYTES = 48 << 20
REMEMBERED_CHUNKS = 1000
ENCODED_AT_ONCE_BYTES = 1 << 17
JOINED_WORDS = 128
ID_LISTS = pa.large_list(pa.uint32())

# Bytes that always start a non-whitespace character: visible ASCII, and the UTF-8 lead bytes
# that no Unicode space uses.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def read_tokenizer(spark: SparkSession, location: str | None = None) -> str:
    """Read a tokenizer's JSON definition from a local path or URI, defaulting to the file in ``$TOKENIZER_DIR``."""
    if location is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError("name a tokenizer file, or set TOKENIZER_DIR")
        location = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    uri = location if ":/" in location else f"file:{Path(location).absolute()}"
    require_path_exists(spark, uri, "tokenizer")
    definition = read_text(spark, uri)
    if len(definition) > MAX_TOKENIZER_BYTES:
        raise InputError(f"the tokenizer is too large to broadcast: {location}")
    return definition


def _supports_word_cache(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or config["model"].get("dropout")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s,.]", token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class CachingEncoder:
    """A tokenizer with a size-bounded cache of word encodings."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._by_words = _supports_word_cache(config)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # An added token ends the preceding text, whose trailing whitespace is one pre-token and must not be split.
        added_lead_bytes = [
            token["content"].encode()[0] for token in config.get("added_tokens", [])
        ]
        self._begins_word = np.isin(
            np.arange(256), np.setdiff1d(VISIBLE_BYTES, added_lead_bytes)
        )
        self._forget()

    def _forget(self) -> None:
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": ID_LISTS}
        ).empty_table()

    def _safe_cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the positions in ``data`` where the surrounding bytes guarantee a token boundary."""
        is_safe = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        punct = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
        is_safe[spaces], is_safe[punct] = (
            self._begins_word[data[spaces + 1]],
            IS_ALPHANUMERIC[data[punct - 1]],
        )
        is_safe[bounds[1:] - 1] = False
        return is_safe

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        id_lists = [pa.array([], ID_LISTS)]
        for chunk in iter_chunks(
            [pa.record_batch({"text": texts})], "text", ENCODED_AT_ONCE_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                as_strings(chunk["text"]), add_special_tokens=False
            )
            id_lists.append(
                pa.array([encoding.ids for encoding in encodings], ID_LISTS)
            )
        return pa.concat_arrays(id_lists)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated groups, which is twice as fast, then split the ids per word by token length."""
        data, bounds = concat_text_bytes(words)
        is_group_boundary = ~self._safe_cuts(data, bounds)[bounds]
        is_group_boundary[::JOINED_WORDS] = is_group_boundary[-1] = True
        ids = self._encode_each(
            _to_binary_array(data, bounds[is_group_boundary])
        ).flatten()
        token_lengths = self._token_bytes[ids.to_numpy()]
        if token_lengths.sum() != len(data):
            # Invalid UTF-8 bytes were replaced, so token lengths no longer line up with the input.
            return self._encode_each(words)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(token_lengths), bounds, "right"), ids
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Cache misses are appended as a chunk, so the whole cache is never copied."""
        if (
            self._known.nbytes > REMEMBERED_BYTES
            or self._known["word"].num_chunks > REMEMBERED_CHUNKS
        ):
            self._forget()
        dict_encoded = words.dictionary_encode()
        match_indices = pc.index_in(self._known["word"], dict_encoded.dictionary)
        id_lists = self._known["ids"].filter(match_indices.is_valid()).combine_chunks()
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(dict_encoded.dictionary)), hits)
        if len(misses):
            new_words = dict_encoded.dictionary.take(misses)
            new_id_lists = self._encode_joined(new_words)
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_id_lists})]
            )
            id_lists = pa.concat_arrays([id_lists, new_id_lists])
        list_indices = np.empty(len(id_lists), np.int32)
        list_indices[np.concatenate([hits, misses])] = np.arange(len(id_lists))
        return id_lists.take(list_indices[dict_encoded.indices.to_numpy()])

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """Encode each text as unsigned 32-bit token ids, followed by ``end_id``."""
        if self._by_words:
            data, bounds = concat_text_bytes(texts)
            is_boundary = self._safe_cuts(data, bounds)
            is_boundary[bounds] = True
            word_offsets = np.flatnonzero(is_boundary)
            id_lists = self._look_up(_to_binary_array(data, word_offsets))
            ends = id_lists.offsets.to_numpy()[
                np.searchsorted(word_offsets, bounds[1:])
            ]
        else:
            id_lists = self._encode_each(texts)
            ends = id_lists.offsets.to_numpy()[1:]
        ids = np.insert(id_lists.flatten().to_numpy(), ends, end_id)
        return np.split(ids, ends[:-1] + np.arange(1, len(ends)))


@lru_cache(maxsize=1)
def get_encoder(definition: str) -> CachingEncoder:
    """Return the encoder for a tokenizer definition, cached per process for reuse across tasks."""
    return CachingEncoder(definition)
