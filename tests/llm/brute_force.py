"""Brute-force reference implementations of the operators, suitable for small inputs."""

import os
import re
from collections import defaultdict
from functools import cache

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest


def find_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    parents = {node: node for node in ids}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in ids}


def contamination(texts, benchmark_items, ngram_size=10):
    """Map each document ID to its word count, contaminated word positions and matching benchmark item IDs."""

    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        item_words = tokenize(text)
        for start in range(max(len(item_words) - ngram_size + 1, bool(item_words))):
            ngram_index[item_words[start : start + ngram_size]] |= (
                set() if item_id is None else {str(item_id)}
            )
    results, sizes = {}, set(map(len, ngram_index))
    for doc_id, text in texts.items():
        doc_words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in sizes:
            for start in range(len(doc_words) - size + 1):
                if (ngram := doc_words[start : start + size]) in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= ngram_index[ngram]
        results[doc_id] = (
            len(doc_words),
            sorted(matched_positions),
            sorted(matched_item_ids),
        )
    return results


def fingerprint(text):
    """Return the unsigned 64-bit SimHash of a text."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_hamming_components(fingerprints, radius=4):
    """Map each ID to its component ID, connecting fingerprints within Hamming distance ``radius``."""
    entries = list(fingerprints.items())
    edges = [
        (a, b)
        for a, left in entries
        for b, right in entries
        if a < b and (left ^ right).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


def find_cosine_components(vectors, min_cosine=0.95):
    """Map each row index to its degree and component ID in the cosine similarity graph."""
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= min_cosine) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return {
        row: (int(adjacency[row].sum()), component_id)
        for row, component_id in components.items()
    }


def remove_repeated_bytes(texts, window_size=50):
    """Remove byte windows seen in earlier documents. Return the removed ranges and remaining bytes by document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        seen.update(windows)
        remaining_bytes = b"".join(
            data[slice(*gap.span())] for gap in re.finditer(b"\0+", duplicate_mask)
        )
        results[doc_id] = [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], remaining_bytes
    return results


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_text(text, eos_token_id):
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, eos_token_id]
