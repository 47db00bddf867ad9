"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from functools import cache
from itertools import combinations, compress

import numpy as np
from tokenizers import Tokenizer

Corpus = Mapping[int, str | None]


def encode_text(tokenizer_file: str, text: str | None) -> list[int]:
    return _tokenizer(tokenizer_file).encode(text or "", add_special_tokens=False).ids


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_word_spans(texts: Corpus, window_size: int) -> dict[int, list[str]]:
    first_doc_by_ngram, deduplicated = {}, {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        keep_mask = [True] * len(words)
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                keep_mask[start : start + window_size] = [False] * window_size
        deduplicated[doc_id] = list(compress(words, keep_mask))
    return deduplicated


def deduplicate_byte_spans(
    texts: Corpus, window_size: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    """Return the remaining bytes and the removed byte ranges for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    hashes_by_doc = {
        doc_id: [
            hash(data[start : start + window_size])
            for start in range(len(data) - window_size + 1)
        ]
        for doc_id, data in encoded.items()
    }
    counts = Counter(
        span_hash for hashes in hashes_by_doc.values() for span_hash in hashes
    )
    deduplicated = {}
    for doc_id, data in encoded.items():
        keep_mask = bytearray([1]) * len(data)
        for start, span_hash in enumerate(hashes_by_doc[doc_id]):
            if counts[span_hash] > 1:
                keep_mask[start : start + window_size] = bytes(window_size)
        deduplicated[doc_id] = bytes(compress(data, keep_mask)), [
            run.span() for run in re.finditer(b"\0+", keep_mask)
        ]
    return deduplicated


def cluster_by_shingles(texts: Corpus, threshold: str) -> list[tuple]:
    """Cluster documents by shingle Jaccard similarity and return (doc_id, n_shingles, component_id, kept) rows."""
    sizes, docs_by_shingle = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = split_words((text or "").encode().lower().decode())
        shingles = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            docs_by_shingle[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in docs_by_shingle.values() for pair in combinations(ids, 2)
    )
    min_jaccard = Fraction(threshold)
    components = find_connected_components(
        (a, b)
        for (a, b), count in overlaps.items()
        if count >= min_jaccard * (sizes[a] + sizes[b] - count)
    )
    return [
        (doc_id, size, root := components.get(doc_id, doc_id), root == doc_id)
        for doc_id, size in sizes.items()
    ]


def cluster_by_cosine(vectors: np.ndarray, threshold: float) -> list[tuple]:
    """Cluster vectors by cosine similarity and return (vec_id, n_links, component_id, kept) rows with 0-based IDs."""
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    components = find_connected_components(np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(count) - 1, components[vec_id], components[vec_id] == vec_id)
        for vec_id, count in enumerate(adjacency.sum(axis=1))
    ]


def find_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    neighbours, components = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)
