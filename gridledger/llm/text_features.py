"""Feature extraction for the quality classifier: text statistics for labelling and hashed features for scoring."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from gridledger.llm.arrays import (
    splitmix64,
    is_run_start,
    parent_indices,
    make_struct_array,
    segment_sums,
)
from gridledger.llm.texts import Texts, Words, split_words, window_hashes

# Character counts are in bytes, and every non-ASCII byte counts as a letter.
STATISTICS_SCHEMA = """
    words bigint, visible bigint, letters bigint, capitals bigint, digits bigint, symbols bigint,
    letterless_words bigint, symbol_endings bigint, short_words bigint, sentence_ends bigint,
    distinct_words bigint, repeated_trigrams bigint, doubled_words bigint"""

_LETTER, _CAPITAL, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL, _BLANK = range(7)
_CHAR_CLASS_BYTES = {
    _LETTER: string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    _CAPITAL: string.ascii_uppercase.encode(),
    _DIGIT: string.digits.encode(),
    _STOP: b".?",
    _PUNCTUATION: b",;:'\"()-",
    _BLANK: string.whitespace.encode(),
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class in _CHAR_CLASS_BYTES
            if byte in _CHAR_CLASS_BYTES[char_class]
        ),
        _SYMBOL,
    )
    for byte in range(256)
)


def statistics(column: pa.Array) -> pa.StructArray:
    words = split_words(Texts.of(column))
    char_classes = _classify_bytes(words)
    hashes = words.hashes()
    first_class = char_classes[words.starts]
    last_class = char_classes[words.ends - 1]
    lengths = words.ends - words.starts
    salted_hashes, repeats_previous, is_repeated_trigram = _repetition_features(
        words, hashes
    )

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.texts.bounds))

    non_whitespace_counts = segment_sums(lengths, words.bounds)
    return make_struct_array(
        words=np.diff(words.bounds),
        visible=non_whitespace_counts,
        letters=non_whitespace_counts
        - count_bytes((char_classes > _CAPITAL) & (char_classes != _BLANK)),
        capitals=count_bytes(char_classes == _CAPITAL),
        digits=count_bytes(char_classes == _DIGIT),
        symbols=count_bytes(char_classes == _SYMBOL),
        letterless_words=segment_sums(
            (first_class > _DIGIT) & (last_class > _DIGIT) & (lengths <= 3),
            words.bounds,
        ),
        symbol_endings=segment_sums(last_class == _SYMBOL, words.bounds),
        short_words=segment_sums(
            (last_class <= _CAPITAL) & (lengths <= 3), words.bounds
        ),
        sentence_ends=segment_sums(last_class == _STOP, words.bounds),
        distinct_words=segment_sums(
            ~pd.Index(salted_hashes).duplicated(), words.bounds
        ),
        repeated_trigrams=segment_sums(is_repeated_trigram, words.bounds),
        doubled_words=segment_sums(repeats_previous, words.bounds),
    )


def hashed_features(column: pa.Array, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return three hashed feature indices per word (token, word shape, repetition) and the per-text word bounds."""
    words = split_words(Texts.of(column))
    char_classes = _classify_bytes(words)
    hashes = words.hashes()
    midpoints = (words.starts + words.ends) // 2
    shapes = (
        char_classes[words.starts].astype(np.uint64) << 6
        | char_classes[midpoints] << 3
        | char_classes[words.ends - 1]
    )
    _, repeats_previous, is_repeated_trigram = _repetition_features(words, hashes)
    features = np.stack(
        [
            hashes,
            splitmix64(shapes),
            splitmix64(1 << 9 | repeats_previous << 1 | is_repeated_trigram),
        ]
    )
    return ((features >> 32) * n_features >> 32).view(np.int64), words.bounds


def _classify_bytes(words: Words) -> np.ndarray:
    return np.frombuffer(
        words.texts.data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8
    )


def _repetition_features(
    words: Words, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute per-word repetition features.

    Returns each word's hash salted with its text index, whether it repeats the previous word, and whether it ends a
    trigram seen earlier in the same text.
    """
    salted_hashes = splitmix64(hashes + parent_indices(words.bounds).view(np.uint64))
    is_repeated_trigram = np.zeros(len(hashes), bool)
    is_repeated_trigram[2:] = pd.Index(window_hashes(salted_hashes, 3)).duplicated()
    return salted_hashes, ~is_run_start(salted_hashes), is_repeated_trigram
