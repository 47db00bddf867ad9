"""Vectorised tokenization and word hashing for batches of texts stored in a single byte array."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridledger.llm.arrays import (
    lengths_to_bounds,
    splitmix64,
    concat_ranges,
    span_mask,
    segment_sums,
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """A batch of texts in one buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def column(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract one text per span of ``data``. Spans must be sorted and non-overlapping."""
        return Texts(
            self.data[span_mask(starts, ends, len(self.data))],
            lengths_to_bounds(ends - starts),
        )

    def ascii_lower(self) -> "Texts":
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | is_upper * np.uint8(0x20), self.bounds)


class Words(NamedTuple):
    """Word offsets for a batch of texts.

    Word ``j`` is ``texts.data[starts[j]:ends[j]]``, and text ``i`` contains words ``bounds[i]:bounds[i + 1]``.
    """

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each entire word, reading eight bytes at a time."""
        padded = np.concatenate([self.texts.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        offsets = 8 * concat_ranges(1, n_tail_blocks)
        word_indices = np.repeat(long_words, n_tail_blocks)
        tail_blocks = (
            uint64_view[self.starts[word_indices] + offsets]
            & _LOW_BYTES[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            splitmix64(splitmix64(tail_blocks) + offsets.view(np.uint64)),
            lengths_to_bounds(n_tail_blocks),
        )
        return splitmix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every window of ``width`` words within a text, and the per-text window bounds."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_bounds(counts)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space and the five control characters from tab to carriage return."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def split_words(texts: Texts) -> Words:
    """Split texts into words on ASCII whitespace."""
    return _words_from_mask(texts, ~is_whitespace(texts.data))


def split_terms(column: pa.Array) -> Words:
    """Tokenize a column into lowercase alphanumeric search terms. The input must be valid UTF-8."""
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data.copy()
    is_word_byte = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    lead_offsets = np.flatnonzero(data >= 0xC0)
    first_byte = data[lead_offsets]
    second_byte = data[lead_offsets + 1]
    # Treat U+0080 to U+00BF and U+2000 to U+203F (typographic spaces, quotes and dashes) as separators.
    is_word_byte[lead_offsets[first_byte == 0xC2, None] + np.arange(2)] = False
    is_word_byte[
        lead_offsets[(first_byte == 0xE2) & (second_byte == 0x80), None] + np.arange(3)
    ] = False
    # Case-fold sharp s (U+00DF) to "ss", since its uppercase form is "SS".
    data[
        lead_offsets[(first_byte == 0xC3) & (second_byte == 0x9F), None] + np.arange(2)
    ] = ord("s")
    return _words_from_mask(Texts(data, texts.bounds), is_word_byte)


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes. Different seeds give independent hashes."""
    multiplier = splitmix64(np.array([seed]))[0] | np.uint64(1)
    hashes = splitmix64(hashes ^ multiplier) if seed else hashes
    n_windows = max(len(hashes) - width + 1, 0)
    windows = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        windows += hashes[offset : offset + n_windows]
        windows *= multiplier
    return splitmix64(windows)


def _words_from_mask(texts: Texts, is_word_byte: np.ndarray) -> Words:
    prev_in_word = np.append(False, is_word_byte)
    next_in_word = np.append(is_word_byte, False)
    is_boundary = prev_in_word != next_in_word
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    return Words(
        texts,
        starts,
        np.flatnonzero(is_boundary & prev_in_word),
        np.searchsorted(starts, texts.bounds),
    )
