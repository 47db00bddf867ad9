"""Tokenization with the ``tokenizers`` library, cached so that each distinct word is encoded only once.

A tokenizer first splits text into pre-tokens and never merges across their boundaries. Text can therefore be split
into *fragments* at guaranteed pre-token boundaries, and the token ids of each fragment cached and reused.
"""

import os
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridledger.llm.arrays import lists, flatten_lists
from gridledger.llm.texts import Texts, is_whitespace

# The fragment cache is scanned once per chunk, so chunks are larger than elsewhere to amortize the cost.
ENCODING_CHUNK_BYTES = 4 << 20
FRAGMENT_CACHE_SIZE = 1_000_000

_IDS = pa.list_(pa.uint32())
_FRAGMENTS_PER_CALL = 1000
# Covers every kind of fragment boundary; used to check that a tokenizer really splits at those positions.
_PROBE_TEXT = (
    "It's one, two.  Three!\n\nΟΔΟΣ four\t5 67 e.g. ...\r\nx,y (z) é 漢字 c.\nd'll "
    "\N{COMBINING ACUTE ACCENT}a\N{NO-BREAK SPACE}  b \n"
)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class Fragments(NamedTuple):
    """The fragments of a batch of texts, each text's bounds within them, and each fragment's token ids."""

    texts: Texts
    bounds: np.ndarray
    ids: pa.ListArray


class Encoder:
    """Caching equivalent of ``tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], _IDS)
        probes = [
            _PROBE_TEXT,
            *(
                f"a {token.content} b"
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        self.cuts_texts = True
        self.cuts_texts = self.encode(pa.array(probes)).equals(self._ask(probes))

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        fragments = self.fragments(column)
        ids, bounds = flatten_lists(fragments.ids)
        return lists(ids, bounds[fragments.bounds])

    def encode_terminated(
        self, column: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` appended to each text, and the bounds of each text."""
        ids, bounds = flatten_lists(self.encode(column))
        return np.insert(ids.to_numpy(), bounds[1:], eos_id), bounds + np.arange(
            len(bounds)
        )

    def fragments(self, column: pa.Array) -> Fragments:
        """Split and encode texts. If the tokenizer does not split as expected, each text is a single fragment."""
        texts = Texts.of(column)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self.cuts_texts:
            is_boundary[1:-1] = _find_safe_splits(texts.data)
        is_boundary[texts.bounds] = True
        fragments = Texts(texts.data, np.flatnonzero(is_boundary))
        dict_encoded = fragments.column().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return Fragments(
            fragments, np.searchsorted(fragments.bounds, texts.bounds), ids
        )

    def _look_up(self, unique_fragments: pa.Array) -> pa.ListArray:
        positions = (
            pc.index_in(self._known, value_set=unique_fragments)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(positions >= 0)
        indices = np.full(len(unique_fragments), -1)
        indices[positions[hits]] = np.arange(len(hits))
        misses = unique_fragments.filter(indices < 0)
        indices[indices < 0] = len(hits) + np.arange(len(misses))
        new_ids = self._ask(misses.cast(pa.large_string()).to_pylist())
        # Frequent words appear early, so cache the first fragments seen and never evict.
        if len(self._known) < FRAGMENT_CACHE_SIZE:
            is_short = pc.less(pc.binary_length(misses), 32)
            self._known = pa.concat_arrays([self._known, misses.filter(is_short)])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(is_short)]
            )
        return pa.concat_arrays([self._known_ids.take(hits), new_ids]).take(indices)

    def _ask(self, texts: list[str]) -> pa.ListArray:
        id_chunks = []
        for start in range(0, len(texts), _FRAGMENTS_PER_CALL):
            batch = texts[start : start + _FRAGMENTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.chunked_array(id_chunks, _IDS).combine_chunks()


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a getter for the worker's encoder. Executors do not need the file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        broadcast = spark.sparkContext.broadcast({"definition": file.read()})

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its fragment cache.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(
                Tokenizer.from_str(worker_state["definition"])
            )
        return worker_state["encoder"]

    return get_encoder


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the safe split points between adjacent bytes.

    A split is safe where whitespace follows a visible character, or a period or comma follows an ASCII letter. Both
    rules depend only on the two characters adjacent to the split.
    """
    before, after = data[:-1], data[1:]
    follows_visible = before > ord(" ")
    # In UTF-8, every non-ASCII whitespace character has one of these values as its second-to-last byte.
    for marker_byte in (0x80, 0x81, 0x9A, 0xA0, 0xC2):
        follows_visible[1:] &= (before[:-1] != marker_byte) | (before[1:] < 0x80)
    follows_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    return (follows_visible & is_whitespace(after)) | (
        follows_letter & ((after == ord(".")) | (after == ord(",")))
    )
