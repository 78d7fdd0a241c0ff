"""Vectorised word tokenisation of text batches within a task, without allocating a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word separator bytes. All are ASCII, so a split never falls inside a UTF-8 sequence.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Matches a word delimited by WHITE_SPACE, for use with Spark's built-in regex functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text to tokenise at a time.
SLICE_BYTES = 2 * 2**20


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts. The words of text ``i`` are ``values[first[i] : first[i + 1]]``."""

    values: pa.LargeBinaryArray
    first: np.ndarray
    # Start and end of each word, and start of each text, as byte offsets into the concatenated texts.
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def split_words(texts: pa.Array, separators: bytes, fold_case: bool) -> WordBatch:
    """Split texts into words on ``separators``, lower-casing A-Z if ``fold_case``. A null text has no words."""
    byte_map = bytes(32 if byte in separators else byte for byte in range(256))
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b""]).translate(
        byte_map.lower() if fold_case else byte_map
    )

    in_word = np.frombuffer(data, np.uint8) != 32
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[0::2], boundaries[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.translate(None, b" "))]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)

    text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return WordBatch(
        values, np.searchsorted(starts, text_starts), starts, ends, text_starts
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, each at most ``slice_bytes`` plus one text, to bound a task's memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])
