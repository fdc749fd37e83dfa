"""Words of many texts at once, as 64-bit hashes.

The text operators that need word identities rather than words (shingles,
hashed model terms) share this tokenizer. Everything runs on Arrow and numpy
buffers of one batch; no Python object is made per word occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# A batch is cut into pieces of about this many text bytes, so that memory
# follows the piece (or one very long text), not the number of rows in a batch.
PIECE_BYTES = 4_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finalizer)."""
    z = values.astype(np.uint64, copy=True)
    z += _GOLDEN
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


def pieces(batch: pa.RecordBatch, text_column: str = "text",
           piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch holding about ``piece_bytes`` of text each, at least one row."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + piece_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def hash_strings(words: pa.Array, key: str = "first  hash text") -> np.ndarray:
    """A 64-bit hash of each string, each distinct string hashed once. Another
    ``key`` of 16 characters gives an independent hash."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
    hashes = pd.util.hash_array(distinct, hash_key=key, categorize=False)
    return hashes[coded.indices.to_numpy()]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words between white space ``[\\x20\\x09-\\x0D]``, with A-Z lower-cased.

    Returns the words of all texts in a row and the bounds of each text's
    words: text i has ``words[bounds[i]:bounds[i + 1]]``. A null text has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    real = pc.greater(pc.binary_length(words), 0)
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real), kept[bounds]


# ASCII letters in lower case and every non-ASCII byte stay, the rest becomes a space.
_LETTERS = np.frombuffer(bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20
                               for b in range(256)).lower(), np.uint8)


def letters_only(texts: pa.Array) -> pa.Array:
    """Texts with spaces for ASCII digits, marks and controls, and A-Z lower-cased.
    Each text keeps its length in bytes; a null text becomes empty."""
    filled = pc.fill_null(texts, "")
    _, offsets, data = filled.buffers()
    mapped = _LETTERS[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(filled.type, len(filled), [None, offsets, pa.py_buffer(mapped)],
                                 offset=filled.offset)


# ASCII letters in lower case, digits and every non-ASCII byte stay, the rest becomes a space.
_WORD_BYTES = np.frombuffer(bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20
                                  for b in range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class WordSpans:
    """Where the words of some texts stand.

    ``data`` holds the bytes of all texts in a row, each with one space behind
    it, A-Z lower-cased and all that is no word turned into spaces. Word i is
    ``data[starts[i]:ends[i]]``; text j has the words ``bounds[j]:bounds[j + 1]``
    and starts at ``offsets[j]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def words(self) -> pa.Array:
        """All words as strings."""
        ends = np.append(0, np.cumsum(self.ends - self.starts)).astype(np.int32)
        return pa.StringArray.from_buffers(len(self.starts), pa.py_buffer(ends),
                                           pa.py_buffer(self.data[self.data != 0x20]))

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def word_spans(texts: pa.Array) -> WordSpans:
    """Find words, runs of ASCII letters and digits and non-ASCII characters. A
    null text has none."""
    padded = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32)[
        padded.offset:padded.offset + len(padded) + 1].astype(np.int64)
    data = _WORD_BYTES[np.frombuffer(padded.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    offsets -= offsets[0]
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = data != 0x20
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    return WordSpans(data, offsets, starts, ends, np.searchsorted(starts, offsets))
