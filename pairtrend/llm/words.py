"""Words of whole texts, handled an Arrow batch at a time.

A word is a longest run of characters other than space and the control
characters 9 to 13 (tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD = r"[^\x20\x09-\x0D]+"
_SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about 4 MB of text, or a single longer one.

    What Arrow no longer uses goes back to the system after each, as workers live on.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES
        edges = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Codes of all words in order, their vocabulary, and where each text starts.

    The words of text ``i`` are ``codes[starts[i]:starts[i + 1]]``.  ``lower``
    turns A-Z into lower case first.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    starts = lists.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:
        keep = codes != empty
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        codes = codes[keep]
    return codes, encoded.dictionary, starts


def hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    words = vocabulary.cast(pa.binary()).to_pylist()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits well spread, distinct for distinct input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive word hashes."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    for k in range(length if count else 0):
        out = mixed(out + words[k:k + count] + np.uint64(k + 1))
    return out
