"""Sets of hashed word shingles for a batch of texts, computed on whole Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

# Odd multipliers: one raised to a byte's position makes a word's hash, the others tell the
# places within a shingle apart.
BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
PLACE = np.array([3, 5, 7, 11, 13], dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)


# Bytes of text whose hashes are computed at a time: each needs some 80 bytes of memory.
SLICE_BYTES = 1 << 20


def in_slices(batches: Iterator[pa.RecordBatch], text_col: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text, or of one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xD6E8FEB86659FD93)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts, A-Z lower-cased, and where each text's begin.

    Words are runs of anything but ASCII white space. A NULL text has none. Word i of text t
    is `hashes[begins[t] + i]`; `begins` has one more entry than there are texts.
    """
    texts = pa.array(texts.fill_null("") if texts.null_count else texts, pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    in_word = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True  # a word ends with its text
    before = np.concatenate(([False], in_word))
    after = np.concatenate((in_word, [False]))
    begin = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64) + np.uint64(1)
    # A word's hash is its bytes weighted by powers of the base, counted from its first byte.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(folded * _powers(int(BYTE_BASE), len(data) - 1), dtype=np.uint64)))
    back = _powers(pow(int(BYTE_BASE), -1, 1 << 64), len(data) - 1)
    return _mixed((sums[end] - sums[begin]) * back[begin]), np.searchsorted(begin, offsets)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct five-word shingles as sorted 64-bit hashes.

    A text of fewer words is one shingle, a text without words an empty set.
    """
    words, begins = word_hashes(texts)
    padded = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))
    windows = np.full(len(words), SHINGLE_WORDS, dtype=np.uint64)
    for place, factor in enumerate(PLACE):
        windows += padded[place : place + len(words)] * factor
    windows = _mixed(windows)
    sets = []
    for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
        n = end - begin
        if 0 < n < SHINGLE_WORDS:
            sets.append(_mixed(np.uint64(n) + (words[begin:end] * PLACE[:n]).sum(dtype=np.uint64, keepdims=True)))
        else:
            sets.append(np.unique(windows[begin : end - SHINGLE_WORDS + 1]) if n else words[:0])
    return sets
