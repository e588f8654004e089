"""Vectorized work on the UTF-8 bytes of many texts at once.

Arrow keeps a column of texts as one buffer of bytes with offsets.  The
functions here hash words and windows straight on that buffer, so no task
runs Python once per word.  Batches are cut into slabs of about a megabyte,
which bounds the memory a task needs whatever the length of its texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 3


def slabs(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLAB_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges of about ``size`` bytes of text; one longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts end to end, and where each text starts and ends."""
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each span, independent of where the span lies."""
    size = 1 << max(20, int(codes.size).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(codes.size + 1, np.uint64)
    np.cumsum(codes * powers[: codes.size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def byte_codes(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit code for each byte; with ``fold_case`` A-Z count as a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_FOLDED = byte_codes(True)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of bytes that are not white space."""
    inside = ~_SPACE[data]
    edge = np.zeros(data.size + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(offsets, first, side="right") - 1


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word shingles of each text, ordered by text and hash.

    Returns the hashes and the offsets of each text's set.  A text with fewer
    words has its whole sequence as the only shingle; one without words has none.
    """
    data, offsets = utf8(texts)
    if not data.size:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    starts, ends, owner = word_spans(data, offsets)
    hashes = span_hashes(_FOLDED[data], starts, ends)
    counts = np.bincount(owner, minlength=len(texts))
    last = np.cumsum(counts)
    rest = last[owner] - np.arange(owner.size)
    first = rest == counts[owner]
    heads = np.flatnonzero((rest >= words) | first)
    length = np.minimum(rest[heads], words)
    total = length.astype(np.uint64)
    for k in range(words):
        more = length > k
        at = np.where(more, heads + k, 0)
        total = mix(total + np.where(more, hashes[at], np.uint64(k)))
    owner = owner[heads]
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    new = np.ones(total.size, bool)
    new[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    total, owner = total[new], owner[new]
    return total, np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
