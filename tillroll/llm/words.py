"""Vectorised Karp-Rabin fingerprints of the words of a batch of texts.

Texts arrive as Arrow string columns.  Their bytes are cut into words and fingerprinted with prefix
sums over whole chunks of documents, so no Python code runs per document or per word.  Sums wrap at
64 bits; powers of an odd base have inverses there, which turns the difference of two prefix sums
into a fingerprint that does not depend on where the words stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))

#: For matching that ignores case and punctuation: ASCII letters folded, other ASCII signs separate words.
FOLDED = BYTE_VALUES.copy()
FOLDED[65:91] = BYTE_VALUES[97:123]
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i for i < n, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        table = []
        for b in (base, pow(base, -1, 1 << 64)):
            factors = np.full(size, b, np.uint64)
            factors[0] = 1
            table.append(np.cumprod(factors, dtype=np.uint64))
        if n > 8 * CHUNK_BYTES:  # of use for one huge text only
            return table[0], table[1]
        _powers[base] = (table[0], table[1])
    return _powers[base]


def prefix_sums(values: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values) + 1)[0][:len(values)], out=sums[1:])
    return sums


def between(sums: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Fingerprints of the values from start up to end, wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(base, len(sums))[1][start])


def window_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """The fingerprint of the n words from each word on; windows over two documents are the caller's to drop."""
    if len(codes) < n:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(codes, WORD_BASE)
    return mix((sums[n:] - sums[:-n]) * powers(WORD_BASE, len(sums))[1][:len(codes) - n + 1])


class Chunk:
    """The words of consecutive documents.

    rows: which rows of the batch; data: their bytes; bounds: each document's first byte and the end;
    start, end: each word's bytes; first: each document's first word and the end; codes: fingerprints.
    """

    def __init__(self, rows: range, data: np.ndarray, bounds: np.ndarray, separators: np.ndarray, values: np.ndarray):
        self.rows, self.data, self.bounds = rows, data, bounds
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~separators[data]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        begins[edges] = inside[edges + 1]
        ends[edges - 1] = inside[edges]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, bounds)
        self.byte_sums = prefix_sums(values[data], BYTE_BASE)
        self.codes = between(self.byte_sums, self.start, self.end, BYTE_BASE)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Each word's document, counted within the chunk."""
        return np.repeat(np.arange(len(self.rows)), self.counts)

    def room(self) -> np.ndarray:
        """How many words each word's document has from it on."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.start))


def chunks(texts: pa.Array, separators: np.ndarray = WHITE, values: np.ndarray = BYTE_VALUES,
           limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of about `limit` bytes; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        stop = min(stop, n)
        yield Chunk(range(row, stop), data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row],
                    separators, values)
        row = stop


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """A list column: the first counts[0] values, the next counts[1], and so on."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A list column's values, and where each row's begin, with the end; a null list is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    counts = np.asarray(column.value_lengths().fill_null(0))
    return np.asarray(column.flatten()), np.concatenate([[0], np.cumsum(counts)])
