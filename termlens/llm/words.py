"""Words and word windows of many texts at once, as numpy arrays.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
Everything here works on an Arrow string array: one pass over its bytes gives
the words of all its texts, so no Python code runs per word.

Hashes are polynomials modulo 2**64, taken from running sums: the hash of any
slice is a difference of two sums, shifted back to a common power. They depend
on the bytes alone, so every task of a job computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 2), base, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if len(table) <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, n + 1)[starts])


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, bounds)`` for runs of whole texts.

    ``data`` holds the UTF-8 bytes of texts ``first`` to ``last - 1`` and
    ``bounds`` where each begins and ends in it. A null counts as empty text.
    A run is about ``limit`` bytes; a longer text forms a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)`` of the words: byte positions, and per text its first word's number.

    ``first`` has one entry more than there are texts, so text ``i`` owns words
    ``first[i]`` to ``first[i + 1] - 1``.
    """
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]  # a word stops where its text stops
    starts[edge] = inside[edge + 1]
    ends[edge - 1] = inside[edge]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def folded(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


_LETTERS = np.ones(256, bool)
_LETTERS[:128] = [chr(c).isalnum() for c in range(128)]


def letters(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and ASCII punctuation turned into spaces."""
    return np.where(_LETTERS[data], folded(data), np.uint8(32))


def shingles(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, and per text the number of its first one.

    ``words`` are word hashes and ``first`` is as in :func:`word_bounds`. A
    text with fewer than ``n`` words, but at least one, has one shingle: all of it.
    """
    lengths = np.diff(first)
    counts = np.where(lengths >= n, lengths - n + 1, np.minimum(lengths, 1))
    begins = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(lengths)), counts)
    starts = first[owner] + np.arange(begins[-1]) - begins[owner]
    return slice_hashes(words, starts, np.minimum(starts + n, first[owner + 1])), begins
