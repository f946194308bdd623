"""Remove byte strings that already occur in an earlier document, by sorting suffixes.

Suffixes are sorted only as deep as a match must be long. Sorting goes shallow,
then deep: a multikey sort by the leading bytes tells most suffixes apart. What
still agrees shares a long prefix and goes to blind tries, which store only where
strings branch: a suffix follows the branches without looking at the bytes
between them, and one comparison with the leaf it reaches shows where it belongs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.windows import SPANS, Segments, covered, repeated_spans, window_spans, with_spans
from termlens.llm.words import mix, text_slices

#: Depth in bytes of the multikey sort.
SHALLOW = 16


def _eights(data: np.ndarray) -> np.ndarray:
    """At each position, the next eight bytes as one big-endian number; zeros follow the end."""
    out = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        out[:-step] = (out[:-step] << np.uint64(8 * step)) | out[step:]
    return out[: len(data)]


def _symbols(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Bytes as symbols, hashed ``width`` at a time."""
    at = np.arange(len(data) + 1)
    eights = _eights(data)
    keys = eights >> np.uint64(8 * max(8 - width, 0))
    for step in _steps(width)[1:]:
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys[: len(data) - step] ^= eights[step:]  # what reaches past the end belongs to no string
        keys ^= keys >> np.uint64(32)
    return mix(keys), bounds, at[:-1], at[1:], data.tobytes()


def _steps(depth: int) -> list[int]:
    """Where to read eight bytes each to see ``depth`` bytes; the last may overlap those before."""
    last = max(depth - 8, 0)
    return [*range(0, last, 8), last]


def _split(groups: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by group, then key: the order, and the finer groups that result."""
    order = np.argsort(keys)
    groups = groups[order]
    if len(groups) and groups.max():
        ranks = keys[order]
        ranks = np.cumsum(np.append(False, ranks[1:] != ranks[:-1]))
        both = groups * (ranks[-1] + 1) + ranks
        again = np.argsort(both)
        order, both = order[again], both[again]
    else:
        both = keys[order]
    return order, np.cumsum(np.append(False, both[1:] != both[:-1])[: len(both)])


def _shared(suffixes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Without the suffixes that are alone in their group; groups must be in order."""
    sizes = np.bincount(groups)
    more = sizes[groups] > 1
    return suffixes[more], (np.cumsum(sizes > 1) - 1)[groups[more]]


def _hash_repeats(parts: list[np.ndarray]) -> np.ndarray:
    """The numbers, in order, of the strings whose hash another one has.

    A string is given by some of its parts. Most strings of a corpus occur once, and
    this finds them by sorting plain numbers: hash bits above, place below.
    """
    mixed = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    place_bits = np.uint64(len(mixed).bit_length())
    mixed = np.sort((mixed << place_bits) | np.arange(len(mixed), dtype=np.uint64))
    same = np.zeros(len(mixed) + 1, bool)
    same[1:-1] = (mixed[1:] >> place_bits) == (mixed[:-1] >> place_bits)
    repeats = mixed[same[1:] | same[:-1]] & np.uint64((1 << int(place_bits)) - 1)
    return np.sort(repeats).astype(np.int64)


def _first_difference(eights: np.ndarray, steps: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first bit in which two suffixes differ, or the number of bits if none does."""
    differ = np.full(len(left), 64 * len(steps))
    equal = np.arange(len(left))
    for i, step in enumerate(steps):
        bits = eights[left[equal] + step] ^ eights[right[equal] + step]
        some = bits != 0
        top = bits[some] & ~(bits[some] >> np.uint64(1))  # cannot round up to the next power of two
        differ[equal[some]] = 64 * i + 64 - np.frexp(top.astype(np.float64))[1]
        equal = equal[~some]
    return differ


class BlindTries:
    """One trie for each group of suffixes, all grown together.

    A trie knows the bit at which each node branches, and one suffix for each
    leaf. Leaf ``i`` is written ``~i`` where a node may stand as well. Each round
    sends all waiting suffixes down their tries. Those equal to the leaf that
    they reach stay there; of the others, one for each edge adds a branch.
    """

    def __init__(self, eights: np.ndarray, steps: list[int], suffixes: np.ndarray, groups: np.ndarray):
        self.eights, self.steps = eights, np.array(steps)
        heads = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        self.leaves, self.roots = suffixes[heads], ~np.arange(len(heads))
        self.branch, self.child = np.empty(0, np.int64), np.empty((0, 2), np.int64)
        self.leaf_of = np.zeros(len(suffixes), np.int64)
        self.leaf_of[heads] = np.arange(len(heads))
        waiting = np.delete(np.arange(len(suffixes)), heads)
        while len(waiting):
            waiting = self._insert(waiting, suffixes[waiting], groups[waiting])

    def _bit(self, suffixes: np.ndarray, bit: np.ndarray) -> np.ndarray:
        return ((self.eights[suffixes + self.steps[bit >> 6]] >> (63 - (bit & 63)).astype(np.uint64)) & np.uint64(1)).astype(np.int64)

    def _descend(self, suffixes: np.ndarray, groups: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow branches before bit ``limit``: the node or leaf reached, and the edge to it."""
        node, edge = self.roots[groups], ~groups
        going = np.flatnonzero(node >= 0)
        while len(going := going[self.branch[node[going]] < limit[going]]):
            at = node[going]
            side = self._bit(suffixes[going], self.branch[at])
            node[going], edge[going] = self.child[at, side], 2 * at + side
            going = going[node[going] >= 0]
        return node, edge

    def _insert(self, waiting: np.ndarray, suffixes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """One round; returns those that still wait."""
        node, _ = self._descend(suffixes, groups, np.full(len(waiting), 64 * len(self.steps)))
        differ = _first_difference(self.eights, self.steps, suffixes, self.leaves[~node])
        new = differ < 64 * len(self.steps)
        self.leaf_of[waiting[~new]] = ~node[~new]
        waiting, suffixes, groups, differ = waiting[new], suffixes[new], groups[new], differ[new]
        node, edge = self._descend(suffixes, groups, differ)
        edge, pick = np.unique(edge, return_index=True)
        leaf, at = len(self.leaves) + np.arange(len(pick)), len(self.branch) + np.arange(len(pick))
        side = self._bit(suffixes[pick], differ[pick])
        below = np.stack([node[pick], node[pick]], axis=1)
        below[np.arange(len(pick)), side] = ~leaf
        top = edge < 0
        self.roots[~edge[top]] = at[top]
        self.child.reshape(-1)[edge[~top]] = at[~top]
        self.child, self.branch = np.concatenate([self.child, below]), np.append(self.branch, differ[pick])
        self.leaves = np.append(self.leaves, suffixes[pick])
        self.leaf_of[waiting[pick]] = leaf
        return np.delete(waiting, pick)

    def ranks(self) -> np.ndarray:
        """For each suffix, the rank of its leaf: trie by trie, and in each from left to right."""
        order = np.argsort(self.branch, kind="stable")
        levels = np.split(order, np.flatnonzero(np.diff(self.branch[order])) + 1)
        size, begin, rank = np.ones(len(self.branch) + 1, np.int64), np.zeros(len(self.branch), np.int64), np.zeros(len(self.leaves), np.int64)
        for at in reversed(levels):  # nodes branch after their parents; a leaf reads the last entry, 1
            size[at] = size[np.maximum(self.child[at], -1)].sum(axis=1)

        def put(node: np.ndarray, start: np.ndarray) -> None:
            inner = node >= 0
            begin[node[inner]], rank[~node[~inner]] = start[inner], start[~inner]

        sizes = size[np.maximum(self.roots, -1)]
        put(self.roots, np.cumsum(sizes) - sizes)
        for at in levels:
            left, right = self.child[at].T
            put(left, begin[at])
            put(right, begin[at] + size[np.maximum(left, -1)])
        return rank[self.leaf_of]


def equal_prefixes(data: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``(suffixes, groups)`` of those that share their first ``depth`` bytes with another.

    ``suffixes`` are positions in ``data`` with at least ``depth`` bytes after
    them. The result is in suffix order, equal prefixes in groups 0, 1, 2, ...
    """
    eights = _eights(data)
    if depth < 8:
        eights >>= np.uint64(8 * (8 - depth))
    steps = _steps(depth)
    suffixes = suffixes[_hash_repeats([eights[suffixes + step] for step in {steps[0], steps[len(steps) // 2], steps[-1]}])]
    groups = np.zeros(len(suffixes), np.int64)
    for step in [s for s in steps if s < SHALLOW]:
        order, groups = _split(groups, eights[suffixes + step])
        suffixes, groups = _shared(suffixes[order], groups)
    deep = [s for s in steps if s >= SHALLOW]
    if deep and len(suffixes):
        ranks = BlindTries(eights, deep, suffixes, groups).ranks()
        order = np.argsort(ranks, kind="stable")
        suffixes, groups = _shared(suffixes[order], ranks[order])
    return suffixes, groups


def string_spans(docs: DataFrame, size: int) -> DataFrame:
    """Byte ranges covered by strings of ``size`` bytes that also start in an earlier document."""

    def find(pieces: list[Segments]) -> pa.RecordBatch:
        runs = Segments(*(np.concatenate([getattr(p, c) for p in pieces]) for c in ("doc", "tie", "begin", "windows")), b"")
        data = np.frombuffer(b"".join(p.text for p in pieces), np.uint8)
        run = np.repeat(np.arange(len(runs.windows)), runs.windows)
        places = np.arange(len(run)) + (size - 1) * run  # each run ends in bytes where no string starts
        suffixes, groups = equal_prefixes(data, places, size)
        repeated = np.zeros(len(run), bool)
        if len(suffixes):
            window = np.searchsorted(places, suffixes)
            doc = runs.doc[run[window]]
            earliest = np.minimum.reduceat(doc, np.flatnonzero(np.append(True, groups[1:] != groups[:-1])))
            repeated[window] = doc > earliest[groups]
        return window_spans(runs, np.arange(len(runs.windows)), repeated, size)

    width = (size + 1) // 2  # long enough to be rare, so that most strings need not travel
    return repeated_spans(docs, partial(_symbols, width=width), size, width, b"", False, find, count_first=True)


def remove_repeated_strings(docs: DataFrame, size: int = 50) -> DataFrame:
    """``docs`` with ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte of the UTF-8 text is removed if a string of ``size`` bytes covers it
    that also starts in a document with a smaller ``doc_id``. Strings are judged
    on the input. ``kept_bytes`` is binary, since a match may end inside a
    character; ``n_spans`` counts the stretches removed.

    Null text counts as empty. Documents without a ``doc_id`` come before all
    others and, like different texts under one ``doc_id``, leave each other
    alone. All columns of ``docs`` stay; one that has the name of a new column is
    replaced.
    """
    new = ["kept_bytes", "n_bytes", "n_removed", "n_spans"]
    joined = with_spans(docs.drop(*new), string_spans(docs, size))
    names = [c for c in joined.columns if c != SPANS]
    schema = joined.drop(SPANS).withColumns({new[0]: F.lit(b"")} | {c: F.lit(0).cast("long") for c in new[1:]}).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in text_slices(batch["text"]):
                gone = covered(batch[SPANS], low, high, bounds)
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edge = bounds[:-1][bounds[:-1] < len(gone)]
                begins[edge] = gone[edge]
                removed, spans = (np.concatenate([[0], np.cumsum(x)])[bounds] for x in (gone, begins))
                offsets = (bounds - removed).astype(np.int32)
                kept = pa.BinaryArray.from_buffers(pa.binary(), high - low, [None, pa.py_buffer(offsets), pa.py_buffer(data[~gone])])
                counts = [pa.array(np.diff(x)) for x in (bounds, removed, spans)]
                yield pa.RecordBatch.from_arrays([*(batch[n].slice(low, high - low) for n in names), kept, *counts], [*names, *new])

    return joined.mapInArrow(cut, schema)


def repeated_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the bytes removed as repeated strings and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
