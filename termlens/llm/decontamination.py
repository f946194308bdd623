"""Find passages of a benchmark's test items in training documents.

Short n-grams of each item serve as seeds, all of them, however common they are:
an edited copy may have kept only the common ones.
Where a document has a seed, the passage around it is aligned with the item by
the Smith-Waterman method, word by word. So edited and paraphrased copies score
too, and a chance n-gram does not. Most chance n-grams are told by a cheaper upper
bound of that score, and their passages are not aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.words import letters, shingles, slice_hashes, text_slices, word_bounds

SEED_WORDS = 3

#: An alignment scores this much per mismatched or skipped word, and 1 per match.
PENALTY = 0.5

#: Share of an item's words that a passage must reach as its score.
THRESHOLD = 0.5

#: Items that are looked for at once. They are sent to every task, so larger benchmarks are handled in parts.
ITEMS_AT_ONCE = 20_000

#: Pairs of a seed and a place in a text that are looked at together, about. This bounds memory.
HITS_AT_ONCE = 1 << 20

_FILTER_BITS = 20
LEAKS_TYPE = "array<struct<item_id: bigint, score: double, first_word: bigint, last_word: bigint>>"


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, word hashes, first word of each text)`` for runs of whole texts."""
    for low, _, data, bounds in text_slices(texts):
        data = letters(data)
        starts, ends, first = word_bounds(data, bounds)
        yield low, slice_hashes(data, starts, ends), first


@dataclass
class Seeds:
    """Seeds in hash order, each with its item and its place there."""

    items: list[tuple[int | None, np.ndarray]]
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int | None, np.ndarray]]) -> Seeds:
        sizes = np.array([len(w) for _, w in items], np.int64)
        grams, begins = shingles(np.concatenate([np.empty(0, np.uint64), *(w for _, w in items)]), np.concatenate([[0], np.cumsum(sizes)]), SEED_WORDS)
        item = np.repeat(np.arange(len(items)), np.diff(begins))
        order = np.argsort(grams, kind="stable")
        return cls(items, grams[order], item[order], (np.arange(len(grams)) - begins[item])[order])

    def hits(self, grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(place among grams, seed)`` for all equal pairs, some at a time."""
        marks = np.zeros(1 << _FILTER_BITS, bool)
        low = np.uint64((1 << _FILTER_BITS) - 1)
        marks[self.grams & low] = True
        at = np.flatnonzero(marks[grams & low])
        first, last = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        some = last > first
        at, first, counts = at[some], first[some], (last - first)[some]
        part = np.cumsum(counts) // HITS_AT_ONCE
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(at) else []
        for i, j in zip(cuts[:-1], cuts[1:], strict=True):
            n = counts[i:j]
            yield np.repeat(at[i:j], n), np.repeat(first[i:j] - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _padded(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Items and passages as the rows of two tables, whose padding never matches."""
    a, b = np.zeros((len(items), max(map(len, items))), np.uint64), np.ones((len(items), max(map(len, passages))), np.uint64)
    for i, (item, passage) in enumerate(zip(items, passages, strict=True)):
        a[i, : len(item)], b[i, : len(passage)] = item, passage
    return a, b


def most(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """What :func:`align` gives at most: as if every word of the passage that the item has anywhere were a match."""
    a, b = _padded(items, passages)
    known = np.zeros(b.shape, bool)
    for i in range(a.shape[1]):
        known |= a[:, i, None] == b
    sums = np.zeros((len(b), b.shape[1] + 1), np.float32)
    np.cumsum(np.where(known, np.float32(1), np.float32(-PENALTY)), axis=1, out=sums[:, 1:])
    return (sums - np.minimum.accumulate(sums, axis=1)).max(axis=1) / np.array([len(x) for x in items])


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """The best local alignment score of each passage with its item, as a share of the item's length."""
    a, b = _padded(items, passages)
    rows, columns = a.shape[1], b.shape[1]
    drift = (PENALTY * np.arange(columns)).astype(np.float32)
    above, best = np.zeros((len(items), columns + 1), np.float32), np.zeros(len(items), np.float32)
    for i in range(rows):
        here = np.where(a[:, i, None] == b, above[:, :-1] + 1, above[:, :-1] - PENALTY)
        here = np.maximum(np.maximum(here, above[:, 1:] - PENALTY), 0)
        here = np.maximum.accumulate(here + drift, axis=1) - drift  # gaps within the row
        above[:, 1:] = here
        best = np.maximum(best, here.max(axis=1))
    return best / np.array([len(x) for x in items])


def find_leaks(seeds: Seeds, words: np.ndarray, first: np.ndarray, threshold: float) -> list[list[tuple]]:
    """For each text, ``(item_id, score, first word, last word)`` of the items found in it."""
    found: list[list[tuple]] = [[] for _ in range(len(first) - 1)]
    grams, begins = shingles(words, first, SEED_WORDS)
    best: dict[tuple[int, int], tuple] = {}
    for at, seed in seeds.hits(grams):
        _align_hits(seeds, words, first, begins, at, seed, threshold, best)
    for (i, _), leak in sorted(best.items()):
        found[i].append(leak)
    return found


def _align_hits(seeds: Seeds, words: np.ndarray, first: np.ndarray, begins: np.ndarray, at: np.ndarray, seed: np.ndarray, threshold: float, best: dict[tuple[int, int], tuple]) -> None:
    """Align the passages around hits and keep the best leak of each text and item in ``best``."""
    text = np.searchsorted(begins, at, "right") - 1
    item = seeds.item[seed]
    sizes = np.array([len(w) for _, w in seeds.items])[item]
    # Seeds that suggest nearly the same place for the item share one passage.
    step = np.maximum(sizes // 2, 1)
    spot = np.unique(np.stack([text, item, (at - begins[text] - seeds.place[seed]) // step]), axis=1)
    text, item = spot[:2]
    sizes = np.array([len(w) for _, w in seeds.items])[item]
    step = np.maximum(sizes // 2, 1)
    low = first[text] + np.maximum(spot[2] * step - sizes // 4, 0)
    high = np.minimum(low + 2 * sizes + 2, first[text + 1])
    order = np.argsort(sizes, kind="stable")
    cells = np.cumsum(sizes[order])
    for part in np.split(order, np.searchsorted(cells, np.arange(1 << 16, cells[-1], 1 << 16))):
        if not len(part):
            continue
        pairs = [seeds.items[i][1] for i in item[part]], [words[a:b] for a, b in zip(low[part], high[part], strict=True)]
        some = np.flatnonzero(most(*pairs) >= threshold - 1e-4)  # sums are rounded
        if not len(some):
            continue
        part, scores = part[some], align(*([x[i] for i in some] for x in pairs))
        for i, score in zip(part.tolist(), scores.tolist(), strict=True):
            key = int(text[i]), int(item[i])
            if score >= threshold and score > best.get(key, (0, 0))[1]:
                best[key] = (seeds.items[key[1]][0], score, int(low[i] - first[key[0]]), int(high[i] - first[key[0]]) - 1)


def with_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items found in each text, an empty list for clean ones.

    ``benchmark`` has ``item_id, text``. A leak is ``(item_id, score, first_word,
    last_word)``: the best alignment of the item as a share of its words, and
    the passage searched, in words of the text. Case and ASCII punctuation do
    not matter. Null and empty texts have no leaks; items without words are
    found nowhere; items of up to three words count only as a whole. Repeated
    items are reported each. All columns of ``docs`` stay; one named ``leaks`` is
    replaced.
    """
    docs = docs.drop("leaks")
    names = docs.columns
    parts = benchmark.count() // ITEMS_AT_ONCE + 1
    found = docs.withColumn("leaks", F.array().cast(LEAKS_TYPE))
    schema = found.schema
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select(F.col("item_id").cast("long"), "text").toArrow()
        items = [(rows["item_id"][low + i].as_py(), words[a:b]) for low, words, first in _words(rows["text"]) for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)) if b > a]
        if not items:
            continue
        shared = docs.sparkSession.sparkContext.broadcast(Seeds.of(items))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]))
            for batch in batches:
                new = [leaks for _, words, first in _words(batch["text"]) for leaks in find_leaks(shared.value, words, first, threshold)]
                leaks = [old + own for old, own in zip(([tuple(x.values()) for x in old] for old in batch["leaks"].to_pylist()), new, strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(leaks, kind)], [*names, "leaks"])

        found = found.mapInArrow(search, schema)
    return found


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item found in it, with the score and the passage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", F.inline("leaks"))
