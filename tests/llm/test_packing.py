import random
from collections import defaultdict

import numpy as np
import pytest

from termlens.llm import packing


def _replay(sizes, sources, copies, room, bins):
    """Check each choice against a scan of all bins open at that time."""
    state = {}
    for i in np.argsort(-sizes, kind="stable"):
        fits = [b[0] for b in state.values() if b[0] >= sizes[i] and sources[i] not in b[1] and copies[i] not in b[2]]
        assert (bins[i] in state) == bool(fits)
        one = state.setdefault(bins[i], [room, set(), set()])
        assert one[0] == min(fits, default=room)
        one[0] -= sizes[i]
        one[1].add(sources[i])
        one[2].add(copies[i])


@pytest.mark.parametrize("seed", range(6))
def test_best_fit_is_as_tight_as_a_full_scan(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(0, 60, 400)
    sources, copies = np.where(rng.random(400) < 0.3, 0, rng.integers(1, 90, 400)), rng.integers(0, 300, 400)
    bins, places = packing.best_fit(sizes, sources, copies, 100)
    used = np.bincount(bins, sizes)
    assert used.max() <= 100
    for b in np.unique(bins):
        own = np.flatnonzero(bins == b)
        assert len(set(sources[own])) == len(set(copies[own])) == len(own)
        own = own[np.lexsort([sizes[own], places[own]])]
        assert (places[own] == np.cumsum(sizes[own]) - sizes[own]).all()
    _replay(sizes, sources, copies, 100, bins)


def test_near_copies_are_kept_apart(spark):
    rng = random.Random(3)
    rows = []
    for group in range(25):
        words = [f"w{rng.randrange(3000)}" for _ in range(200)]
        for _ in range(4):
            copy = list(words)
            for at in rng.sample(range(200), 2):  # two edited words leave over 80 % of the runs in common with the original
                copy[at] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows), f"s{len(rows)}", " ".join(copy)))
        rows.append((len(rows), f"s{len(rows)}", " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sequences = defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        sequences[r.sequence].append(r.doc_id // 5)
    assert sum(map(len, sequences.values())) == len(rows)
    assert all(len(set(own)) == len(own) for own in sequences.values())


def test_every_word_has_a_place(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 60)
    rng = random.Random(1)
    rows = [(i, f"s{rng.randrange(12)}" if i % 3 else "hot", " ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([0, 3, 40, 90, 350]))), "clash") for i in range(200)]
    rows += [(None, None, None, "x"), (5, "s1", "a b", "x"), (5, "s1", "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, place string").repartition(3)
    found = packing.pack_documents(docs, 100).collect()
    words, sequences = defaultdict(int), defaultdict(list)
    for r in found:
        words[r.doc_id] += r.n_words
        sequences[r.sequence].append(r)
    wanted = defaultdict(int)
    for doc_id, _, text, _ in rows:
        wanted[doc_id] += len((text or "").split())
    assert words == wanted
    for own in sequences.values():
        assert sum(r.n_words for r in own) <= 100
        assert len({r.source for r in own}) == len(own)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_columns_may_have_any_name(spark):
    rows = [(1, "a b c", "x", 7, 8, 9), (2, None, "x", 7, 8, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, task int, set_key int, _words int")
    found = packing.pack_documents(docs)
    assert found.columns[:5] == ["doc_id", "source", "task", "set_key", "_words"]
    assert sorted((r.doc_id, r.task, r.set_key, r._words, r.n_words) for r in found.collect()) == [(1, 7, 8, 9, 3), (2, 7, 8, 9, 0)]
