import random
import re

import numpy as np
import pytest

from termlens.llm import jaccard_join as jj
from termlens.llm.components import components


def _brute_force(rows, n, percent):
    sets = {}
    for key, text in rows.items():
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in keys}


def _texts(seed):
    """Made-up families of edited copies around the threshold, with common passages and odd rows."""
    rng = random.Random(seed)
    common = [f"c{i}" for i in range(30)]
    texts = [None, "", " \n", "one", "ONE", "one two", "Éa éa", "éa éa"]
    for family in range(14):
        words = [f"f{family}w{rng.randrange(200)}" for _ in range(rng.choice([3, 8, 40, 120, 300]))]
        if family % 2:
            words[1:1] = common
        for _ in range(rng.randrange(1, 14)):
            copy = list(words)
            for _ in range(rng.randrange(0, max(2, len(words) // 25))):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("n", "percent", "seed"), [(3, 90, 1), (5, 80, 2), (2, 55, 3)])
def test_groups_equal_brute_force(spark, monkeypatch, n, percent, seed):
    if seed != 1:  # several counting tasks, and groups cut into blocks
        monkeypatch.setattr(jj, "BUCKET_BYTES", 5000)
        monkeypatch.setattr(jj, "GROUP_GRAMS", 700)
    rows = dict(enumerate(_texts(seed), 5))
    docs = spark.createDataFrame([(k, t, "clash") for k, t in rows.items()], "doc_id long, text string, size string").repartition(3)
    found = jj.similar_documents(docs, n, percent).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _brute_force(rows, n, percent)


def test_common_runs_link_no_sets_but_similar_sets_share_a_stretch():
    rng = np.random.default_rng(5)
    common = rng.integers(0, 2**64, 3000, np.uint64)  # every n-gram below occurs in many sets
    for percent, size in [(90, 10), (90, 47), (90, 400), (80, 4), (80, 31), (80, 300)]:
        for _ in range(100):
            own = np.sort(rng.choice(common, size, replace=False))
            changed = (100 - percent) * size // (100 + percent)
            other = np.sort(np.concatenate([rng.choice(own, size - changed, replace=False), rng.integers(0, 2**64, changed, np.uint64)]))
            assert changed == 0 or np.intersect1d(jj.stretches(own, percent), jj.stretches(other, percent)).size
    sent = [set(jj.stretches(np.sort(rng.choice(common, 400, replace=False)), 90).tolist()) for _ in range(300)]
    assert len(set().union(*sent)) == sum(map(len, sent))


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "a b c d"), (None, "x"), (3, "a b c d"), (3, "a b c d"), (2, "A b C d"), (None, None)]
    found = jj.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 2), (2, 2), (3, 2), (3, 2)]
    assert jj.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chains_have_one_root(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(90, 80), (80, 90), (70, 70)], "a long, b long").repartition(4)
    found = {r.node: r.root for r in components(edges).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {80: 80, 90: 80}
