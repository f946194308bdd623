import random

import numpy as np

from termlens.llm import decontamination as dc


def _plain_score(a, b):
    """Smith-Waterman, cell by cell."""
    table = [[0.0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -dc.PENALTY), table[i - 1][j] - dc.PENALTY, table[i][j - 1] - dc.PENALTY)
    return max(map(max, table)) / len(a)


def test_alignment_equals_plain_table():
    rng = np.random.default_rng(4)
    items = [rng.integers(5, 12, rng.integers(1, 15)).astype(np.uint64) for _ in range(60)]
    passages = [rng.integers(5, 12, rng.integers(1, 30)).astype(np.uint64) for _ in range(60)]
    wanted = [_plain_score(a, b) for a, b in zip(items, passages, strict=True)]
    assert np.allclose(dc.align(items, passages), wanted, atol=1e-5)
    assert (dc.most(items, passages) >= np.array(wanted) - 1e-5).all()


def test_copies_are_found_and_clean_documents_left_alone(spark, monkeypatch):
    rng = random.Random(2)
    common = ["of", "the", "and", "is"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else f"w{rng.randrange(4000)}"
    text = lambda n: [word() for _ in range(n)]
    items = {i: text(rng.randrange(25, 60)) for i in range(30)}
    docs, wanted = [], set()
    for doc in range(300):
        words = text(rng.randrange(0, 200))
        if doc % 5 == 0:
            item = 0 if doc % 2 else rng.randrange(30)  # one item is in many documents
            copy = [("edited" if doc % 3 == 0 and rng.random() < 0.15 else w).title() for w in items[item]]
            at = rng.randrange(len(words) + 1)
            words[at:at] = copy
            wanted.add((doc, item))
        docs.append((doc, ", ".join(words), "clash"))
    docs += [(None, None, "x"), (900, "", "x"), (901, "the", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, leaks string").repartition(3)
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in items.items()), (98, None), (99, "..")], "item_id long, text string")
    for at_once in (20_000, 9):
        monkeypatch.setattr(dc, "ITEMS_AT_ONCE", at_once)
        rows = dc.with_leaks(frame, benchmark).collect()
        assert len(rows) == len(docs)
        assert {(r.doc_id, leak.item_id) for r in rows for leak in r.leaks} == wanted


def test_one_edited_passage_in_many_documents(spark):
    item = [f"w{i}" for i in range(40)]
    edited = [f"new{i}" if i % 5 == 4 and i < 20 else w for i, w in enumerate(item)]  # over a quarter of the item's seeds are gone
    rng = random.Random(6)
    other = lambda: [f"v{rng.randrange(5000)}" for _ in range(60)]
    docs = [(i, " ".join([*other(), *(edited if i < 50 else []), *other()])) for i in range(80)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = dc.with_leaks(frame, benchmark).collect()
    assert {r.doc_id for r in found if r.leaks} == set(range(50))


def test_hits_come_in_parts(monkeypatch):
    rng = np.random.default_rng(8)
    seeds = dc.Seeds.of([(i, rng.integers(0, 3, 12).astype(np.uint64)) for i in range(9)])
    grams = np.concatenate([rng.choice(seeds.grams, 70), np.arange(9, dtype=np.uint64)])
    wanted = [(i, j) for i, g in enumerate(grams) for j, s in enumerate(seeds.grams) if g == s]
    for at_once in (1 << 20, 10):
        monkeypatch.setattr(dc, "HITS_AT_ONCE", at_once)
        assert [pair for at, seed in seeds.hits(grams) for pair in zip(at.tolist(), seed.tolist(), strict=True)] == wanted


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.with_leaks(docs, none).first().leaks == []
    some = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    assert dc.with_leaks(docs.limit(0), some).count() == 0
    assert dc.with_leaks(docs, some.union(some)).first().leaks[1].score == 1
