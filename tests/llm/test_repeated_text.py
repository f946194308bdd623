import random
import re

import numpy as np
import pytest

from termlens.llm import windows
from termlens.llm.repeated_bytes import equal_prefixes, remove_repeated_strings
from termlens.llm.repeated_passages import remove_repeated_passages


def _texts(seed, n=60):
    """Made-up documents that share passages, with odd rows among them."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)] + ["é", "日本", "x,"]
    passage = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    shared = [passage(rng.randrange(3, 30)) for _ in range(8)]
    texts = []
    for i in range(n):
        words = [w for _ in range(rng.randrange(0, 7)) for w in (rng.choice(shared) if rng.random() < 0.6 else passage(rng.randrange(1, 12)))]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "  ", "\t"]) for w in words))
    return [None, "", " \n", "a" * 300, "a" * 280 + "b", *texts, texts[3], texts[3] * 2]


def _by_words(rows, size):
    seen, out = {}, {}
    for key, text in sorted(rows.items()):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[i : i + size]), (key, i)) != (key, i):
                gone.update(range(i, i + size))
        out[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def _by_bytes(rows, size):
    first, out = {}, {}
    for key, text in sorted(rows.items()):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - size + 1):
            if first.setdefault(data[i : i + size], key) != key:
                gone.update(range(i, i + size))
        spans = sum(i - 1 not in gone for i in gone)
        out[key] = (len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone))
    return out


@pytest.fixture(params=[windows.BUCKET_BYTES, 300])
def bucket_bytes(request, monkeypatch):
    monkeypatch.setattr(windows, "BUCKET_BYTES", request.param)


def _frame(spark, rows):
    odd = [(i, t, "kept", "clash") for i, t in rows]
    return spark.createDataFrame(odd, "doc_id long, text string, source string, n_removed string").repartition(4)


@pytest.mark.parametrize("size", [4, 9])
def test_passages_equal_brute_force(spark, bucket_bytes, size):
    rows = dict(enumerate(_texts(size), -2))
    found = remove_repeated_passages(_frame(spark, rows.items()), size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == _by_words(rows, size)
    assert len(found) == len(rows) and {r.source for r in found} == {"kept"}
    assert all(r.text == rows[r.doc_id] for r in found)


@pytest.mark.parametrize("size", [12, 25])
def test_strings_equal_brute_force(spark, bucket_bytes, size):
    rows = dict(enumerate(_texts(size), -2))
    found = remove_repeated_strings(_frame(spark, rows.items()), size).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in found} == _by_bytes(rows, size)
    assert len(found) == len(rows)


def test_rows_without_id_and_repeated_rows(spark):
    # Made up: one passage in all rows. A missing id sorts first, so only its row keeps the passage.
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(None, text), (None, text), (1, text), (1, text), (1, "start " + text)]
    found = remove_repeated_passages(_frame(spark, rows)).collect()
    assert sorted((r.doc_id is None, r.n_words, r.n_removed) for r in found) == [(False, 25, 25), (False, 25, 25), (False, 26, 25), (True, 25, 0), (True, 25, 0)]
    found = remove_repeated_strings(_frame(spark, rows)).collect()
    assert sorted((r.doc_id is None, r.n_bytes - r.n_removed) for r in found) == [(False, 0), (False, 0), (False, 6), (True, len(text)), (True, len(text))]


def test_no_documents(spark):
    assert remove_repeated_passages(_frame(spark, [])).count() == 0
    assert remove_repeated_strings(_frame(spark, [])).count() == 0


@pytest.mark.parametrize("depth", [3, 8, 11, 24, 50])
def test_equal_prefixes_are_sorted_and_complete(depth):
    rng = np.random.default_rng(depth)
    base = rng.integers(97, 99, 70).astype(np.uint8)
    data = np.concatenate([np.where(rng.random(70) < 0.02, 120, base).astype(np.uint8) for _ in range(40)])
    places = np.arange(len(data) - depth)
    suffixes, groups = equal_prefixes(data, places, depth)
    texts = [bytes(data[i : i + depth]) for i in places]
    wanted = {t for t in texts if texts.count(t) > 1}
    assert len(suffixes) == sum(t in wanted for t in texts)
    assert [texts[i] for i in suffixes] == sorted(texts[i] for i in suffixes)
    assert len({(texts[i], g) for i, g in zip(suffixes, groups, strict=True)}) == len(wanted) == (groups[-1] + 1 if len(groups) else 0)


@pytest.mark.parametrize("letters", [2, 20])
def test_tries_order_like_a_plain_sort(letters):
    rng = np.random.default_rng(letters)
    heads = [bytes(rng.integers(97, 123, 16).astype(np.uint8)) for _ in range(5)]
    tails = [bytes(rng.integers(97, 97 + letters, 34).astype(np.uint8)) for _ in range(150)]
    tails += [t[:k] + b"z" * (34 - k) for t in tails[:4] for k in range(34)]  # one long ladder of branches
    texts = [heads[rng.integers(5)] + tails[rng.integers(len(tails))] for _ in range(3000)]
    suffixes, groups = equal_prefixes(np.frombuffer(b"".join(texts), np.uint8), np.arange(len(texts)) * 50, 50)
    wanted = sorted(t for t in texts if texts.count(t) > 1)
    assert [texts[i // 50] for i in suffixes] == wanted
    assert groups.tolist() == np.cumsum([False, *(a != b for a, b in zip(wanted, wanted[1:], strict=False))]).tolist()
