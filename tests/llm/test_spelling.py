"""Spelling variants against a comparison of all words, on words made up for the test."""

import random
from collections import Counter

import pytest

from termlens.llm.spelling import spelling_variants, word_runs


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts, factor):
    near = {w: [x for x in counts if _one_edit(w, x)] for w in counts}
    best = {w: min(x, key=lambda y: (-counts[y], y)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if counts[b] >= factor * counts[w]}
    rows = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows[w] = (form.get(w), root, n, len(near[w]), counts.get(form.get(w)))
    return rows


@pytest.mark.parametrize("factor", [2, 10])
def test_equals_comparing_all_words(spark, factor):
    rng = random.Random(factor)
    counts = Counter()
    for _ in range(60):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(3, 6)))
        counts[word] += rng.choice([1, 2, 20, 300])
    counts |= Counter({"aaaa": 5, "aaaaa": 60, "aaaaaa": 700, "aaaab": 60, "aaaac": 60})  # ties, runs and a chain
    docs = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)], "word string")
    found = spelling_variants(docs, least_length=4, factor=factor).collect()
    kept = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    assert {r.word: tuple(r)[1:] for r in found} == _expected(kept, factor)
    assert len(found) == len(kept)


def test_words_of_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "Éa Ab1cd×e\nÀ"), (None, "ŒuvRe")]
    found = word_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(r.word for r in found) == sorted(["Éa", "ab", "cd×e", "À", "uvre"])


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, form string, n int")
    found = spelling_variants(none)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"] and found.count() == 0
