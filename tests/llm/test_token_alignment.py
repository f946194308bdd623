"""Token alignment against plain loops, on texts made up for the test."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from termlens.llm.byte_bpe import byte_alphabet
from termlens.llm.token_alignment import align_tokens

PIECES = ["the", "house", "ing", " ", "  ", " ", "é", "日本", "\n", "'s", ",", "12", "</s>", "<|endoftext|>", "xyzzy", "😀"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as first, open(f"{folder}/piece_bpe_32k.model", "rb") as second:
        return first.read(), second.read()


def _ends(parts):
    return [sum(map(len, parts[: i + 1])) for i in range(len(parts))]


def _plain(texts, byte_json, piece_model):
    """The alignment of each text, word by word of the definition."""
    first, second = Tokenizer.from_str(byte_json), SentencePieceProcessor(model_proto=piece_model)
    first.encode_special_tokens = True
    alphabet = byte_alphabet()
    found, holders = [], Counter()
    for text in texts:
        text = text or ""
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        a_parts = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        names = [second.id_to_piece(i) for i in b]
        b_parts = [bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, names, strict=True)]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            found.append(([], [], [], Counter()))
            continue
        ends_a, ends_b = _ends(a_parts), _ends(b_parts)
        groups, links, i, k = [], Counter(), 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            j, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            links.update((x, y) for x in a[i:j] for y in b[k:m])
            groups.append(f"{','.join(map(str, a[i:j]))}|{','.join(map(str, b[k:m]))}")
            i, k = j, m
        holders.update(links.keys())
        found.append((a, b, groups, links))
    highest = Counter()
    for (x, _), n in holders.items():
        highest[x] = max(highest[x], n)
    return [
        (len(a), len(b), len(g), sum(n.values()), sum(c for p, c in n.items() if holders[p] == highest[p[0]]), sum(c * holders[p] for p, c in n.items()), ";".join(g))
        for a, b, g, n in found
    ]


def test_equals_plain_loops(spark, tokenizers):
    rng = random.Random(4)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " ", "a ▁b", "▁", "a" * 3000, texts[5], texts[5], "日" * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in align_tokens(docs, *tokenizers).collect()}
    expected = _plain(texts, *tokenizers)
    for i, text in enumerate(texts):
        assert found[i] == expected[i], text
    assert expected[texts.index("a ▁b")][0] == 0 < expected[5][0]


def test_odd_rows_and_columns(spark, tokenizers):
    rows = [(None, "a b", 1, "x"), (3, None, 2, None), (3, "a b", None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int, block string")
    found = align_tokens(docs, *tokenizers, summary=str.upper)
    assert found.columns == ["doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert sorted((r.block or "", r.n_a, r.count_sum) for r in found.collect()) == [("", 0, 0), ("x", 2, 4), ("y", 2, 4)]
    assert align_tokens(docs.limit(0), *tokenizers).count() == 0
    assert align_tokens(docs.select("text"), *tokenizers).count() == 3
