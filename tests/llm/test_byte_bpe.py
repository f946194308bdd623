"""Byte-level BPE against the tokenizers library, on texts made up for the test."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from termlens.llm.byte_bpe import ByteBpe, with_decoded_text, with_token_ids
from termlens.llm.words import text_slices

PIECES = [" ", "  ", "\n", "\t", "\r\n", "the", "ing", "'", "'s", "'ll", "''", "é", "日本", " ", "　", "<|endoftext|>", "<|endof", "1", "234", ".", "...", "!", "_", "😀", "aaaa", "—", "¿"]


@pytest.fixture(scope="module")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _texts(seed, count, pieces=PIECES, longest=60):
    rng = random.Random(seed)
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, longest))) for _ in range(count)]


@pytest.mark.parametrize("special", [True, False])
def test_equals_the_library(definition, special):
    library, bpe = Tokenizer.from_str(definition), ByteBpe(definition, special)
    library.encode_special_tokens = not special
    texts = _texts(1, 2000)
    expected = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    for low, high, data, bounds in text_slices(pa.array(texts), 4096):
        ids, offsets = bpe.encode(data, bounds)
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == expected[low:high]
        assert bpe.decode(ids, offsets).to_pylist() == texts[low:high]


def test_long_text_is_joined_from_parts(definition):
    library, bpe = Tokenizer.from_str(definition), ByteBpe(definition)
    rng = random.Random(2)
    texts = [t for t in _texts(3, 500) if t]
    texts += ["".join(rng.choice(rng.sample(PIECES, 3)) for _ in range(3000)) for _ in range(10)]
    texts += ["".join(rng.choice("abcdeiotns") for _ in range(5000)) for _ in range(10)] + ["a" * 5000]
    for text in texts:
        size = rng.choice([5, 16, 40, 300])
        assert bpe.encode_long(text.encode(), size).tolist() == library.encode(text, add_special_tokens=False).ids, (text[:80], size)


def test_joining_looks_at_windows_only(definition):
    bpe, seen = ByteBpe(definition), []
    plain = bpe._plain
    bpe._plain = lambda texts: seen.append([len(t) for t in texts]) or plain(texts)
    bpe.encode_long(b"thequickbrownfoxjumpsoverthelazydog" * 3000, 4096)
    parts, *windows = seen
    assert len(parts) == 26 and max(w for one in windows for w in one) < 1000


def test_bytes_that_are_no_text(definition):
    library, bpe = Tokenizer.from_str(definition), ByteBpe(definition)
    ids = library.encode("a😀é", add_special_tokens=False).ids
    lists = [ids[:2], ids[1:], ids[2:], [], ids]
    offsets = np.cumsum([0, *map(len, lists)])
    found = bpe.decode(np.array([i for x in lists for i in x]), offsets).to_pylist()
    assert found == [library.decode(x, skip_special_tokens=False) for x in lists]


def test_odd_rows_and_columns(spark, definition):
    rows = [(1, None, "x", 5), (1, "", None, 6), (None, "a b", "x", None), (2, "a b", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, token_ids int")
    found = with_decoded_text(with_token_ids(docs, definition), definition)
    assert found.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert sorted((r.text or "", len(r.token_ids), r.decoded) for r in found.collect()) == [("", 0, ""), ("", 0, ""), ("a b", 2, "a b"), ("a b", 2, "a b")]
    assert with_decoded_text(with_token_ids(docs.limit(0), definition), definition).count() == 0
