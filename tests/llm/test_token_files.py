import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from termlens.llm import token_files as tf

# Texts made up for the test: control strings, accents, punctuation, white space of several kinds.
TEXTS = [
    "Hello, world. It's 42.5 don't... A,B a, B.",
    "",
    None,
    "  \t<|endoftext|> X<|ENDOFTEXT|>y é é H̱, K. Ω.\r\nend",
    "한국어, 日本語。emoji 😀. 'S 's. x.. .,",
    "word " * 5000,
]


@pytest.fixture(scope="module")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 20])
def test_pack_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = tf.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    for first, last in ((0, 1001), (0, 0), (13, 14), (500, 1001)):
        assert (tf.unpack(packed, bits, first, last) == ids[first:last]).all()


def test_block_reads_some_documents():
    documents = [np.arange(n, dtype=np.uint32) for n in (3, 0, 5, 1)]
    block = tf.write_block(documents, 5)
    assert [x.tolist() for x in tf.read_block(block)] == [d.tolist() for d in documents]
    assert [x.tolist() for x in tf.read_block(block, range(1, 3))] == [[], [0, 1, 2, 3, 4]]
    assert tf.read_block(tf.write_block([np.empty(0, np.uint32)], 5))[0].tolist() == []


def test_ids_equal_encoding_whole_texts(spark, scratch_dir, definition):
    rows = [(None if i == 4 else 100 - i, text, "x") for i, text in enumerate(TEXTS)] + [(100, TEXTS[0], "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    blocks = tf.write_token_blocks(docs, definition, 2, f"{scratch_dir}/ids")
    found = tf.read_token_index(spark, f"{scratch_dir}/ids").collect()
    tokenizer, start = Tokenizer.from_str(definition), 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    assert len(found) == len(rows)
    for row, (doc_id, text, _) in zip(sorted(found, key=lambda r: r.start), ordered, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert blocks.count() >= 1


def test_no_documents(spark, scratch_dir, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tf.write_token_blocks(docs, definition, 2, f"{scratch_dir}/none").count() == 0
    assert tf.read_token_index(spark, f"{scratch_dir}/none").count() == 0
