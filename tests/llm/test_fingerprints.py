import random

import pyarrow as pa
from pyspark.sql import functions as F

from termlens.llm import fingerprints as fp


def _bits(a: str, b: str) -> int:
    return (int(a, 16) ^ int(b, 16)).bit_count()


def test_equal_texts_agree_and_near_ones_are_near():
    rng = random.Random(1)
    words = [f"w{rng.randrange(500)}" for _ in range(400)]
    edited = [*words[:380], *(f"x{i}" for i in range(20))]
    other = [f"w{rng.randrange(500)}" for _ in range(400)]
    a, b, c, d, e, f = fp.simhash(pa.array([" ".join(words), " ".join(words).upper(), " ".join(edited), " ".join(other), None, " \n"])).to_pylist()
    assert a == b and len(a) == fp.BITS // 4
    assert _bits(a, c) < 25 < 40 < _bits(a, d)
    assert e == f == "0" * (fp.BITS // 4)


def test_votes_equal_plain_counting():
    text = "a b c d e f a b c d e f g " * 90  # more terms than one packed sum holds
    one = fp.simhash(pa.array([text])).to_pylist()
    many = fp.simhash(pa.array(["x", None, text, "y z"])).to_pylist()
    assert one[0] == many[2]


def test_columns_stay(spark):
    df = spark.createDataFrame([(1, "a b", None, "k"), (None, None, "a b", "k")], "doc_id long, text string, other string, source string")
    out = fp.with_fingerprints(df, {"text": "fingerprint", "other": "other_fingerprint"})
    assert out.columns == ["doc_id", "source", "fingerprint", "other_fingerprint"]
    rows = {r.doc_id: r for r in out.collect()}
    assert rows[1].fingerprint == rows[None].other_fingerprint != rows[1].other_fingerprint


def test_search_equals_brute_force(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(fp.BITS) for _ in range(12)]
    stored = [b ^ sum(1 << i for i in rng.sample(range(fp.BITS), rng.randrange(12))) for b in base for _ in range(10)]
    texts = [f"{x:0{fp.BITS // 4}x}" for x in [*base, *stored, *stored[:5]]]
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "fingerprint string")
    queries = df.where(F.substring("fingerprint", -1, 1) < "8")
    for radius, blocks in ((7, 8), (2, 4)):
        found = fp.near_fingerprints(queries, df, radius, blocks).collect()
        wanted = {(a, b, _bits(a, b)) for a in texts if a[-1] < "8" for b in texts if _bits(a, b) <= radius}
        assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted
