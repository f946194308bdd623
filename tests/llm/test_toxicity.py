import random

import numpy as np
from pyspark.sql import functions as F

from termlens.llm import toxicity as tx


def _documents(n):
    """Made-up texts; about a fifth hold forms of two made-up insults."""
    rng = random.Random(5)
    plain = [f"{a}{b}" for a in ("mo", "ta", "ri", "su", "the") for b in ("lan", "ber", "kis", "", "dor")]
    rows = []
    for i in range(n):
        words = [rng.choice(plain) for _ in range(rng.randrange(5, 80))]
        toxic = int(rng.random() < 0.2)
        for _ in range(toxic * rng.randrange(1, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(["grumbl", "snorf"]) + rng.choice(["", "a", "ix", "ulo", "!"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_documents_are_told_apart(spark):
    df = spark.createDataFrame(_documents(1500), "doc_id long, text string, toxic int").repartition(4)
    model = tx.train_toxicity(df.drop("toxic"), df.select("doc_id", "toxic"))
    scored = tx.with_toxicity(df, model).where(tx.held_out()).withColumn("predicted", (F.col("toxicity") >= tx.THRESHOLD).cast("int")).collect()
    assert len(scored) > 200
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.97


def test_odd_texts_get_a_score(spark):
    model = tx.train_toxicity(*(spark.createDataFrame(_documents(400), "doc_id long, text string, toxic int") for _ in range(2)))
    odd = spark.createDataFrame([(None, None, "x"), (1, "", "x"), (1, " \n!!", "x"), (2, "a", "x"), (3, "snorf " * 50000, "x")], "doc_id long, text string, toxicity string")
    scores = [r.toxicity for r in tx.with_toxicity(odd, model).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] == scores[2] < tx.THRESHOLD < scores[4]
    assert tx.with_toxicity(odd.limit(0), model).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id long, text string")
    model = tx.train_toxicity(docs, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int"))
    assert all(r.toxicity < tx.THRESHOLD for r in tx.with_toxicity(docs, model).collect())


def test_a_rare_language_has_its_threshold_whatever_the_sample(spark):
    # Made up: one document in twelve is in Spanish, by its common words.
    rows = [(i, f"que los para {text}" if i % 12 == 0 else text, toxic) for i, text, toxic in _documents(6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    model = tx.train_toxicity(df.drop("toxic"), df.select("doc_id", "toxic"), per_class=300)
    assert len(set(model.thresholds[model.thresholds < 20])) > 1


def test_responses_equal_plain_loops():
    rng = np.random.default_rng(3)
    slots = rng.integers(0, 9, (14, 1 + len(tx.STEM_BYTES)))
    bounds = np.array([0, 0, 1, 6, 14])
    words = rng.normal(size=(9, 4)).astype(np.float32)
    filters = [rng.normal(size=(w, 4, tx.FILTERS)).astype(np.float32) for w in tx.WIDTHS]
    model = tx.ToxicityModel(words, filters, np.ones(len(tx.WIDTHS) * tx.FILTERS, np.float32), 0.0, np.zeros(1))
    found, _ = model.responses(slots, bounds, model.tables())
    for text, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        for k, f in enumerate(filters):
            for c in range(tx.FILTERS):
                places = [sum(words[slots[i + j]].sum(axis=0) @ f[j, :, c] for j in range(len(f))) for i in range(a, b - len(f) + 1)]
                assert abs(found[text, k * tx.FILTERS + c] - max([0, *places])) < 1e-4
