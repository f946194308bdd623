import random

from corpus_pipeline import STAGES, run


def test_each_stage_takes_effect(spark, scratch_dir):
    """Made-up documents: clean ones, toxic ones, edited copies, a common passage and a benchmark item."""
    rng = random.Random(8)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    passage, item = text(60), text(40)
    docs, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        docs.append([i, text(100) + (" grumbl snorfix grumbl" if toxic else "")])
        labels.append((i, 1, int(toxic)))
    docs[1][1] = docs[2][1] + " end"
    docs[7][1] += " " + passage
    docs[8][1] += " " + passage
    docs[9][1] += " " + item
    rows = [(i, t, "en", f"s{i % 50}", len(t)) for i, t in docs] + [(None, None, None, None, None), (5000, "", "en", "s1", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    found = run(spark, scratch_dir).collect()
    words = {r.doc_id: r.n_words for r in found}
    assert set(words) == {i for i in range(600) if i % 6 and i not in (2, 9)} | {None, 5000}
    assert words[7] == 160 and words[8] == 100

    kept = documents
    for _, stage in STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.schema == documents.schema
