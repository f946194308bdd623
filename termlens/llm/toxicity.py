"""Score texts for toxicity with a small convolutional network, trained in numpy.

Words are hashed to embeddings: that of the whole word, of its first four bytes
and of its first six add up, so unseen forms of a known stem count. Filters over one, two and three neighbouring
words slide along the text, each keeps its largest response, and a logistic unit
weighs these. So a few words decide, wherever they stand and however long the
text is.

Embeddings start from how often a word's documents are toxic in one part of the
sample; the network is then trained on the other part. The threshold that
separates best differs by language, and is set from all labelled documents, not
from the sample, so a rare language keeps its own as the corpus grows. Scores are shifted by it, so that one cut,
``THRESHOLD``, is right for every language. The language is guessed from common
words of the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.words import letters, slice_hashes, text_slices, word_bounds

THRESHOLD = 0.3

#: At most about so many labelled documents of each class are used to fit.
SAMPLE_PER_CLASS = 6000

SLOT_BITS = 16

#: A word is hashed as a whole and by its beginnings of so many bytes.
STEM_BYTES = (4, 6)
WIDTHS = (1, 2, 3)
DIMENSIONS, FILTERS = 6, 6

#: Common words by which the language of a text is guessed.
COMMON_WORDS = {
    "en": "the of and to is that it for with was",
    "de": "der die und das ist von den ein eine mit",
    "fr": "le les et des du est une dans que pour",
    "es": "el los las del y una por con para se",
}


def word_slots(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(slots, bounds)`` for runs of whole texts: a row of hash slots for each word, and where texts begin.

    The first column is for the whole word, the others for its beginnings.
    Words are cut at ASCII punctuation too, and A-Z counts as a-z.
    """
    for _, _, data, bounds in text_slices(texts):
        data = letters(data)
        starts, ends, first = word_bounds(data, bounds)
        hashes = [slice_hashes(data, starts, ends), *(slice_hashes(data, starts, np.minimum(starts + n, ends)) * np.uint64(2 * n + 1) for n in STEM_BYTES)]
        yield (np.stack(hashes, axis=1) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), first


def _language_table() -> np.ndarray:
    """For each slot, the number of the language whose common word it holds; 0 for none."""
    table = np.zeros(1 << SLOT_BITS, np.int64)
    for i, words in enumerate(COMMON_WORDS.values(), 1):
        for slots, _ in word_slots(pa.array([words])):
            table[slots[:, 0]] = i
    return table


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])[bounds], axis=0)


@dataclass
class ToxicityModel:
    """``words`` are embeddings by slot, ``filters`` one array (width, dimension, filter) per width."""

    words: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray
    training: bool = False

    def tables(self) -> list[list[np.ndarray]]:
        """What each slot adds to each filter at each of its places."""
        return [[self.words @ part for part in f] for f in self.filters]

    def responses(self, slots: np.ndarray, bounds: np.ndarray, tables: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each text, and the place of each; 0 and -1 if there is none."""
        n = len(bounds) - 1
        best, places = np.zeros((n, len(self.weights)), np.float32), np.full((n, len(self.weights)), -1)
        lengths = np.diff(bounds)
        for k, parts in enumerate(tables):
            width, columns = len(parts), slice(k * FILTERS, (k + 1) * FILTERS)
            some = np.flatnonzero(lengths >= width)
            if not len(some):
                continue
            out = sum(part[slots[j : len(slots) - width + 1 + j, c]] for j, part in enumerate(parts) for c in range(slots.shape[1]))
            ends = np.stack([bounds[some], bounds[some + 1] - width + 1], axis=1).ravel()
            out = np.concatenate([out, np.zeros((width, FILTERS), np.float32)])
            top = np.maximum.reduceat(out, ends, axis=0)[::2]
            best[some, columns] = np.maximum(top, 0)
            if self.training:
                for row, (a, b) in zip(some, ends.reshape(-1, 2), strict=True):
                    places[row, columns] = a + out[a:b].argmax(axis=0)
        return best, places

    def languages(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The number of the language that most common words belong to; 0 if there are none."""
        found = _language_table()[slots[:, 0]]
        counts = _sums((found[:, None] == np.arange(1, len(COMMON_WORDS) + 1)).astype(np.int64), bounds)
        return np.where(counts.any(axis=1), counts.argmax(axis=1) + 1, 0)

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Logit and language of each text; null counts as empty."""
        logits, languages, tables = [np.empty(0)], [np.empty(0, np.int64)], self.tables()
        for slots, bounds in word_slots(texts):
            logits.append(self.responses(slots, bounds, tables)[0] @ self.weights + self.bias)
            languages.append(self.languages(slots, bounds))
        return np.concatenate(logits), np.concatenate(languages)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1 for each text; null counts as empty."""
        logits, languages = self.logits(texts)
        return _sigmoid(logits - self.thresholds[languages] + np.log(THRESHOLD / (1 - THRESHOLD)))

    def set_thresholds(self, languages: np.ndarray, logits: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> None:
        """Separate best in each language with 20 toxic documents, and in all others as in the whole."""
        if not 0 < toxic.sum() < len(toxic):
            return
        self.thresholds[:] = _best_threshold(logits, toxic, weights)
        for i in range(len(self.thresholds)):
            some = languages == i
            if (weights * toxic)[some].sum() >= 20:
                self.thresholds[i] = _best_threshold(logits[some], toxic[some], weights[some])


def _joined(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The documents one after the other, and their bounds."""
    return np.concatenate([np.empty((0, 1 + len(STEM_BYTES)), np.int64), *documents]), np.concatenate([[0], np.cumsum([len(d) for d in documents], dtype=np.int64)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _best_threshold(logits: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The cut with the best F1, halfway between the logits on its two sides."""
    order = np.argsort(-logits)
    hits, all_ = np.cumsum((weights * toxic)[order]), np.cumsum(weights[order])
    f1 = 2 * hits / (all_ + (weights * toxic).sum())
    f1[:-1][logits[order][1:] == logits[order][:-1]] = 0
    i = int(f1.argmax())
    return float((logits[order][i] + logits[order][min(i + 1, len(order) - 1)]) / 2)


def fit(slots: list[np.ndarray], toxic: np.ndarray, first: np.ndarray, epochs: int = 6, seed: int = 0) -> ToxicityModel:
    """Train on documents given by the slots of their words, a row for each word.

    ``first`` marks those that only say how toxic words are. The thresholds are
    still to be set; until then the model scores everything low, and for good if
    a part lacks documents of one class.
    """
    rng = np.random.default_rng(seed)
    model = ToxicityModel(
        rng.normal(0, 0.05, (1 << SLOT_BITS, DIMENSIONS)).astype(np.float32),
        [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), 0.0, np.full(len(COMMON_WORDS) + 1, 20.0),
    )
    if any(not 0 < toxic[part].sum() < part.sum() for part in (first, ~first)):
        return model

    # One part of the sample says how toxic the documents of a word are.
    counts = np.zeros((2, 1 << SLOT_BITS))
    for i in np.flatnonzero(first):
        counts[int(toxic[i])][np.unique(slots[i])] += 1
    share = (counts + 2 * np.bincount(toxic[first], minlength=2)[:, None] / first.sum()) / np.bincount(toxic[first], minlength=2)[:, None].clip(1)
    model.words[:, 0] = (np.log(share[1] / share[0]) * np.minimum(1, counts.sum(axis=0) / 8)).clip(-1, 5) / (1 + len(STEM_BYTES))
    for f in model.filters:
        f[:, 0, :] += 0.5 / len(f)

    # The other trains the network, each step moving only what the largest responses came from.
    rest = np.flatnonzero(~first)

    tables = model.tables()
    begin = np.concatenate([model.responses(*_joined([slots[i] for i in part]), tables)[0] @ model.weights for part in np.array_split(rest, len(rest) // 512 + 1)])
    model.weights *= 2 / max(begin.std(), 0.1)
    model.bias = float(np.log(toxic.mean() / (1 - toxic.mean())) - 2 * begin.mean() / max(begin.std(), 0.1))
    speed = [np.full_like(x, 1e-2) for x in (model.words, *model.filters, model.weights)]
    bias_speed, model.training = 1e-2, True
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(rest), max(1, len(rest) // 64)):
            own, bounds = _joined([slots[i] for i in batch])
            best, places = model.responses(own, bounds, model.tables())
            error = ((_sigmoid(best @ model.weights + model.bias) - toxic[batch]) / len(batch)).astype(np.float32)
            back = error[:, None] * model.weights * (best > 0)
            changes = [(model.weights, speed[-1], best.T @ error)]
            word_change = np.zeros_like(model.words)
            for k, f in enumerate(model.filters):
                columns = slice(k * FILTERS, (k + 1) * FILTERS)
                text, column = np.nonzero(back[:, columns])
                amount = back[:, columns][text, column]
                change = np.zeros_like(f)
                for j in range(len(f)):
                    for slot in own[places[:, columns][text, column] + j].T:
                        np.add.at(change[j].T, column, amount[:, None] * model.words[slot])
                        np.add.at(word_change, slot, amount[:, None] * f[j].T[column])
                changes.append((f, speed[1 + k], change))
            changes.append((model.words, speed[0], word_change))
            for value, pace, change in changes:
                pace += change**2
                value -= 0.02 * change / np.sqrt(pace)
            bias_speed += float(error.sum()) ** 2
            model.bias -= 0.02 * float(error.sum()) / bias_speed**0.5
    model.training = False
    return model


def held_out(doc_id: str = "doc_id"):
    """The quarter of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _says_words() -> Column:
    """The part of the documents from which only the toxicity of words is learnt."""
    return F.pmod(F.xxhash64(F.lit("words"), F.col("doc_id").cast("long")), F.lit(5)) < 3


def _set_thresholds(model: ToxicityModel, docs: DataFrame, labels: DataFrame) -> None:
    """Set thresholds from counts by language, logit and label, over all of ``docs`` with a label."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits, languages = shared.value.logits(batch["text"])
            steps = np.round(np.clip(logits, -30, 30) * 50).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages), pa.array(steps)], ["doc_id", "language", "step"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(bins, "doc_id long, language long, step int").join(labels, "doc_id")
    counts = found.groupBy("language", "step", F.col("toxic").cast("long").alias("toxic")).count().toArrow().sort_by([("language", "ascending"), ("step", "ascending"), ("toxic", "ascending")])
    language, step, toxic, count = (c.to_numpy() for c in counts.columns)
    model.set_thresholds(language, step / 50, toxic, count)


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on a sample of the documents that ``labels`` (``doc_id, toxic``) marks, at most about ``per_class`` of each class.

    Thresholds come from all marked documents but those that :func:`held_out`
    names and those that taught the toxicity of words.
    """
    labels = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    part = {k: min(1.0, per_class / n) for k, n in counts.items()}
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = labels.where((chance < part.get(1, 1.0)) & (F.col("toxic") == 1) | (chance < part.get(0, 1.0)) & (F.col("toxic") == 0))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s[a:b].astype(np.uint16).tobytes() for s, at in word_slots(batch["text"]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], batch["first"], pa.array(found, pa.binary())], ["doc_id", "toxic", "first", "slots"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", F.col("toxic").cast("int").alias("toxic"))), "doc_id")
    rows = rows.select(F.col("doc_id").cast("long"), "toxic", _says_words().cast("int").alias("first"), "text").mapInArrow(encode, "doc_id long, toxic int, first int, slots binary").toArrow().sort_by("doc_id")
    toxic = rows["toxic"].to_numpy().astype(np.int64)
    slots = [np.frombuffer(x, np.uint16).reshape(-1, 1 + len(STEM_BYTES)) for x in rows["slots"].to_pylist()]
    model = fit(slots, toxic, rows["first"].to_numpy().astype(bool))
    _set_thresholds(model, docs.where(~held_out() & ~_says_words()), labels)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, a score between 0 and 1 that depends on ``text`` alone.

    Null text counts as empty. An existing column of that name is replaced.
    """
    docs = docs.drop("toxicity")
    names, shared = docs.columns, docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(batch["text"]), pa.float64())], [*names, "toxicity"])

    return docs.mapInArrow(score, docs.withColumn("toxicity", F.lit(0.0)).schema)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model learnt from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
