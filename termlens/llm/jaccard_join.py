"""Link documents whose sets of word n-grams have a high Jaccard similarity.

Two sets can only be that similar if they differ in few n-grams. An order of all
n-grams is cut into more stretches than that, so most stretches of a similar pair
are equal throughout. Prefix filters under several orders use this:

1. Under each order, every set sends its fullest stretches, so many that a similar
   pair shares one of them. A stretch is one hash, however many n-grams it holds.
2. Sets that share a stretch are linked. A stretch holds several n-grams, so
   passages that are merely common hardly ever link two sets, however many texts there are.
3. Only sets that links connect under all orders are candidates. They are compared
   exactly, in groups of bounded size.

Equal sets count as one throughout, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.components import components
from termlens.llm.staging import staged
from termlens.llm.words import folded, mix, shingles, slice_hashes, text_slices, word_bounds

#: Text bytes for which one task compares stretches.
BUCKET_BYTES = 8 << 20

#: Bits of a set's key that travel with its stretches; with the turn they fill five bytes.
KEY_BITS = 39

#: Candidates compared in one task hold about this many n-grams together.
GROUP_GRAMS = 1 << 22

#: Size in bits of the filter that finds the candidates' texts again.
FILTER_BITS = 23

ORDERS = 2


def text_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(row, key, n-gram hashes)`` of each text; hashes are distinct and sorted, the key is the set's own."""
    for low, _, data, bounds in text_slices(texts):
        starts, ends, first = word_bounds(data, bounds)
        grams, begins = shingles(slice_hashes(folded(data), starts, ends), first, n)
        spots = begins.tolist()
        for i in range(len(spots) - 1):
            own = np.sort(grams[spots[i] : spots[i + 1]])
            if len(own) > 1:
                own = own[np.append(True, own[1:] != own[:-1])]
            yield low + i, int(mix(np.array([mix(own).sum(dtype=np.uint64) + np.uint64(len(own))])).view(np.int64)[0]), own


def least_overlap(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    """The fewest n-grams that a set of ``size`` shares with any set similar enough."""
    return -(-percent * size // 100)


def most_different(size: int, percent: int) -> int:
    """In how many n-grams a set of ``size`` differs at most from any set similar enough."""
    return (size + 100 * size // percent) * (100 - percent) // (100 + percent)


@cache
def _cuts(band: int, percent: int) -> tuple[int, np.ndarray, np.ndarray]:
    """``(most different, cuts, salts)`` for pairs whose smaller set has from ``2**band`` to ``2**(band + 1) - 1`` n-grams."""
    most = most_different((2 << band) - 1, percent)
    parts = most + most // 4 + 3
    cuts = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    return most, cuts, mix(np.arange(parts, dtype=np.uint64) + (np.uint64(band) << np.uint64(40)))


def stretches(own: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of stretches of a set's sorted n-grams; any set similar enough, but not equal, has one of them too.

    Of two sets' stretches, at most as many differ as n-grams do. So if each
    sends one more than that, by the same ranking, they share one. The fullest rank first.
    """
    most = most_different(len(own), percent)
    if not most:
        return np.empty(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(own), dtype=np.uint64)])
    found = []
    for band in range(int(least_overlap(len(own), percent)).bit_length() - 1, len(own).bit_length()):
        limit, cuts, salts = _cuts(band, percent)
        ends = np.concatenate([[0], np.searchsorted(own, cuts), [len(own)]])
        hashes = mix(np.diff(total[ends]) + salts)
        rank = np.minimum(np.diff(ends), 255).astype(np.uint64) << np.uint64(56) | hashes >> np.uint64(8)
        last = len(rank) - min(most, limit) - 1
        found.append(hashes[np.argpartition(rank, last)[last:]])
    return np.concatenate(found)


def similar_sets(sizes: np.ndarray, grams: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets that similar pairs connect. ``grams`` holds the sets one after the other.

    Works outward from each set to those not reached yet, so the sets of a
    dense group are compared about once. Candidates share one of their rarest
    n-grams within the group.
    """
    _, grams = np.unique(grams, return_inverse=True)
    frequency = np.bincount(grams)
    begins = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    grams = grams[np.lexsort([grams, frequency[grams], owner])]
    rare = np.arange(len(grams)) - begins[owner] <= (sizes - least_overlap(sizes, percent))[owner]
    posted = np.argsort(grams[rare], kind="stable")
    posted_sets = owner[rare][posted]
    posts = np.searchsorted(grams[rare][posted], np.arange(len(frequency) + 1))
    own, open_sets = np.zeros(len(frequency), bool), np.ones(len(sizes), bool)
    for start in range(len(sizes)):
        queue = [start] if open_sets[start] else []
        open_sets[start] = False
        while queue:
            one = queue.pop()
            first, size = begins[one], sizes[one]
            found = [posted_sets[posts[g] : posts[g + 1]] for g in grams[first : first + size - least_overlap(size, percent) + 1]]
            others = np.unique(np.concatenate(found))
            others = others[open_sets[others]]
            others = others[100 * np.minimum(sizes[others], size) >= percent * np.maximum(sizes[others], size)]
            if not len(others):
                continue
            lengths = sizes[others]
            ends = np.cumsum(lengths)
            own[grams[first : first + size]] = True
            hits = own[grams[np.repeat(begins[others] - (ends - lengths), lengths) + np.arange(ends[-1])]]
            own[grams[first : first + size]] = False
            common = np.add.reduceat(hits, ends - lengths, dtype=np.int64)
            for other in others[100 * common >= percent * (lengths + size - common)].tolist():
                open_sets[other] = False
                queue.append(other)
                yield one, other


def _sets(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id, n_shingles, set_key`` of every document; documents without words have no key."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(own), key if len(own) else None) for _, key, own in text_sets(batch["text"], n)]
            sizes, keys = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())], ["doc_id", "n_shingles", "set_key"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, n_shingles long, set_key long")


def _short(keys: np.ndarray) -> np.ndarray:
    """The part of a set's key that travels with its n-grams."""
    return keys.view(np.uint64) >> np.uint64(64 - KEY_BITS)


def _shared_stretches(docs: DataFrame, n: int, percent: int, buckets: int) -> DataFrame:
    """``turn, a, b``: short keys of sets that share a stretch under an order, each linked to the smallest that has it.

    A stretch takes nine bytes on the way, however many buckets there are: 32
    bits of its hash within the bucket, and the short key of its set with the
    turn. Should two stretches agree in these bits, they only make candidates that are compared later.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        keys, found, waiting = [], [], 0

        def rows() -> pa.RecordBatch:
            short = _short(np.array(keys, np.int64)) << np.uint64(1)
            owner = np.repeat(np.stack([short, short + np.uint64(1)], axis=1).ravel(), [len(x) for x in found])
            every = np.concatenate(found)
            bucket = ((every >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
            low = (every[order] & np.uint64(0xFFFFFFFF)).astype("<u4")
            own = owner[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
            packed = [low[i:j].tobytes() + own[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts[:-1]].astype(np.int32)), pa.array(packed, pa.binary())], ["bucket", "stretches"])

        for batch in batches:
            for _, key, own in text_sets(batch["text"], n):
                if not most_different(len(own), percent) or key in sent:
                    continue
                sent.add(key)
                keys.append(key)
                # The second order begins with the other half of the hash.
                found += [stretches(own, percent), stretches(np.sort(own << np.uint64(32) | own >> np.uint64(32)), percent)]
                waiting += len(found[-1]) + len(found[-2])
                if waiting > 1 << 20:
                    yield rows()
                    keys, found, waiting = [], [], 0
        if found:
            yield rows()

    def link(group: pa.Table) -> pa.Table:
        pieces = [(np.frombuffer(x, np.uint8), len(x) // 9) for x in group["stretches"].to_pylist()]
        stretch = np.concatenate([x[: 4 * k].view("<u4") for x, k in pieces]).astype(np.uint64)
        owner = np.zeros((len(stretch), 8), np.uint8)
        owner[:, :5] = np.concatenate([x[4 * k :].reshape(-1, 5) for x, k in pieces])
        owner = owner.view("<u8")[:, 0]
        stretch = stretch << np.uint64(1) | owner & np.uint64(1)  # each order has its own
        order = np.lexsort([owner, stretch])
        stretch, owner = stretch[order], owner[order].astype(np.int64)
        first = np.flatnonzero(np.append(True, stretch[1:] != stretch[:-1])[: len(stretch)])
        smallest = np.repeat(owner[first], np.diff(np.append(first, len(stretch))))
        pairs = np.unique(np.stack([smallest, owner], axis=1)[smallest != owner], axis=0)
        return pa.table({"turn": (pairs[:, 0] & 1).astype(np.int32), "a": pairs[:, 0] >> 1, "b": pairs[:, 1] >> 1})

    return docs.select("text").mapInArrow(send, "bucket int, stretches binary").groupBy("bucket").applyInArrow(link, "turn int, a long, b long")


def _candidates(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_key, size, group_0, group_1``: sets that may have a partner, and their group under each order."""
    shared = staged(shared, "shared-stretches")
    found = sets.where("size > 0").select("set_key", "size").distinct().withColumn("short", F.shiftrightunsigned("set_key", 64 - KEY_BITS))
    for turn in range(ORDERS):
        groups = components(shared.where(F.col("turn") == turn).select("a", "b"))
        found = found.join(groups.select(F.col("node").alias("short"), F.col("root").alias(f"group_{turn}")), "short")
    return found.drop("short")


def _links(docs: DataFrame, candidates: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the keys of similar sets."""
    groups = [f"group_{turn}" for turn in range(ORDERS)]
    blocks = candidates.groupBy(*groups).agg(F.count("*").alias("sets"), F.ceil(F.sum("size") / GROUP_GRAMS).cast("int").alias("blocks")).where("sets > 1")
    candidates = staged(candidates.join(blocks.drop("sets"), groups), "candidates")

    # A fixed-size bitmap of the candidates' keys: what passes by chance is dropped by the join.
    slots = candidates.select(F.pmod("set_key", F.lit(1 << FILTER_BITS)).alias("slot"))
    marks = slots.groupBy(F.expr("slot div 32").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 32 as int)))").alias("bits")).collect()
    bitmap = np.zeros(1 << FILTER_BITS - 5, np.int64)
    for row in marks:
        bitmap[row.word] = row.bits

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            rows = []
            for row, key, own in text_sets(batch["text"], n):
                place = key % (1 << FILTER_BITS)
                if len(own) and key not in sent and bitmap[place // 32] >> (place % 32) & 1:
                    sent.add(key)
                    rows.append((key, row))
            if rows:
                keys, places = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), batch["text"].take(pa.array(places))], ["set_key", "text"])

    def compare(group: pa.Table) -> pa.Table:
        keys, first = np.unique(group["set_key"].to_numpy(), return_index=True)
        grams = [own for _, _, own in text_sets(group["text"].take(pa.array(first)), n)]  # a text is shorter than its hashes
        sizes = np.fromiter(map(len, grams), np.int64, len(grams))
        links = list(similar_sets(sizes, np.concatenate(grams), percent))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": keys[a], "b": keys[b]})

    # A group too large for one task is cut into blocks, and every two blocks meet in a task.
    block = F.pmod(F.hash("set_key"), F.col("blocks"))
    sets = docs.select("text").mapInArrow(fetch, "set_key long, text string").join(candidates, "set_key")
    sets = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0)))))
    where = [*groups, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    return sets.select(*where, "set_key", "text").groupBy(*groups, "low", "high").applyInArrow(compare, "a long, b long")


def linked_sets(docs: DataFrame, sets: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``set_key, root``: the keys of sets that have a similar one, each with the key that names its component.

    ``sets`` holds the ``set_key`` and ``size`` of all sets of ``docs``, as :func:`text_sets` gives them.
    """
    buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    links = _links(docs, _candidates(_shared_stretches(docs, n, percent, buckets), sets), n, percent)
    return components(links).select(F.col("node").alias("set_key"), "root")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    A document's set holds its distinct runs of ``n`` words, in lower case as to
    A-Z; a shorter text is one run. Two documents are linked when the sets'
    intersection is at least ``percent`` per cent of their union, and
    ``component_id`` is the smallest ``doc_id`` that links lead to.

    Texts that are null, empty or blank have no set and are linked with
    nothing. Rows without a ``doc_id`` link like others, but never name a
    component, unless it has no other rows: then ``component_id`` is null.
    Equal ids are equal documents only if their texts are linked. Other columns
    are ignored.
    """
    docs = docs.select("doc_id", "text")
    sets = staged(_sets(docs, n), "sets")
    rooted = sets.join(linked_sets(docs, sets.withColumnRenamed("n_shingles", "size"), n, percent), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), n=3, percent=90)
