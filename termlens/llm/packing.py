"""Pack documents into sequences of a fixed length, best fit first, under conflicts.

A sequence should not hold two documents of one source or of one group of near
copies. Documents are dealt to packing tasks at random, so that each has a like
mix of lengths and sources. A task places its documents from long to short. Its
bins are ordered by the room left; each carries a bitmap of its sources and one
of its groups of copies. The search begins at the tightest bin that is large
enough and goes on to the next until one is compatible, else it opens a bin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termlens.llm.jaccard_join import linked_sets, text_sets
from termlens.llm.staging import staged
from termlens.llm.words import text_slices, word_bounds

SEQUENCE_WORDS = 2048

#: Pieces that one task packs together, about.
PIECES_PER_TASK = 4096

#: Documents are near copies if their runs of so many words overlap by so many per cent, or if others link them.
COPY_WORDS, COPY_PERCENT = 5, 80

PACKED = {"sequence": "string", "place": "long", "piece": "int", "first_word": "long", "n_words": "long"}


def best_fit(sizes: np.ndarray, sources: np.ndarray, copies: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, place in the bin)`` of each piece. Pieces of one source, or of one group of copies, never share a bin."""
    n = len(sizes)
    bins, places = np.empty(n, np.int64), np.empty(n, np.int64)
    source_word, source_bit = sources // 64, np.uint64(1) << (sources % 64).astype(np.uint64)
    copy_word, copy_bit = copies // 64, np.uint64(1) << (copies % 64).astype(np.uint64)
    source_map = np.zeros((int(sources.max(initial=0)) // 64 + 1, n), np.uint64)
    copy_map = np.zeros((int(copies.max(initial=0)) // 64 + 1, n), np.uint64)
    left, order, count = np.empty(n, np.int64), np.empty(n, np.int64), 0  # room left, ascending, and the bin it is in
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, found = sizes[i], -1
        at = int(np.searchsorted(left[:count], size))
        step = 32
        while at < count and found < 0:  # successors, a few at a time
            some = order[at : min(at + step, count)]
            free = (source_map[source_word[i], some] & source_bit[i] | copy_map[copy_word[i], some] & copy_bit[i]) == 0
            if free.any():
                found = at + int(free.argmax())
            at, step = at + step, 4 * step
        if found < 0:
            one, rest = count, room
            count += 1
            end = count - 1
        else:
            one, rest, end = int(order[found]), int(left[found]), found
        bins[i], places[i] = one, room - rest
        source_map[source_word[i], one] |= source_bit[i]
        copy_map[copy_word[i], one] |= copy_bit[i]
        to = int(np.searchsorted(left[:end], rest - size))
        left[to + 1 : end + 1], order[to + 1 : end + 1] = left[to:end].copy(), order[to:end].copy()
        left[to], order[to] = rest - size, one
    return bins, places


def pack_documents(docs: DataFrame, room: int = SEQUENCE_WORDS) -> DataFrame:
    """Every document's place in sequences of ``room`` words: a row per piece of it.

    A longer document fills sequences of its own first, and its last piece is
    packed with others. ``sequence`` names the sequence, ``place`` is the word in
    it where the piece begins, ``first_word`` and ``n_words`` say which words of
    the document the piece holds. Near copies are the components that
    :func:`~termlens.llm.jaccard_join.similar_documents` finds for runs of five
    words and 80 per cent.

    Texts without words have one piece of 0 words; it takes no room but obeys
    the conflicts. A null ``source`` conflicts with nothing. All columns of
    ``docs`` but ``text`` stay; one with the name of a new column is replaced.
    """
    docs = docs.drop(*PACKED)
    names = [c for c in docs.columns if c != "text"]
    fields = docs.select(*(F.col(f"`{c}`") for c in names))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.empty(0, np.int64), *(np.diff(word_bounds(data, bounds)[2]) for _, _, data, bounds in text_slices(batch["text"]))]
            found = [(key, len(own)) for _, key, own in text_sets(batch["text"], COPY_WORDS)]
            keys, grams = zip(*found, strict=True) if found else ((), ())
            rows = pa.StructArray.from_arrays([batch[n] for n in names], names)
            yield pa.RecordBatch.from_arrays([rows, pa.array(np.concatenate(sizes)), pa.array(keys, pa.int64()), pa.array(grams, pa.int64())], ["fields", "words", "set_key", "size"])

    # The documents' own columns travel in a struct, so that they can have any names.
    schema = T.StructType([T.StructField("fields", fields.schema), *(T.StructField(c, T.LongType()) for c in ("words", "set_key", "size"))])
    measured = staged(docs.mapInArrow(measure, schema), "measured")
    measured = measured.join(linked_sets(docs, measured, COPY_WORDS, COPY_PERCENT), "set_key", "left").withColumn("copies", F.coalesce("root", "set_key"))
    pieces = measured.withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("words") / room).cast("int") - 1, F.lit(0)))))
    tasks = docs.count() // PIECES_PER_TASK + 1
    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("fields.doc_id", "set_key", "words", "piece"), F.lit(tasks)))

    def pack(group: pa.Table) -> pa.Table:
        rows = group["fields"].combine_chunks()
        order = pa.table([rows.field("doc_id"), group["piece"], group["set_key"]], ["doc_id", "piece", "set_key"])
        order = pc.sort_indices(order, [("doc_id", "ascending"), ("piece", "ascending"), ("set_key", "ascending")])
        group, rows = group.take(order), rows.take(order)
        piece, words = group["piece"].to_numpy().astype(np.int64), group["words"].to_numpy()
        first = piece * room
        sizes = np.minimum(words - first, room)
        source = rows.field("source").dictionary_encode() if "source" in names else pa.nulls(len(group), pa.int32()).dictionary_encode()
        source = source.combine_chunks() if isinstance(source, pa.ChunkedArray) else source
        codes = source.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        codes[codes < 0] = len(source.dictionary) + np.arange((codes < 0).sum())
        _, copies = np.unique(group["copies"].to_numpy(), return_inverse=True)
        bins, places = best_fit(sizes, codes, copies, room)
        task = group["task"][0].as_py()
        new = [pa.array([f"{task}-{b}" for b in bins.tolist()]), pa.array(places), pa.array(piece.astype(np.int32)), pa.array(first), pa.array(sizes)]
        return pa.table([*(rows.field(n) for n in names), *new], [*names, *PACKED])

    schema = fields.withColumns({n: F.lit(None).cast(t) for n, t in PACKED.items()}).schema
    return dealt.groupBy("task").applyInArrow(pack, schema)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text"))
