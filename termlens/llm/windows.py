"""Find long windows of text that occur more than once, over a whole corpus.

A window is ``size`` consecutive symbols (words or bytes) of one document. All
occurrences of a window must meet in one place to be compared, but sending each
on its own would copy the corpus ``size`` times. So consecutive windows that
share a minimiser - the smallest hash among their runs of a few symbols - travel
together as one packed string to the minimiser's bucket. Equal windows have
equal minimisers, hence the same bucket.

Buckets are numerous enough that one fits into a task's memory. A string that
repeats within a slice of input is sent once: its later occurrences are known
to be repeats there and then, so a passage that fills the corpus does not fill
its bucket.

Where minimisers are long enough to be rare, their hashes can be counted first.
Windows whose minimiser occurs once in the corpus occur once themselves, so
their text stays where it is.

A document is known by its ``doc_id`` and, should an id repeat, a 16-bit hash of its
text. Rows that agree in both are one document. A missing ``doc_id`` sorts before all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.llm.words import mix, slice_hashes, text_slices

NO_ID = -(2**63)

#: Columns that the functions here add to documents; the input may not use these names.
KEY, SPANS, RUNS = ("_window_doc", "_window_tie"), "_window_spans", "_window_runs"

#: Text bytes for which one bucket is made.
BUCKET_BYTES = 3 << 20

#: So many times more text shares a bucket where only hashes of minimisers are counted.
COUNT_FACTOR = 8

#: Packed strings are most of what is shuffled, so they are worth some effort.
LEVEL = 5

PACKED_SCHEMA = "bucket int, n int, size int, packed binary"
SPAN_SCHEMA = "doc_id long, tie long, begin int, end int"
RUN_SCHEMA = "doc_id long, tie long, begin int"


@dataclass
class Segments:
    """Runs of windows, with the place of each in its document.

    ``windows`` counts the windows of a run, which begin at symbol ``begin``;
    ``text`` holds the bytes of all runs, one after the other.
    """

    doc: np.ndarray
    tie: np.ndarray
    begin: np.ndarray
    windows: np.ndarray
    text: bytes

    def pack(self) -> tuple[int, int, bytes]:
        """Number of runs, unpacked size and packed bytes. Numbers lie byte by byte, documents as differences, which pack well."""
        numbers = np.stack([np.diff(self.doc, prepend=0), self.tie, self.begin, self.windows]).astype(np.int64)
        raw = numbers.view(np.uint8).reshape(4, -1, 8).transpose(0, 2, 1).tobytes() + self.text
        return len(self.doc), len(raw), pa.Codec("zstd", compression_level=LEVEL).compress(raw, asbytes=True)

    @classmethod
    def unpack(cls, n: int, size: int, packed: bytes) -> Segments:
        raw = pa.decompress(packed, size, codec="zstd", asbytes=True)
        numbers = np.frombuffer(raw, np.uint8, 32 * n).reshape(4, 8, n).transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]
        return cls(np.cumsum(numbers[0]), *numbers[1:], raw[32 * n :])

    def order(self) -> np.ndarray:
        """The runs by document, then by place."""
        return np.lexsort([self.begin, self.tie, self.doc])


def spans(doc: np.ndarray, tie: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """Rows for stretches of symbols to remove."""
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(tie, pa.int64()), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32))], ["doc_id", "tie", "begin", "end"]
    )


def minimiser_runs(keys: np.ndarray, first: np.ndarray, size: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, begin, windows, minimiser)`` for each run of windows with one minimiser.

    ``keys[i]`` is the hash of the ``width`` symbols from ``i`` on, and ``first``
    says where each text begins in the symbols. ``begin`` counts from there.
    """
    lengths = np.diff(first)
    counts = np.maximum(lengths - size + 1, 0)
    begins = np.concatenate([[0], np.cumsum(counts)])
    if not begins[-1]:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    span, step, low = size - width + 1, 1, keys.copy()
    while 2 * step <= span:  # smallest key among the next 2, 4, 8, ...
        low[:-step] = np.minimum(low[:-step], low[step:])
        step *= 2
    low[: len(low) - (span - step)] = np.minimum(low[: len(low) - (span - step)], low[span - step :])
    owner = np.repeat(np.arange(len(lengths)), counts)
    place = np.arange(begins[-1]) - begins[owner]
    low = low[first[owner] + place]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
    new = np.flatnonzero(new)
    return owner[new], place[new], np.diff(np.append(new, len(low))), low[new]


#: Turns the bytes of texts and their bounds into ``(keys, first, starts, ends, bytes)``:
#: hashes of a few symbols from each symbol on, the first symbol of each text,
#: and where each symbol begins and ends in the bytes.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]]


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the key of its documents: ``_window_doc, _window_tie``."""
    return docs.withColumns({KEY[0]: F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), KEY[1]: F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << 16))})


def _packed_rows(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    columns = zip(zip(*rows, strict=True), (pa.int32(), pa.int32(), pa.int32(), pa.binary()), strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["bucket", "n", "size", "packed"])


def shared_runs(docs: DataFrame, symbols: Symbols, size: int, width: int, total: int) -> DataFrame:
    """Runs of windows whose minimiser another run has too: ``doc_id, tie, begin``.

    Four bytes of each minimiser's hash go to its bucket. Now and then two
    minimisers agree in them, which adds a run and loses none. A minimiser that a
    slice of input holds more than once is known to be shared: its runs only pass
    through, and one of them tells the bucket.
    """
    buckets = np.uint64(total // (BUCKET_BYTES * COUNT_FACTOR) + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, ties = (batch[c].to_numpy() for c in KEY)
            for low, _, data, bounds in text_slices(batch["text"]):
                keys, first, *_ = symbols(data, bounds)
                text, begin, _, key = minimiser_runs(keys, first, size, width)
                if not len(text):
                    continue
                doc, tie = doc_ids[low + text], ties[low + text]
                order = np.argsort(key)
                heads = np.flatnonzero(np.append(True, key[order[1:]] != key[order[:-1]]))
                counts = np.diff(np.append(heads, len(key)))
                known = np.zeros(len(key), np.int64)
                known[order] = np.repeat(counts > 1, counts)
                bucket, short = (key % buckets).astype(np.int64), (mix(key) >> np.uint64(32)).astype(np.uint32)
                sent = np.sort(order[heads])
                sent = sent[np.argsort(bucket[sent], kind="stable")]
                cuts = np.flatnonzero(np.diff(bucket[sent], prepend=-1, append=-1))
                rows = []
                for some in np.split(sent, cuts[1:-1]):
                    rows.append((int(bucket[some[0]]), *Segments(doc[some], tie[some], begin[some], known[some], short[some].tobytes()).pack()))
                if known.any():
                    some = np.flatnonzero(known)
                    n, packed_size, packed = Segments(doc[some], tie[some], begin[some], known[some], b"").pack()
                    rows.append((int(bucket[0]), -n, packed_size, packed))
                yield _packed_rows(rows)

    def count(group: pa.Table) -> pa.Table:
        rows = list(zip(*(group[c].to_pylist() for c in ("n", "size", "packed")), strict=True))
        runs = [Segments.unpack(abs(n), s, p) for n, s, p in rows]
        sent = [np.frombuffer(r.text, np.uint32) for r, (n, _, _) in zip(runs, rows, strict=True) if n > 0]
        _, at, counts = np.unique(np.concatenate([np.empty(0, np.uint32), *sent]), return_inverse=True, return_counts=True)
        counts = np.split(counts[at], np.cumsum([len(s) for s in sent])[:-1]) if sent else []
        found, left = [], iter(counts)
        for run, (n, _, _) in zip(runs, rows, strict=True):
            keep = np.ones(-n, bool) if n < 0 else (next(left) > 1) & (run.windows == 0)
            found.append([run.doc[keep], run.tie[keep], run.begin[keep].astype(np.int32)])
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["doc_id", "tie", "begin"])

    return keyed(docs).select(*KEY, "text").mapInArrow(pack, PACKED_SCHEMA).groupBy("bucket").applyInArrow(count, RUN_SCHEMA)


def _among(column: pa.Array, low: int, high: int, text: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Which runs, given by text and first window, are in the lists of ``column``."""
    part = column.slice(low, high - low)
    sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    wanted = (np.repeat(np.arange(high - low), sizes) << 32) + part.flatten().to_numpy(zero_copy_only=False)
    return np.isin((text << 32) + begin, wanted)


def repeated_spans(
    docs: DataFrame, symbols: Symbols, size: int, width: int, glue: bytes, within: bool, find: Callable[[list[Segments]], pa.RecordBatch], count_first: bool = False
) -> DataFrame:
    """Stretches covered by repeated windows: ``doc_id, tie, begin, end`` in symbols.

    ``find`` gets all runs of a bucket. ``within`` says whether an earlier place
    in the same document makes a window a repeat, or only another document.
    ``count_first`` sends only runs whose minimiser occurs more than once.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = np.uint64(total // BUCKET_BYTES + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, ties = (batch[c].to_numpy() for c in KEY)
            for low, high, data, bounds in text_slices(batch["text"]):
                if count_first and not len(batch[RUNS].slice(low, high - low).flatten()):
                    continue
                keys, first, starts, ends, raw = symbols(data, bounds)
                text, begin, windows, key = minimiser_runs(keys, first, size, width)
                if count_first:
                    some = _among(batch[RUNS], low, high, text, begin)
                    text, begin, windows, key = text[some], begin[some], windows[some], key[some]
                if not len(text):
                    continue
                left, right = first[text] + begin, first[text] + begin + windows + size - 2
                content = slice_hashes(np.frombuffer(raw, np.uint8), starts[left], ends[right])
                doc, tie = doc_ids[low + text], ties[low + text]
                order = np.lexsort([begin, tie, doc, content])
                same = np.concatenate([[False], content[order[1:]] == content[order[:-1]]])
                head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
                repeat = same & (doc[order] != doc[head])
                if within:
                    repeat |= same & ((tie[order] != tie[head]) | (begin[order] != begin[head]))
                known, sent = order[repeat], np.sort(order[~repeat])
                bucket = (key % buckets).astype(np.int64)
                sent = sent[np.argsort(bucket[sent], kind="stable")]
                cuts = np.flatnonzero(np.diff(bucket[sent], prepend=-1, append=-1))
                a, b = starts[left[sent]].tolist(), ends[right[sent]].tolist()
                rows = []
                for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                    some = sent[i:j]
                    packed = Segments(doc[some], tie[some], begin[some], windows[some], glue.join([raw[x:y] for x, y in zip(a[i:j], b[i:j], strict=True)])).pack()
                    rows.append((int(bucket[some[0]]), *packed))
                if len(known):  # these only pass through, which a negative count says
                    n, packed_size, packed = Segments(doc[known], tie[known], begin[known], windows[known], b"").pack()
                    rows.append((int(bucket[known[0]]), -n, packed_size, packed))
                yield _packed_rows(rows)

    def search(group: pa.Table) -> pa.Table:
        rows = list(zip(*(group[c].to_pylist() for c in ("n", "size", "packed")), strict=True))
        known = [Segments.unpack(-n, s, p) for n, s, p in rows if n < 0]
        found = [spans(k.doc, k.tie, k.begin, k.begin + k.windows + size - 1) for k in known]
        if len(known) < len(rows):
            found.append(find([Segments.unpack(n, s, p) for n, s, p in rows if n > 0]))
        return pa.Table.from_batches(found)

    source = keyed(docs).select(*KEY, "text")
    if count_first:
        runs = _by_document(shared_runs(docs, symbols, size, width, total), F.collect_list("begin").alias(RUNS))
        source = keyed(docs).join(runs, list(KEY), "left").select("doc_id", *KEY, "text", RUNS)  # doc_id: with_spans then reuses the shuffle
    packed = source.mapInArrow(pack, PACKED_SCHEMA)
    return packed.groupBy("bucket").applyInArrow(search, SPAN_SCHEMA)


def window_spans(runs: Segments, order: np.ndarray, repeated: np.ndarray, size: int) -> pa.RecordBatch:
    """Stretches under repeated windows. ``repeated`` marks windows, run by run in ``order``."""
    windows = runs.windows[order]
    run = np.repeat(np.arange(len(order)), windows)
    place = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    change = np.ones(len(run) + 1, bool)
    change[1:-1] = (repeated[1:] != repeated[:-1]) | (run[1:] != run[:-1])
    cuts = np.flatnonzero(change)
    begin, last = cuts[:-1], cuts[1:] - 1
    begin, last = begin[repeated[begin]], last[repeated[begin]]
    of = order[run[begin]]
    return spans(runs.doc[of], runs.tie[of], runs.begin[of] + place[begin], runs.begin[of] + place[last] + size)


def _by_document(found: DataFrame, lists: Column) -> DataFrame:
    return found.groupBy(F.col("doc_id").alias(KEY[0]), F.col("tie").alias(KEY[1])).agg(lists)


def with_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with all stretches found in each as the column ``_window_spans``."""
    grouped = _by_document(found, F.collect_list(F.struct("begin", "end")).alias(SPANS))
    return keyed(docs).join(grouped, list(KEY), "left").drop(*KEY)


def covered(column: pa.Array, low: int, high: int, first: np.ndarray) -> np.ndarray:
    """Which symbols of texts ``low`` to ``high - 1`` lie in one of the stretches of ``column``."""
    part = column.slice(low, high - low)
    sizes = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = part.flatten()
    owner = np.repeat(first[:-1], sizes)
    steps = np.zeros(first[-1] + 1, np.int64)
    np.add.at(steps, owner + flat.field("begin").to_numpy(zero_copy_only=False), 1)
    np.add.at(steps, owner + flat.field("end").to_numpy(zero_copy_only=False), -1)
    return np.cumsum(steps[:-1]) > 0
