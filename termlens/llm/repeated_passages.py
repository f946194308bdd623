"""Remove passages of many words that already occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlens.llm.windows import SPANS, Segments, covered, repeated_spans, window_spans, with_spans
from termlens.llm.words import SLICE_BYTES, slice_hashes, text_slices, word_bounds

#: The minimiser of a window is the smallest hash among its runs of this many words.
MINIMISER_WORDS = 3


def _symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Words as symbols, in a copy of the bytes with one space between them."""
    starts, ends, first = word_bounds(data, bounds)
    words = slice_hashes(data, starts, ends)
    at = np.arange(len(words))
    keys = slice_hashes(words, at, np.minimum(at + MINIMISER_WORDS, len(words)))
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    moved = (np.cumsum(keep) - 1)[starts]
    return keys, first, moved, moved + ends - starts, np.where(blank, 32, data)[keep].astype(np.uint8).tobytes()


def _word_hashes(texts: list[bytes]) -> np.ndarray:
    """Hashes of the words of all texts, a bounded number of bytes at a time."""
    found, waiting, size = [np.empty(0, np.uint64)], [], 0
    for i, text in enumerate(texts, 1):
        waiting.append(text)
        size += len(text)
        if size >= SLICE_BYTES or i == len(texts):
            data = np.frombuffer(b" ".join(waiting), np.uint8)
            starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
            found.append(slice_hashes(data, starts, ends))
            waiting, size = [], 0
    return np.concatenate(found)


def passage_spans(docs: DataFrame, size: int) -> DataFrame:
    """Word ranges covered by windows of ``size`` words that also start earlier in the corpus."""

    def find(pieces: list[Segments]) -> pa.RecordBatch:
        words = _word_hashes([p.text for p in pieces])
        runs = Segments(*(np.concatenate([getattr(p, c) for p in pieces]) for c in ("doc", "tie", "begin", "windows")), b"")
        first_word = np.cumsum(runs.windows + size - 1) - (runs.windows + size - 1)
        order = runs.order()
        place = np.stack([runs.doc, runs.tie, runs.begin])[:, order]
        order = order[np.append(True, (place[:, 1:] != place[:, :-1]).any(axis=0))]  # rows of one document given twice
        windows = runs.windows[order]
        starts = np.repeat(first_word[order] - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
        _, earliest = np.unique(slice_hashes(words, starts, starts + size), return_index=True)
        repeated = np.ones(len(starts), bool)
        repeated[earliest] = False
        return window_spans(runs, order, repeated, size)

    return repeated_spans(docs, _symbols, size, min(MINIMISER_WORDS, size), b" ", True, find)


def remove_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed``.

    A word is removed if a window of ``size`` consecutive words covers it whose
    word sequence also starts earlier: in a document with a smaller ``doc_id``,
    or further up in the same one. Windows are judged on the input, so what is
    removed elsewhere does not matter. ``kept_text`` has the other words,
    unchanged, with one space between them.

    Null text has no words and gives an empty ``kept_text``. Documents without a
    ``doc_id`` come before all others. Different texts under one ``doc_id`` are
    different documents in a fixed order; equal rows are one document and get
    equal results. All columns of ``docs`` stay; one that has the name of a new
    column is replaced.
    """
    new = ["kept_text", "n_words", "n_removed"]
    joined = with_spans(docs.drop(*new), passage_spans(docs, size))
    names = [c for c in joined.columns if c != SPANS]
    schema = joined.drop(SPANS).withColumns({new[0]: F.lit(""), new[1]: F.lit(0).cast("long"), new[2]: F.lit(0).cast("long")}).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in text_slices(batch["text"]):
                starts, ends, first = word_bounds(data, bounds)
                gone = np.concatenate([[0], np.cumsum(covered(batch[SPANS], low, high, first))])
                keep = np.flatnonzero(np.diff(gone) == 0)
                text = np.searchsorted(first, keep, "right") - 1
                lengths = ends[keep] - starts[keep] + np.append(text[1:] == text[:-1], False)[: len(keep)]
                at = np.cumsum(lengths) - lengths
                take = np.repeat(starts[keep] - at, lengths) + np.arange(lengths.sum())
                out = data[take % max(len(data), 1)] if len(take) else np.empty(0, np.uint8)
                out[(at + lengths - 1)[lengths > ends[keep] - starts[keep]]] = 32
                offsets = np.concatenate([[0], np.cumsum(np.bincount(text, lengths, high - low))]).astype(np.int32)
                kept = pa.StringArray.from_buffers(high - low, pa.py_buffer(offsets), pa.py_buffer(out))
                rest = [batch[n].slice(low, high - low) for n in names]
                counts = [pa.array(np.diff(first)), pa.array(np.diff(gone[first]))]
                yield pa.RecordBatch.from_arrays([*rest, kept, *counts], [*names, *new])

    return joined.mapInArrow(cut, schema)


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the words removed as repeated passages and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
