"""Token ids of a corpus in fixed-width bit-packed blocks.

Every id takes the fewest bits that hold the vocabulary. A block is one binary
value: a header, the offsets of its documents, then the packed ids. A file set
is a Parquet table of blocks in ascending document order, so a reader finds the
block of a document from the column statistics, and numpy unpacks any run of
ids without touching the rest.

Block layout, little-endian: ``uint32`` number of documents, ``uint32`` bits per
id, ``uint64[n + 1]`` offsets in ids, then the ids, lowest bit first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termlens.llm.words import slice_hashes, text_slices, word_bounds
from termlens.session import fresh_dir

#: Whole documents join a block until it holds this many ids.
BLOCK_IDS = 1 << 18

BLOCK_SCHEMA = "part int, start long, n_ids long, doc_ids array<long>, block binary"


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, lowest bit first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    planes = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(planes.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(packed: bytes | memoryview, bits: int, first: int, last: int) -> np.ndarray:
    """Ids ``first`` to ``last - 1`` of what :func:`pack` wrote."""
    if bits == 16:
        return np.frombuffer(packed, "<u2", last - first, 2 * first).astype(np.uint32)
    low, high = first * bits // 8, -(-last * bits // 8)
    flat = np.unpackbits(np.frombuffer(packed, np.uint8, high - low, low), bitorder="little")
    flat = flat[first * bits - 8 * low :][: (last - first) * bits].reshape(-1, bits)
    return flat.astype(np.uint32) @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))


def write_block(documents: list[np.ndarray], bits: int) -> bytes:
    """One block of whole documents."""
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in documents])]).astype("<u8")
    head = np.array([len(documents), bits], "<u4").tobytes()
    return head + offsets.tobytes() + pack(np.concatenate(documents), bits)


def read_block(block: bytes, documents: range | None = None) -> list[np.ndarray]:
    """The ids of some documents of a block, of all by default."""
    n, bits = (int(x) for x in np.frombuffer(block, "<u4", 2))
    offsets = np.frombuffer(block, "<u8", n + 1, 8).astype(np.int64)
    wanted = range(n) if documents is None else documents
    if not len(wanted):
        return []
    low, high = offsets[wanted[0]], offsets[wanted[-1] + 1]
    ids = unpack(memoryview(block)[16 + 8 * n :], bits, int(low), int(high))
    return [ids[offsets[i] - low : offsets[i + 1] - low] for i in wanted]


class WordEncoder:
    """Encodes texts by encoding each distinct word once.

    That equals encoding whole texts for a tokenizer that drops white space and
    never joins words across it. The words seen lately are remembered, at most
    about ``MEMORY`` of them.
    """

    MEMORY = 1 << 20

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.empty(0, np.uint64)
        self.sizes = self.places = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        places = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum()))])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.places = np.concatenate([self.places, places])[order]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)`` of the texts that ``bounds`` cuts from ``data``."""
        starts, ends, first = _word_parts(data, bounds)
        hashes, example, which = np.unique(slice_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > self.MEMORY:
            self._forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if new.any():
            raw, some = data.tobytes(), example[new]
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True)])
        which = np.searchsorted(self.hashes, hashes)[which]
        counts = self.sizes[which]
        begins = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(begins[-1]) + np.repeat(self.places[which] - begins[:-1], counts)]
        return ids, begins[first]


def _word_parts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as in ``word_bounds``, with a comma or full stop after an ASCII letter cut off.

    Such tokenizers end a word there anyway, and this leaves fewer distinct words.
    """
    starts, ends, first = word_bounds(data, bounds)
    if not len(starts):
        return starts, ends, first
    last, before = data[ends - 1], data[np.maximum(ends - 2, 0)] | 32
    cut = ((last == 44) | (last == 46)) & (ends - starts > 1) & (before >= 97) & (before <= 122)
    moved = np.concatenate([[0], np.cumsum(cut)])
    at = np.arange(len(starts)) + moved[:-1]
    begin, end = np.empty(len(starts) + moved[-1], np.int64), np.empty(len(starts) + moved[-1], np.int64)
    begin[at], end[at] = starts, ends - cut
    begin[at[cut] + 1], end[at[cut] + 1] = ends[cut] - 1, ends[cut]
    return begin, end, first + moved[first]


@lru_cache(maxsize=4)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_token_blocks(docs: DataFrame, tokenizer_json: str, end_id: int, path: str) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) and write their ids as blocks to ``path``.

    Null text counts as empty: such a document holds only ``end_id``. Rows that
    share a ``doc_id`` are kept as documents next to each other; those without
    one come first. Other columns are ignored. Returns the table of blocks.
    """
    bits = bits_for(max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        part, start, size = TaskContext.get().partitionId(), 0, 0
        ids: list[np.ndarray] = []
        keys: list[int | None] = []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([size], pa.int64()), pa.array([keys], pa.list_(pa.int64())), pa.array([write_block(ids, bits)], pa.binary())],
                ["part", "start", "n_ids", "doc_ids", "block"],
            )

        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for low, _, data, bounds in text_slices(batch["text"]):
                found, offsets = encoder.encode(data, bounds)
                for i in range(len(bounds) - 1):
                    ids.append(np.append(found[offsets[i] : offsets[i + 1]], np.uint32(end_id)))
                    keys.append(doc_ids[low + i])
                    size += len(ids[-1])
                    if size >= BLOCK_IDS:
                        yield block()
                        start, size = start + size, 0
                        ids.clear()
                        keys.clear()
        if ids:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a file set: where it starts, its number of ids, and their CRC-32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, keys, block in zip(*(batch[c] for c in ("part", "start", "doc_ids", "block")), strict=True):
                ids = read_block(block.as_py())
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part.as_py()] * len(ids), pa.int32()),
                        pa.array(keys.as_py(), pa.int64()),
                        pa.array(start.as_py() + np.cumsum(sizes) - sizes),
                        pa.array(sizes),
                        pa.array([zlib.crc32(x.astype("<u4")) for x in ids], pa.int64()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # One row per written partition says how many ids lie in the partitions before it.
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    found = blocks.mapInArrow(documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of every document to a fresh file set and return its index."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    out = fresh_dir(spark, "token-ids")
    write_token_blocks(spark.read.parquet(f"{sf_dir}/documents.parquet"), definition, end_id, out)
    return read_token_index(spark, out)
