"""Align the tokens of two tokenizers on the same texts.

Both tokenizers cut the same bytes, so their tokens fall into groups between the
ends that they share. These are found by divide and conquer: take a shared end
near the middle, found by bisection, and go on with both halves; a stretch
without one is a group. Spaces between words are shared ends that are known
beforehand, so each distinct word of a task is aligned only once.

How often two ids are linked is counted over the whole corpus. Texts are worked
on in blocks. A block sends each of its pairs of ids once, with the number of its
documents that hold it, and gets the counts of these pairs back, so what is
shuffled grows with the distinct pairs and not with the tokens.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from termlens.llm.byte_bpe import ByteBpe
from termlens.llm.chunks import ChunkMemory, Lists, spaced_chunks
from termlens.llm.staging import staged
from termlens.llm.words import slice_hashes, text_slices

#: Text bytes of a block.
BLOCK_BYTES = 2 << 20

#: Words whose alignment a task remembers, about.
REMEMBERED = 1 << 18

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ADDED = {c: "long" for c in [*COUNTS, "n_best", "count_sum"]} | {"groups": "string"}


def shared_ends(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, k: np.ndarray, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before each shared end, in order.

    ``a`` and ``b`` hold where the tokens of each side end. The search runs in all
    stretches ``a[i:j], b[k:m]`` at once; both sides of a stretch finish at the same place.
    """
    found = []
    while len(i):
        middle, at, spot = (i + j - 1) // 2, np.full(len(i), -1), np.zeros(len(i), np.int64)
        waiting, step = np.flatnonzero(j - i > 1), 0
        while len(waiting):  # the middle, then one to the right, one to the left, two to the right, ...
            near = middle[waiting] + (step + 1) // 2 * (1 if step % 2 else -1)
            inside = (near >= i[waiting]) & (near < j[waiting] - 1)
            end = a[np.where(inside, near, 0)]
            place = np.searchsorted(b, end)
            hit = inside & (b[place] == end)
            at[waiting[hit]], spot[waiting[hit]] = near[hit], place[hit]
            step += 1
            waiting = waiting[~hit & (step < (j - i)[waiting])]
        cut = at >= 0
        found.append(np.stack([j, m])[:, ~cut])
        i, j, k, m, at, spot = (x[cut] for x in (i, j, k, m, at + 1, spot + 1))
        i, j, k, m = np.append(i, at), np.append(at, j), np.append(k, spot), np.append(spot, m)
    ends = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    return tuple(ends[:, np.argsort(ends[0])])


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))])
    return np.fromiter(chain.from_iterable(lists), np.int64, int(offsets[-1])), offsets


def _counted(group: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(offsets, ids, times)``: the distinct ids of each of ``n`` groups, and how often each is there."""
    both, times = np.unique(group << 32 | ids, return_counts=True)
    return np.searchsorted(both >> 32, np.arange(n + 1)), both & 0xFFFFFFFF, times


class Aligner:
    """Aligns texts, each with a space before it, and remembers the words."""

    def __init__(self, byte_bpe_json: str, piece_model: bytes):
        self.a = ByteBpe(byte_bpe_json, special=False)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        texts = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.b_bytes = Lists(np.uint8)
        self.b_bytes.extend(np.frombuffer(b"".join(texts), np.uint8), np.fromiter(map(len, texts), np.int64))
        self.digits = Lists(np.uint8)
        digits = [b"%d," % i for i in range(max(len(self.a.lengths), len(texts)))]
        self.digits.extend(np.frombuffer(b"".join(digits), np.uint8), np.fromiter(map(len, digits), np.int64))
        self.memory = ChunkMemory(self._learn, self._forget, REMEMBERED)

    def _forget(self) -> None:
        self.texts: list[str] = []
        self.numbers = np.empty((5, 0), np.int64)  # COUNTS, and whether the bytes of the second tokenizer differ
        self.pairs, self.times = Lists(), Lists()

    def _learn(self, words: list[bytes]) -> None:
        a, a_first = _flat(self.a.encode_pieces(words))
        b, b_first = _flat(self.b.encode([w[1:].decode() for w in words], num_threads=1))  # it puts a space before each text itself
        data, joined = np.frombuffer(b"".join(words), np.uint8), self.b_bytes.take(b)
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])
        same = slice_hashes(data, bounds[:-1], bounds[1:]) == slice_hashes(joined[0], joined[1][b_first[:-1]], joined[1][b_first[1:]])
        same &= np.diff(b_first) > 0

        # Tokens of words that both tokenizers keep, with their ends counted over all these words.
        a, b = a[np.repeat(same, np.diff(a_first))], b[np.repeat(same, np.diff(b_first))]
        n_a, n_b = np.diff(a_first) * same, np.diff(b_first) * same
        i, k = np.cumsum(n_a[same]) - n_a[same], np.cumsum(n_b[same]) - n_b[same]
        a_ends, b_ends = np.cumsum(self.a.lengths[a]), np.cumsum(np.diff(self.b_bytes.offsets)[b])
        a_last, b_last = shared_ends(a_ends, b_ends, i, i + n_a[same], k, k + n_b[same])
        in_a, in_b = np.diff(a_last, prepend=0), np.diff(b_last, prepend=0)
        word = np.repeat(np.flatnonzero(same), n_a[same])[a_last - 1]
        n = len(a_last)
        groups, links = (np.bincount(word, x, len(words)).astype(np.int64) for x in (None, in_a * in_b))
        self.numbers = np.concatenate([self.numbers, np.stack([n_a, n_b, groups, links, ~same])], axis=1)

        # The text of each group: ids of the first tokenizer up to "|", those of the second up to ";".
        group_a, group_b = np.repeat(np.arange(n), in_a), np.repeat(np.arange(n), in_b)
        ids = np.empty(len(a) + len(b), np.int64)
        ids[np.arange(len(a)) + (b_last - in_b)[group_a]], ids[np.arange(len(b)) + a_last[group_b]] = a, b
        text, ends = self.digits.take(ids)
        text[ends[a_last + b_last - in_b] - 1], text[ends[a_last + b_last] - 1] = ord("|"), ord(";")
        last = np.append(word[1:] != word[:-1], True)[:n]
        text[ends[(a_last + b_last)[last]] - 1] = ord(" ")
        texts = np.full(len(words), "", object)
        texts[same] = text.tobytes().decode().split(" ")[:-1]
        self.texts += texts.tolist()

        first_a, ids_a, times_a = _counted(group_a, a, n)
        first_b, ids_b, times_b = _counted(group_b, b, n)
        kinds_b = np.diff(first_b)
        group = np.repeat(np.arange(n), np.diff(first_a))
        left = np.repeat(np.arange(len(ids_a)), kinds_b[group])
        begins = np.cumsum(kinds_b[group]) - kinds_b[group]
        right = np.arange(len(left)) - begins[left] + first_b[group[left]]
        self.pairs.extend(ids_a[left] << 32 | ids_b[right], np.bincount(word[group[left]], minlength=len(words)))
        self.times.extend(times_a[left] * times_b[right], np.bincount(word[group[left]], minlength=len(words)))

    def align(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[str], tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``(counts, groups, (text, pair, times))`` of the texts that ``bounds`` cuts from ``data``.

        ``data`` has a space before each text. The last part names each pair of
        ids that a text links, and how often.
        """
        starts, ends, first = spaced_chunks(data, bounds)
        words = self.memory.look_up(data, starts, ends)
        n = len(bounds) - 1
        owner = np.repeat(np.arange(n), np.diff(first))
        sums = np.concatenate([np.zeros((5, 1), np.int64), np.cumsum(self.numbers[:, words], axis=1)], axis=1)[:, first]
        counts = np.diff(sums, axis=1)
        good = (counts[4] == 0) & (np.diff(bounds) > 1)
        counts = counts[:4] * good
        listed = words.tolist()
        groups = [";".join([self.texts[w] for w in listed[first[i] : first[i + 1]]]) if good[i] else "" for i in range(n)]

        owner, words = owner[good[owner]], words[good[owner]]
        both, occurrences = np.unique(owner * len(self.texts) + words, return_counts=True)
        owner, words = both // max(len(self.texts), 1), both % max(len(self.texts), 1)
        pairs, offsets = self.pairs.take(words)
        sizes = np.diff(offsets)
        owner, times = np.repeat(owner, sizes), self.times.take(words)[0] * np.repeat(occurrences, sizes)
        distinct, pairs = np.unique(pairs, return_inverse=True)
        both = owner * max(len(distinct), 1) + pairs
        order = np.argsort(both)
        both = both[order]
        new = np.flatnonzero(np.append(True, both[1:] != both[:-1])[: len(both)])
        times = np.add.reduceat(times[order], new) if len(new) else times
        return counts, groups, (both[new] // max(len(distinct), 1), distinct[both[new] % max(len(distinct), 1)], times)


def spaced(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with a space before each."""
    return np.insert(data, bounds[:-1], 32), bounds + np.arange(len(bounds))


def _squeezed(*columns: np.ndarray) -> bytes:
    """Whole numbers of equal count, packed: low bytes lie together, which packs well."""
    table = np.stack([c.astype("<i4") for c in columns])
    return pa.compress(table.view(np.uint8).reshape(len(columns), -1, 4).transpose(0, 2, 1).tobytes(), codec="zstd", asbytes=True)


def _unsqueezed(packed: bytes, columns: int, count: int) -> np.ndarray:
    raw = pa.decompress(packed, 4 * columns * count, codec="zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(columns, 4, count).transpose(0, 2, 1).copy().view("<i4")[:, :, 0].astype(np.int64)


@lru_cache(maxsize=2)
def _aligner(byte_bpe_json: str, piece_model: bytes) -> Aligner:
    return Aligner(byte_bpe_json, piece_model)


def align_tokens(docs: DataFrame, byte_bpe_json: str, piece_model: bytes, summary: Callable[[str], str] | None = None) -> DataFrame:
    """``docs`` without ``text``, and with the alignment of both tokenizers' tokens on it.

    The text is encoded with a space before it and without special tokens.

    * ``groups``: ids between shared ends, as ``a1,a2|b1;a3|b2,b3``. This is several
      times as long as the text; ``summary`` can turn it into something shorter.
    * ``n_a``, ``n_b``, ``n_groups``: tokens of each tokenizer, and groups.
    * ``n_links``: pairs of tokens, one of each tokenizer, in a common group.
    * ``count_sum``: the sum over the links of how many rows of ``docs`` link the same two ids.
    * ``n_best``: links whose two ids are linked in no fewer rows than any other pair with the first id.

    A text that is null or empty, or that the second tokenizer changes, has no
    tokens: zeros, and an empty ``groups`` that ``summary`` does not get. All
    other columns stay; one that has the name of a new column is replaced.
    """
    docs = docs.drop(*ADDED)
    names = [c for c in docs.columns if c != "text"]
    row = T.StructType([*(docs.schema[n] for n in names), *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("groups", T.StringType())])
    block_schema = T.StructType(
        [T.StructField("block", T.StringType()), T.StructField("rows", T.ArrayType(row))]
        + [T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("holders", T.ArrayType(T.IntegerType()))]
        + [T.StructField("n", T.IntegerType()), T.StructField("links", T.BinaryType())]
    )

    def one_list(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part, number = _aligner(byte_bpe_json, piece_model), TaskContext.get().partitionId(), 0
        for batch in batches:
            for low, high, data, bounds in text_slices(batch["text"], BLOCK_BYTES):
                counts, groups, (owner, pairs, times) = aligner.align(*spaced(data, bounds))
                if summary:
                    groups = [summary(g) if g else "" for g in groups]
                distinct, which, holders = np.unique(pairs, return_inverse=True, return_counts=True)
                rows = pa.StructArray.from_arrays([*(batch[n].slice(low, high - low) for n in names), *map(pa.array, counts), pa.array(groups, pa.string())], row.names)
                values = [pa.array([f"{part}-{number}"]), one_list(rows), one_list(pa.array(distinct, pa.int64())), one_list(pa.array(holders, pa.int32()))]
                values += [pa.array([len(owner)], pa.int32()), pa.array([_squeezed(np.diff(owner, prepend=0), which, times)])]
                yield pa.RecordBatch.from_arrays(values, block_schema.names)
                number += 1

    made = staged(docs.mapInArrow(blocks, block_schema), "token-blocks")  # written once, so that the names of blocks stay
    held = made.select("block", F.explode(F.arrays_zip("pairs", "holders")).alias("held")).select("block", "held.pairs", "held.holders")
    counts = held.groupBy("pairs").agg(F.sum("holders").alias("count"))
    highest = counts.groupBy(F.shiftright("pairs", 32).alias("a")).agg(F.max("count").alias("highest"))
    # One row per id of the first tokenizer at most, so its vocabulary bounds what is broadcast.
    counts = counts.join(F.broadcast(highest), F.shiftright("pairs", 32) == F.col("a")).select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = held.select(F.col("block").alias("asked"), "pairs").join(counts, "pairs")

    def finish(block: pa.Table, answer: pa.Table) -> pa.Table:
        found = []
        for rows, n, links in zip(*(block[c] for c in ("rows", "n", "links")), strict=True):
            owner, which, times = _unsqueezed(links.as_py(), 3, n.as_py())
            order = np.argsort(answer["pairs"].to_numpy())
            count, best = answer["count"].to_numpy()[order], answer["best"].to_numpy()[order]
            owner, sums = np.cumsum(owner), np.zeros((2, len(rows.values)), np.int64)
            np.add.at(sums[0], owner, times * best[which] if len(which) else times)
            np.add.at(sums[1], owner, times * count[which] if len(which) else times)
            columns = {c: rows.values.field(c) for c in row.names} | dict(zip(("n_best", "count_sum"), map(pa.array, sums), strict=True))
            found.append(pa.table([columns[c] for c in [*names, *ADDED]], [*names, *ADDED]))
        return pa.concat_tables(found)

    schema = docs.drop("text").withColumns({c: F.lit(None).cast(t) for c, t in ADDED.items()}).schema
    return made.drop("pairs", "holders").groupBy("block").cogroup(answers.groupBy("asked")).applyInArrow(finish, schema)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def token_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer meet in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as first, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        aligned = align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), first.read(), second.read(), sha256)
    return aligned.withColumnRenamed("groups", "groups_sha256")
