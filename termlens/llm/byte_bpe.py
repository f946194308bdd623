"""Encode texts with a byte-level BPE tokenizer, and decode them again.

Texts are cut at spaces where a token begins in any case, and each distinct piece
is encoded once. A piece can still be long: a page without spaces, or a run of
letters that fills a megabyte. Such text is encoded as a tree. Its parts are
encoded side by side; then two neighbours at a time become one. Only the tokens
near their joint can be wrong, so a window around it is encoded anew and grows
until it begins with the left part's tokens and ends with the right part's.

That is exact. Two tokens may stand next to each other in an encoding just if
encoding both together gives them back, so tokens that agree at both ends of the
window carry what holds inside each part over to the whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termlens.llm.chunks import WHITE_LEADS, ChunkMemory, Lists, spaced_chunks
from termlens.llm.words import text_slices

#: Bytes of a part that is encoded in one go.
PART_BYTES = 1 << 13

#: Pieces that the tokenizer encodes in one call.
BATCH = 1 << 12

#: Tokens that must agree at each end of a window, and the tokens on each side of a joint that the first window holds.
AGREE, FIRST_WINDOW = 4, 16


def byte_alphabet() -> dict[str, int]:
    """The visible character that stands for each byte in the vocabulary, mapped to the byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE tokenizer that encodes and decodes many texts at once.

    ``special`` says whether the strings of special tokens inside texts are
    those tokens (as the library does by default) or plain text.
    """

    def __init__(self, definition: str, special: bool = True):
        kinds = json.loads(definition)
        split = kinds["pre_tokenizer"] or {}
        if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or kinds["normalizer"]:
            raise ValueError("not a plain byte-level BPE tokenizer")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = not special
        alphabet = byte_alphabet()
        added = {t["id"]: t["content"].encode() for t in kinds["added_tokens"]}
        size = max([*self.tokenizer.get_vocab(with_added_tokens=True).values()]) + 1
        tokens = [added[i] if i in added else bytes(alphabet[c] for c in self.tokenizer.id_to_token(i) or "") for i in range(size)]
        self.tokens = Lists(np.uint8)
        self.tokens.extend(np.frombuffer(b"".join(tokens), np.uint8), np.fromiter(map(len, tokens), np.int64, size))
        self.lengths = np.diff(self.tokens.offsets)
        self.added = sorted(added.values(), key=len, reverse=True) if special else []
        if any(not t.strip() or len(t.split()) > 1 or t != t.strip() for t in self.added):
            raise ValueError("special tokens with white space are not supported")
        self.blocked = WHITE_LEADS | {t[0] for t in self.added}
        self.memory = ChunkMemory(self._learn, self._forget)

    def _forget(self) -> None:
        self.ids = Lists(np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece on its own."""
        found = []
        for low in range(0, len(pieces), BATCH):  # the library's results are large, so there are few at a time
            some = pieces[low : low + BATCH]
            short = iter(self.tokenizer.encode_batch_fast([p.decode() for p in some if len(p) <= PART_BYTES], add_special_tokens=False))
            found += [next(short).ids if len(p) <= PART_BYTES else self.encode_long(p).tolist() for p in some]
        return found

    def _learn(self, pieces: list[bytes]) -> None:
        ids = self.encode_pieces(pieces)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.ids.extend(np.fromiter((i for x in ids for i in x), np.int32, int(sizes.sum())), sizes)

    def _plain(self, texts: list[bytes]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch([t.decode() for t in texts], add_special_tokens=False)]

    def _parts(self, text: bytes, size: int) -> list[bytes]:
        """``text`` in parts of about ``size`` bytes. No character and no special token is cut."""
        cuts, at = [0], size
        while at < len(text):
            while text[at] & 0xC0 == 0x80:
                at -= 1
            for token in self.added:
                near = text.find(token, max(at - len(token) + 1, cuts[-1]), at + len(token) - 1)
                at = at if near < 0 or near >= at else near if near > cuts[-1] else near + len(token)
            if at < len(text):
                cuts.append(at)
            at += size
        return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]

    def encode_long(self, text: bytes, size: int = PART_BYTES) -> np.ndarray:
        """The ids of one text, by joining the encodings of its parts pairwise."""
        texts = self._parts(text, size)
        ids = self._plain(texts)  # one call, so that the library can use several threads
        while len(ids) > 1:
            pairs = range(0, len(ids) - 1, 2)
            odd = len(ids) % 2
            ids = [self._join(texts[i], texts[i + 1], ids[i], ids[i + 1]) for i in pairs] + ids[len(ids) - odd :]
            texts = [texts[i] + texts[i + 1] for i in pairs] + texts[len(texts) - odd :]
        return ids[0]

    def _join(self, left: bytes, right: bytes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The ids of ``left + right`` from the ids of both."""
        begins = len(left) - np.cumsum(self.lengths[a[::-1]])  # of the last token, the last but one, ...
        ends = np.cumsum(self.lengths[b])
        size = FIRST_WINDOW
        while True:
            i, j = min(size, len(a)), min(size, len(b))
            while i < len(a) and left[begins[i - 1]] & 0xC0 == 0x80:  # a window holds whole characters
                i += 1
            while j < len(b) and right[ends[j - 1]] & 0xC0 == 0x80:
                j += 1
            window = self._plain([left[begins[i - 1] :] + right[: ends[j - 1]]])[0]
            same_left = i == len(a) or np.array_equal(window[:AGREE], a[len(a) - i :][:AGREE])
            same_right = j == len(b) or np.array_equal(window[-AGREE:], b[:j][-AGREE:])
            if same_left and same_right:
                return np.concatenate([a[: len(a) - i], window, b[j:]])
            size *= 2

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)`` of the texts that ``bounds`` cuts from the UTF-8 bytes ``data``."""
        starts, ends, first = spaced_chunks(data, bounds, self.blocked)
        numbers = self.memory.look_up(data, starts, ends)
        ids, offsets = self.ids.take(numbers)
        return ids, offsets[first]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts of many lists of ids. Bytes that are not UTF-8 become U+FFFD."""
        data, at = self.tokens.take(ids)
        at = at[offsets]
        raw = data.tobytes()
        try:
            raw.decode()
            starts = at[:-1][at[:-1] < len(data)]
            whole = not (data[starts] & 0xC0 == 0x80).any()
        except UnicodeDecodeError:
            whole = False
        if whole:
            return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(raw)).cast(pa.string())
        return pa.array([raw[i:j].decode(errors="replace") for i, j in zip(at[:-1], at[1:], strict=True)], pa.string())


@lru_cache(maxsize=4)
def _loaded(definition: str, special: bool = True) -> ByteBpe:
    return ByteBpe(definition, special)


def with_token_ids(docs: DataFrame, tokenizer_json: str, decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids array<int>``, the ids of the whole ``text``.

    With ``decoded`` there is also that column, the text that the ids decode to.

    The ids are those that the tokenizers library gives without special tokens
    around a text. Null and empty texts have no ids. All columns stay; one of
    the new name is replaced.
    """
    new = ["token_ids", "decoded"][: 1 + decoded]
    docs = docs.drop(*new)
    names = docs.columns

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(tokenizer_json)
        for batch in batches:
            for low, high, data, bounds in text_slices(batch["text"]):
                ids, offsets = bpe.encode(data, bounds)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))
                found = [lists, bpe.decode(ids, offsets)] if decoded else [lists]
                yield pa.RecordBatch.from_arrays([*(batch[n].slice(low, high - low) for n in names), *found], [*names, *new])

    return docs.mapInArrow(encode, docs.withColumns({c: F.lit(None).cast(t) for c, t in zip(new, ("array<int>", "string"))}).schema)


def with_decoded_text(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``docs`` with ``decoded``, the text of its ``token_ids``, special tokens included.

    No ids, or null, give an empty text. All columns stay; one of the new name
    is replaced.
    """
    docs = docs.drop("decoded")
    names = docs.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(tokenizer_json)
        for batch in batches:
            lists = batch["token_ids"]
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            texts = bpe.decode(lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)]))
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), texts], [*names, "decoded"])

    return docs.mapInArrow(decode, docs.withColumn("decoded", F.lit("")).schema)


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's ids, and of the text that they decode to."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    return with_token_ids(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), definition, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
