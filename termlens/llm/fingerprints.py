"""SimHash fingerprints of documents, and search among them by Hamming distance.

The terms of a text are its runs of two and of five words, folded to lower case
in A-Z. Each term's hash votes for or against every bit, with the number of its
occurrences as its weight; a bit is set where the votes for it prevail. Texts
that share most of their terms therefore share most of their bits. Pairs of
words keep short texts comparable, runs of five tell longer ones apart.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlens.llm.words import folded, mix, shingles, slice_hashes, text_slices, word_bounds

BITS = 128
TERM_WORDS = (2, 5)

_SECOND_HALF = np.uint64(0x5BD1E9955BD1E995)


def _votes(terms: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Per text, the votes for each bit less those against it."""
    sizes = np.diff(begins)
    out = np.zeros((len(sizes), BITS), np.int64)
    # Bits are bytes of 0 or 1 here, and eight are added at once as one 64-bit
    # number; 255 terms at most, so that no byte overflows into the next.
    runs = -(-sizes // 255)
    run_text = np.repeat(np.arange(len(sizes)), runs)
    if not len(run_text):
        return out
    run_begin = begins[run_text] + 255 * (np.arange(len(run_text)) - np.repeat(np.cumsum(runs) - runs, runs))
    hashes = np.stack([terms, mix(terms ^ _SECOND_HALF)], axis=1)
    ones = np.unpackbits(hashes.view(np.uint8), axis=1).view(np.uint64)
    counts = np.add.reduceat(ones, run_begin, axis=0).view(np.uint8)
    full = np.flatnonzero(sizes)
    out[full] = np.add.reduceat(counts, (np.cumsum(runs) - runs)[full], axis=0, dtype=np.int64)
    return 2 * out - sizes[:, None]


def simhash(texts: pa.Array) -> pa.Array:
    """The fingerprints of ``texts`` as lower-case hex. A text without words has all zeros."""
    found = []
    for _, _, data, bounds in text_slices(texts):
        starts, ends, first = word_bounds(data, bounds)
        words = slice_hashes(folded(data), starts, ends)
        votes = sum(_votes(*shingles(words, first, n)) for n in TERM_WORDS)
        packed = np.packbits(votes > 0, axis=1).tobytes().hex()
        found += [packed[i : i + BITS // 4] for i in range(0, len(packed), BITS // 4)]
    return pa.array(found, pa.string())


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` with a fingerprint column for each text column: ``{text: fingerprint}``.

    The text columns are dropped, since they have served their purpose. All
    other columns stay. Null texts count as empty ones.
    """
    kept = [f for f in df.schema.fields if f.name not in columns]
    schema = df.select(*(F.col(f"`{f.name}`") for f in kept), *(F.lit("").alias(new) for new in columns.values())).schema
    names = [f.name for f in kept]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [batch.column(n) for n in names] + [simhash(batch.column(c)) for c in columns]
            yield pa.RecordBatch.from_arrays(arrays, [*names, *columns.values()])

    return df.mapInArrow(add, schema)


def _halves(fingerprint: Column) -> list[Column]:
    """A fingerprint as 32-bit numbers, which ``bit_count`` can compare."""
    return [F.conv(F.substring(fingerprint, i, 8), 16, 10).cast("long") for i in range(1, BITS // 4, 8)]


def distance(a: Column, b: Column) -> Column:
    """The number of bits in which two fingerprints differ."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_halves(a), _halves(b), strict=True)), F.lit(0)).cast("int")


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 7, blocks: int = 8) -> DataFrame:
    """All pairs of a query fingerprint and a stored one at most ``radius`` bits apart.

    Both inputs hold a column ``fingerprint``. The result has each pair of
    distinct fingerprints once: ``query, fingerprint, distance``.

    A fingerprint is cut into ``blocks`` blocks. Two that differ in at most
    ``radius`` bits agree in at least ``blocks - radius`` whole blocks, so there
    is a table for every choice of that many blocks, keyed by their bits, and a
    pair meets in some table. It is kept only in the first table where it meets.
    More blocks to a key make smaller groups and more tables.
    """
    if not 0 <= radius < blocks or (BITS // 4) % blocks:
        raise ValueError(f"radius must be below blocks, and blocks must divide {BITS // 4}")
    width = BITS // 4 // blocks
    tables: Sequence[tuple[int, ...]] = list(combinations(range(blocks), blocks - radius))

    def key(fingerprint: Column, table: tuple[int, ...]) -> Column:
        return F.concat(*(F.substring(fingerprint, 1 + width * i, width) for i in table))

    def keyed(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(key(F.col(name), t) for t in tables))
        return df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct().select(name, F.posexplode(keys).alias("table", "key"))

    def meets(table: tuple[int, ...]) -> Column:
        return key(F.col("query"), table) == key(F.col("fingerprint"), table)

    first = F.coalesce(*(F.when(meets(t), F.lit(i)) for i, t in enumerate(tables)))
    pairs = keyed(queries, "query").join(keyed(fingerprints, "fingerprint"), ["table", "key"])
    pairs = pairs.where(F.col("table") == first)
    return pairs.select("query", "fingerprint", distance(F.col("query"), F.col("fingerprint")).alias("distance")).where(F.col("distance") <= radius)
