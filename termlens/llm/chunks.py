"""Texts cut at spaces that part their tokens, and a memory of the distinct pieces.

A byte-level tokenizer begins a token at a single space before a visible
character, whatever stands around it. So a text may be cut there, and the pieces,
of which a corpus repeats most, need to be worked on only once each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from termlens.llm.words import slice_hashes

#: Bytes that no piece may begin with after its space: white space, and lead bytes that Unicode white space shares.
WHITE_LEADS = frozenset([*range(33), 0xC2, 0xE1, 0xE2, 0xE3])


def spaced_chunks(data: np.ndarray, bounds: np.ndarray, blocked: frozenset[int] = WHITE_LEADS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)`` of the pieces of each text.

    ``bounds`` cuts ``data`` into texts and text ``i`` owns pieces ``first[i]`` to
    ``first[i + 1] - 1``. A piece begins with its text, or with a space that
    follows no space and precedes none of the ``blocked`` bytes.
    """
    free = np.ones(256, bool)
    free[list(blocked)] = False
    begins = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        space = data == 32
        begins[1 : len(data) - 1] = space[1:-1] & ~space[:-2] & free[data[2:]]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner - 1] = False  # the last space of a text ends its last piece
    begins[bounds] = True
    begins[len(data)] = False
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, bounds)


class ChunkMemory:
    """Numbers distinct pieces in the order in which they are first seen.

    ``learn`` is called once with all new pieces of a call, in the order of
    their numbers. After about ``limit`` pieces all is forgotten: ``forget`` is
    called, and numbers begin at 0 again.
    """

    def __init__(self, learn: Callable[[list[bytes]], None], forget: Callable[[], None], limit: int = 1 << 19):
        self.learn, self.forget, self.limit = learn, forget, limit
        self._clear()

    def _clear(self) -> None:
        self.known, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.forget()

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each piece ``data[start:end]``."""
        if len(self.known) > self.limit:
            self._clear()
        hashes = slice_hashes(data, starts, ends)
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[at] != hashes
        new |= at == len(self.known)
        if new.any():
            fresh, example = np.unique(hashes[new], return_index=True)
            example = np.flatnonzero(new)[example]
            self.learn([data[a:b].tobytes() for a, b in zip(starts[example].tolist(), ends[example].tolist(), strict=True)])
            to = np.searchsorted(self.known, fresh)
            self.numbers = np.insert(self.numbers, to, len(self.known) + np.arange(len(fresh)))
            self.known = np.insert(self.known, to, fresh)
            at = np.searchsorted(self.known, hashes)
        return self.numbers[at]


class Lists:
    """Many short integer lists, one after the other, that grow at the end."""

    def __init__(self, kind: type = np.int64):
        self.values, self.offsets = np.empty(0, kind), np.zeros(1, np.int64)

    def extend(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists ``which`` in that order: ``(values, offsets)``."""
        sizes = (self.offsets[1:] - self.offsets[:-1])[which]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        return self.values[np.arange(offsets[-1]) + np.repeat(self.offsets[:-1][which] - offsets[:-1], sizes)], offsets
