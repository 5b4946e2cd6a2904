"""Vectorised text primitives for functions that Spark runs over Arrow batches.

Texts are read as bytes straight from the Arrow buffers and cut into words with
numpy, so a batch costs a handful of array passes instead of a Python loop over
words. A word is a run of bytes other than space and the controls 9 to 13;
equality of words, lines and word windows is decided by 64-bit hashes.

Every helper handles a bounded piece of a batch at a time, so the memory of a
task does not depend on how many rows Spark puts into a batch.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2_000_000
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def worker_state() -> dict:
    """A dict that lives as long as the Python worker process, shared by its tasks.

    Worker functions travel by value, so their own globals start anew in every
    task; loaded tokenizers and lookup arrays are kept here instead.
    """
    name = "eddy_worker_state"
    return sys.modules.setdefault(name, types.ModuleType(name)).__dict__


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd constant and of its inverse, modulo 2**64."""
    state = worker_state()
    if len(state.get("powers", ((),))[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        both = []
        for base in (_ODD, pow(_ODD, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        state["powers"] = tuple(both)
    return state["powers"]


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds at most ``limit`` bytes, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, end - at)
            at = end


@dataclass
class Texts:
    """The bytes of some texts, one after another, and where each text starts."""

    data: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Null texts count as empty."""
        flat = column.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
        _, offsets, data = flat.buffers()
        starts = np.frombuffer(offsets, dtype=np.int64, count=len(flat) + 1 + flat.offset)[flat.offset :]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(raw[starts[0] : starts[-1]], starts - starts[0])

    def __len__(self) -> int:
        return len(self.starts) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[self.starts])

    def lowered(self) -> Texts:
        """With A-Z in lower case."""
        table = np.arange(256, dtype=np.uint8)
        table[65:91] += 32
        return Texts(table[self.data], self.starts)


def blank(data: np.ndarray) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[9, 10, 11, 12, 13, 32]] = True
    return table[data]


@dataclass
class Spans:
    """Runs of bytes: the text each lies in, its first byte, its end and a 64-bit hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def spans(texts: Texts, inside: np.ndarray) -> Spans:
    """The longest runs of flagged bytes; a run never passes the end of its text."""
    n = len(texts.data)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = texts.starts[(texts.starts > 0) & (texts.starts < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, texts.starts)))
    return Spans(text, start, end, hashes(texts.data, start, end))


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, equal for equal bytes wherever they stand."""
    up, down = _powers(len(data) + 1)
    letter = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(letter[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def words(texts: Texts) -> Spans:
    return spans(texts, ~blank(texts.data))


def windows(of: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each ``size`` neighbouring words of one text, and each window's first word."""
    n = len(of.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(of.text[:n] == of.text[size - 1 :])
    total = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(_ODD) + of.hash[first + k])
    return total, first
