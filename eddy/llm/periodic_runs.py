"""Finds stretches in which a text repeats itself word by word, and keeps one period of each.

A run is a longest stretch of words that repeats with a smallest period, three
times at least and over 24 words at least.

* Wherever a run of some period lies, one of the points of a grid as fine as the
  period is in it, together with the point one period later and eight words on
  either side that agree. Over all periods the grids have few more points than the
  text has words, and where those eight words differ nothing more is done.
* How far the agreement reaches from such a point in both directions is a longest
  common extension. It is answered by a grammar of the text made by recompression:
  equal neighbours become one symbol, then pairs of neighbours do, in turn, until one
  symbol is left. Equal stretches are cut alike, so a query climbs over equal symbols
  as far as they agree and comes down at the first difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.texts import Spans, Texts, blank, mix, pieces, words

LEAST_WORDS = 24
LEAST_PERIODS = 3
SEED_WORDS = 8
GRID_POINTS_AT_ONCE = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUNS = "array<struct<start:long,length:long,period:long>>"


@dataclass
class Level:
    """A row of symbols, and how each lies in the next, shorter row.

    ``head`` marks the first symbol of each parent, ``parent`` is the parent's place in
    the next row, ``child`` leads back from there. Where parents are repeats of one
    symbol, ``rest`` counts those from here to the end of the parent.
    """

    symbol: np.ndarray
    head: np.ndarray
    parent: np.ndarray
    child: np.ndarray
    rest: np.ndarray | None


class Grammar:
    """Answers how many symbols agree from any two places of a sequence on.

    The sequence must not be periodic up to its end: the later of two places has
    to meet a symbol that the earlier one doesn't.
    """

    def __init__(self, sequence: np.ndarray):
        self.levels: list[Level] = []
        while len(sequence) > 1:
            turn, head, rest = len(self.levels), np.ones(len(sequence), dtype=bool), None
            if turn % 2:
                # Pairs: a symbol of one side followed by one of the other side.
                side = (mix(sequence + np.uint64(turn)) & np.uint64(1)).astype(bool)
                head[1:] = side[:-1] | ~side[1:]
            else:
                head[1:] = sequence[1:] != sequence[:-1]
            child, parent = np.flatnonzero(head), np.cumsum(head) - 1
            size = np.diff(np.append(child, len(sequence)))
            joined = mix((~sequence[child]) * _ODD + size.astype(np.uint64))
            if turn % 2:
                joined = mix(joined + sequence[child + size - 1])
            else:
                rest = (child + size)[parent] - np.arange(len(sequence))
            self.levels.append(Level(sequence, head, parent, child, rest))
            sequence = np.where(size > 1, joined, sequence[child])

    @staticmethod
    def _advance(level: Level, a: np.ndarray, b: np.ndarray, until_heads: bool) -> np.ndarray:
        """Moves ``a`` and ``b`` over equal symbols, in place; true where they met different ones.

        With ``until_heads`` pairs stop as soon as both begin a parent.
        """
        differ = np.zeros(len(a), dtype=bool)
        going = np.arange(len(a))
        while len(going):
            x, y = a[going], b[going]
            if until_heads:
                inside = ~(level.head[x] & level.head[y])
                going, x, y = going[inside], x[inside], y[inside]
            same = level.symbol[x] == level.symbol[y]
            differ[going[~same]] = True
            going, x, y = going[same], x[same], y[same]
            step = 1 if level.rest is None else np.minimum(level.rest[x], level.rest[y])
            a[going], b[going] = x + step, y + step
        return differ

    def extension(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols agree from ``i`` and ``j`` on, where ``i < j``."""
        a, b = i.copy(), j.copy()
        ends = np.full(len(a), len(self.levels))
        going = np.arange(len(a))
        for k, level in enumerate(self.levels):
            x, y = a[going], b[going]
            differ = self._advance(level, x, y, until_heads=True)
            ends[going[differ]] = k
            a[going], b[going] = np.where(differ, x, level.parent[x]), np.where(differ, y, level.parent[y])
            going = going[~differ]
        for k in reversed(range(len(self.levels))):
            level, down = self.levels[k], np.flatnonzero(ends > k)
            x, y = level.child[a[down]], level.child[b[down]]
            self._advance(level, x, y, until_heads=False)
            a[down], b[down] = x, y
        return a - i


@dataclass
class Runs:
    """Runs by text, start and period; ``start`` is a word's number in its text."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _grid(first: np.ndarray, n: np.ndarray, seed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, word and period of the grid points whose next words recur one period later.

    ``first`` and ``n`` are the first word and the number of words of each text,
    ``seed`` the hash of the ``SEED_WORDS`` words from each word on.
    """
    periods = np.where(n >= LEAST_WORDS, n // LEAST_PERIODS, 0)
    text = np.repeat(np.arange(len(n)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    # Of the words of a run that recur one period later, this many can begin a seed.
    width = np.maximum(LEAST_WORDS, LEAST_PERIODS * period) - period - SEED_WORDS + 1
    points = (n[text] - period - SEED_WORDS) // width + 1
    before = np.concatenate(([0], np.cumsum(points)))
    at = 0
    while at < len(text):
        end = max(at + 1, int(np.searchsorted(before, before[at] + GRID_POINTS_AT_ONCE, side="right")) - 1)
        some = np.repeat(np.arange(at, end), points[at:end])
        word = first[text[some]] + (np.arange(len(some)) + before[at] - before[some]) * width[some]
        recurs = seed[word] == seed[word + period[some]]
        yield text[some[recurs]], word[recurs], period[some[recurs]]
        at = end


def find_runs(hashes: np.ndarray, n: np.ndarray) -> Runs:
    """The runs of some texts with ``n`` words each, given the hashes of all words in a row."""
    first, seed, reach = np.cumsum(n) - n, hashes, 1
    while reach < SEED_WORDS:
        seed = mix(seed * _ODD + np.append(seed[reach:], np.zeros(min(reach, len(seed)), np.uint64)))
        reach *= 2
    repeating = np.unique(np.concatenate([np.zeros(0, np.int64), *[text for text, _, _ in _grid(first, n, seed)]]))
    found = [np.zeros((0, 4), np.int64)]
    if len(repeating):
        # Every text stands between two symbols that occur nowhere else.
        size = n[repeating]
        ends = np.concatenate(([0], np.cumsum(size + 1)))
        shift = (ends[:-1] + 1) - first[repeating]
        sequence = np.zeros(ends[-1] + 1, np.uint64)
        word = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[repeating], size)
        sequence[word + np.repeat(shift, size)] = hashes[word]
        sequence[ends] = mix(~np.arange(len(ends), dtype=np.uint64))
        onwards, backwards, last = Grammar(sequence), Grammar(sequence[::-1]), len(sequence) - 1
        for text, i, period in _grid(first[repeating], size, seed):
            i = i + shift[text]
            length = onwards.extension(i, i + period)
            before = backwards.extension(last - (i + period - 1), last - (i - 1))
            run = np.stack([repeating[text], i - before - ends[text] - 1, before + length + period, period], axis=1)
            run = run[run[:, 2] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]
            found.append(np.unique(run, axis=0))
    # Multiples of a run's period find the same stretch once more.
    runs = np.unique(np.concatenate(found), axis=0)
    again = np.zeros(len(runs), dtype=bool)
    again[1:] = (runs[1:, :3] == runs[:-1, :3]).all(axis=1)
    text, start, length, period = runs[~again].T
    order = np.lexsort((period, start, text))
    return Runs(text[order], start[order], length[order], period[order])


def _collapsed(texts: Texts, word: Spans, dropped: np.ndarray) -> pa.Array:
    """The words of each text that aren't dropped, with one space between neighbours."""
    kept = np.flatnonzero(~dropped)
    more = np.zeros(len(kept), dtype=np.int64)
    more[:-1] = word.text[kept[1:]] == word.text[kept[:-1]]
    edges = np.zeros(len(texts.data) + 2, dtype=np.int8)
    np.add.at(edges, word.start[kept], 1)
    np.add.at(edges, word.end[kept] + more, -1)
    inside = np.cumsum(edges[:-2], dtype=np.int8).astype(bool)
    data = texts.data[inside]
    data[blank(data)] = 32
    offsets = np.concatenate(([0], np.cumsum(inside)))[texts.starts].astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` of the text and the text ``collapsed`` to one period of each run.

    Runs are ordered by their first word, counted from 0, then by period. The
    collapsed text has single spaces between its words. A null or empty text has no
    words and an empty collapsed text. Repeated rows are answered as often as they
    occur; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            texts = Texts.of(part.column("text"))
            word = words(texts)
            n = np.bincount(word.text, minlength=len(texts))
            runs = find_runs(word.hash, n)
            first = (np.cumsum(n) - n)[runs.text] + runs.start
            repeats = np.zeros(len(word.hash) + 1, dtype=np.int64)
            np.add.at(repeats, first + runs.period, 1)
            np.add.at(repeats, first + runs.length, -1)
            offsets = np.searchsorted(runs.text, np.arange(len(texts) + 1)).astype(np.int32)
            found = pa.StructArray.from_arrays([pa.array(x) for x in (runs.start, runs.length, runs.period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n), pa.ListArray.from_arrays(pa.array(offsets), found), _collapsed(texts, word, np.cumsum(repeats[:-1]) > 0)],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, n_words long, runs {_RUNS}, collapsed string"
    )


def most_repeated(runs: Column) -> Column:
    """The run with most periods; the earliest wins ties. Null if there is none."""
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    nothing = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return F.aggregate(runs, nothing, lambda best, r: F.when(more(best, r), r).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs).withColumn("best", most_repeated(F.col("runs")))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
