"""Runs and collapsed texts against a plain search over all periods."""

from __future__ import annotations

import random

import numpy as np

from eddy.llm.periodic_runs import Grammar, collapse_runs, run_report
from eddy.llm.texts import mix


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, x in enumerate(same):
            if not x:
                if i - start + period >= max(24, 3 * period) and i > start:
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    texts: list[str | None] = []
    for _ in range(150):
        words: list[str] = []
        for _ in range(rng.randint(1, 4)):
            phrase = [rng.choice(["a", "b", "çé", "Dd"]) for _ in range(rng.randint(1, 15))]
            words += (phrase * 12)[: rng.randint(1, 110)]
        texts.append(" \n\t"[rng.randrange(3)].join(words))
    return texts + [None, "", " \n ", "x", "x " * 5000, " y" * 24, "y " * 23]


def test_runs_and_collapsed_texts(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(df).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert got[i].n_words == len(words) and [(r.start, r.length, r.period) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert collapse_runs(df.limit(0)).count() == 0


def test_most_repeated_run(spark):
    text = "p " * 30 + "q r " * 45 + "s " * 45
    df = spark.createDataFrame([(1, text), (1, text), (None, "no run")], "doc_id long, text string")
    got = [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in run_report(df).collect()]
    assert sorted(got, key=str) == sorted([(1, 3, 30, 90, 2, 45000)] * 2 + [(None, 0, None, None, None, None)], key=str)


def test_grammar_extensions():
    rng = np.random.default_rng(2)
    words = np.concatenate([np.repeat(rng.integers(0, 3, 300), rng.integers(1, 5, 300)), [9]])
    i, j = np.sort(rng.integers(0, len(words) - 1, (2, 2000)), axis=0)
    i, j = i[i < j], j[i < j]
    plain = [next(k for k in range(len(words)) if words[a + k] != words[b + k]) for a, b in zip(i, j)]
    assert Grammar(mix(words.astype(np.uint64))).extension(i, j).tolist() == plain
