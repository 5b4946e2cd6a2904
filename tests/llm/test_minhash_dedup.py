"""MinHash classes against all pairs, and the bounds that drop candidates."""

from __future__ import annotations

import random

from eddy.llm import minhash_dedup
from eddy.llm.minhash_dedup import  minhash_duplicates

import pyarrow as pa


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def made_up_texts() -> list[str | None]:
    """Originals with copies at all distances around the threshold, exact copies and odd texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    texts: list[str | None] = []
    for _ in range(5):
        original = [word() for _ in range(rng.randint(60, 400))]
        for _ in range(25):
            copy = list(original)
            for _ in range(rng.randint(0, len(copy) // 20)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts += [" ".join(original).upper()] * 4
    return texts + [None, "", " \n", "one", "ONE", "a b c d", "x " * 3000, "x " * 9]


def test_classes_equal_all_pairs(spark):
    texts = made_up_texts()
    sets = [shingles(t) for t in texts]
    label = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and label[a] < label[b] and 100 * len(x & y) >= 85 * len(x | y):
                    label[b], changed = label[a], True
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, node long, size long").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash_duplicates(df).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def test_copies_below_the_threshold_are_not_all_compared(spark, monkeypatch):
    """Copies with edits of their own lie apart from each other; pairs that share most edits are still linked."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=8))
    original = [word() for _ in range(150)]
    texts = [" ".join(original)]
    for k in range(150):
        copy = list(original)
        for at in rng.sample(range(0, 150, 6), 5):
            copy[at] = word()
        texts.append(" ".join(copy))
        if k % 10 == 0:
            copy[rng.randrange(150)] = word()
            texts.append(" ".join(copy))
    compared = []
    probable = minhash_dedup.probable
    monkeypatch.setattr(minhash_dedup, "probable", lambda pairs, *rest: compared.append(pairs.count()) or probable(pairs, *rest))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in minhash_duplicates(df).collect()}
    sets = [shingles(t) for t in texts]
    label = list(range(len(sets)))
    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if 100 * len(x & y) >= 85 * len(x | y):
                label = [label[a] if c == label[b] else c for c in label]
    assert got == {i: label.index(c) for i, c in enumerate(label)}
    assert len(set(label)) < len(texts) and sum(compared) < 10 * len(texts)


def test_repeated_and_null_ids(spark):
    long = " ".join(map(str, range(50)))
    rows = [(7, long), (7, "another text of its own"), (3, long), (None, long), (None, "nobody has this one"), (None, None)]
    got = [(r.doc_id, r.component_id, r.kept) for r in minhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    want = [(7, 3, False), (7, 7, True), (3, 3, True), (None, 3, False), (None, None, True), (None, None, True)]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert minhash_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
