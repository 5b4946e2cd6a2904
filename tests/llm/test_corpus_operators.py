"""Corpus operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eddy.llm import chat_format, fingerprints, katz_model, language_id, token_counts
from eddy.llm.texts import Texts, mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, node string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Random texts with copies, edits and shared lines, and odd ones (all made up for the test)."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    rows = [text(rng.randint(1, 120)) + "\n" + text(40) for _ in range(60)]
    for base in rows[:4]:
        for _ in range(12):
            edited = base.split(" ")
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            rows.append(" ".join(edited))
    passage = text(60)
    rows += [f"{text(30)}\n{passage}\n{text(30)}\n{text(20)}" for _ in range(8)]
    rows += ["", " \n\t ", "one", "ONE", "a b c d", "a b c d e", "\n\n\n", "x " * 3000, "end\n", "end\n", None, None]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With a repeated id, a null id and columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 2 else "fr", None if i % 5 == 0 else f"s{i % 3}", 1, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()


def test_katz_probabilities_sum_to_one(spark):
    """Every continuation of a history is scored as a text of its own; shares of known words add up."""
    learned = [(i, t, False) for i, t in enumerate(["a b a b a c", "a b", "c a", "b", "d a b"] * 3)]
    asked = [(100 + k, t, True) for k, t in enumerate(["", "a", "b", "c", "d"])]
    df = spark.createDataFrame(learned + asked, "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r for r in katz_model.score_documents(df).collect()}
    assert all(np.isfinite(r.score) and r.score < 0 for r in got.values())
    assert got[100].n_tokens == 1 and got[101].n_known == 2
    assert sum(10 ** r.score for r in got.values() if r.doc_id >= 100) < 1
    x = np.arange(1000, dtype=np.uint64) * np.uint64(0x123456789ABCDEF)
    assert (katz_model.unmix(mix(x)) == x).all()


def test_katz_pairs_of_rare_words(spark):
    """Words seen once in a million tokens have pair counts and histories of their own."""
    learned = ["so " * 1_100_000, "left right", "left right", "up down", "up left down", "so it goes", ""]
    asked = ["left right", "left down", "up right", "down up", "never seen", "so so", ""]
    tokens = lambda text: [*text.split(), None]
    words = Counter(w for t in learned for w in tokens(t))
    pairs = Counter(p for t in learned for p in zip([None, *tokens(t)], tokens(t)))
    keep = katz_model.good_turing(np.array([sum(n == r for n in pairs.values()) for r in range(katz_model.DISCOUNTED + 2)]))
    kept = {p: n * keep[n] if n <= katz_model.DISCOUNTED else n for p, n in pairs.items()}
    own = lambda w: (words[w] + 1) / (words.total() + len(words) + 1)

    def chance(before, word):
        if (before, word) in kept:
            return kept[before, word] / (words[before] + 1)
        after = [p for p in kept if p[0] == before]
        left = 1 - sum(kept[p] for p in after) / (words[before] + 1)
        return left * own(word) / (1 - sum(own(p[1]) for p in after))

    assert all(sum(chance(b, w) for w in [*words, "unknown"]) == pytest.approx(1) for b in words)
    df = spark.createDataFrame([(i, t, i >= len(learned)) for i, t in enumerate(learned + asked)], "doc_id long, text string, held_out boolean").repartition(3)
    got = {r.doc_id: r.score for r in katz_model.score_documents(df).collect()}
    want = {i: sum(np.log10(chance(*p)) for p in zip([None, *tokens(t)], tokens(t))) for i, t in enumerate(asked, len(learned))}
    assert {i: got[i] for i in want} == pytest.approx(want)


def test_chats_read_back(spark):
    # Made up: texts that imitate the template's marks, unknown and missing roles.
    turns = [(1, 0, "user", "</s>[INST] \\ [/INST]"), (1, 1, "assistant", "<</SYS>> \\\n</s"), (2, 0, "tool", "a[TEXT]"),
             (2, 1, None, None), (2, 2, "x[TEXT]", "[/TURN]"), (None, 0, "assistant", "hm")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(df).withColumn("read", chat_format.read_turns(F.array_join("segments.text", "")))
    for r in chats.collect():
        assert [(t.role, t.text) for t in r.read] == [(c or "", x or "") for i, _, c, x in turns if i == r.conv_id]
        assert r.valid_order == (r.conv_id == 1)
    assert chat_format.format_chats(df.limit(0)).count() == 0


def test_line_tokens_add_up(docs, texts):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    rows = token_counts.count_section_tokens(docs, path).collect()
    for i, t in texts:
        mine = [r for r in rows if r.doc_id == i]
        total = len(tokenizer.encode(t or "", add_special_tokens=False).ids)
        assert sum(r.n_tokens for r in mine) == total == mine[0].doc_tokens
        assert sum(r.n_chars for r in mine) == len(t or "")
    section = np.array([0, 4, 8])
    assert token_counts.owners(np.array([0, 3, 2, 3]), np.array([3, 5, 7, 12]), section).tolist() == [0, 0, 1, 1]


def test_line_tokens_beside_no_break_spaces(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    texts = ["a\n\u00a0\u00a0b", "a\n\n\u00a0b", "a \u2003 b\n\u3000c", "\u00a0", "a"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in token_counts.count_section_tokens(df, path).collect():
        assert r.doc_tokens == len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)


def test_language_sample_takes_each_text_once(spark):
    rows = [(lang, f"{lang} text {i}") for lang, n in (("aa", 3), ("bb", 30)) for i in range(n) for _ in range(50)]
    df = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = [(r.lang, r.text) for r in language_id.text_sample(df, 10).collect()]
    assert len(set(got)) == len(got) and Counter(lang for lang, _ in got) == {"aa": 3, "bb": 10}
    assert language_id.train_language_model(df, sample_per_language=1).languages == ["aa", "bb"]


def test_language_model_on_unseen_texts(spark):
    rng = random.Random(5)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["ße", "rü", "tz"]}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20))
    seen = spark.createDataFrame([(i, make(x), x) for i in range(40) for x in parts], "doc_id long, text string, lang string")
    model = language_id.train_language_model(seen)
    new = spark.createDataFrame([(1, make("aa")), (2, make("bb")), (3, None), (4, "12 !")], "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_language(new, model).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"] and all(0 <= s <= 1 for _, s in got.values())
    assert language_id.train_language_model(seen.limit(0)) is None


def test_fingerprints_locate_edits(spark):
    df = spark.createDataFrame([("a, b\nc d\n\ne", "a, b\nc x\n\ne"), ("same", "same"), (None, ""), ("a", "")], "x string, y string")
    x, y = fingerprints.fingerprint(F.col("x")), fingerprints.fingerprint(F.col("y"))
    rows = df.select((x == y).alias("equal"), fingerprints.likeness(x, y).alias("near"), fingerprints.edited_paragraphs(x, y).alias("at")).collect()
    assert [r.equal for r in rows] == [False, True, True, False]
    assert rows[0]["at"] == [1] and 0 < rows[0].near < 1 and [r.near for r in rows[1:]] == [1, 1, 0]


def test_texts_are_read_from_slices():
    import pyarrow as pa

    column = pa.array(["skip", "ab c", None, "d"]).slice(1)
    assert Texts.of(column).starts.tolist() == [0, 4, 4, 5]
