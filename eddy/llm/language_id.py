"""Language identification by sparse logistic regression on character n-grams.

Texts are counted into a fixed number of hashed buckets of one to three
neighbouring characters, weighted by TF-IDF. Document frequencies come from all
training documents; the classifier itself is fitted with follow-the-regularised-
leader updates and elastic-net penalties on a bounded sample per language, and a
temperature makes its probabilities match the hit rate on sampled documents that
the fit didn't see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.staging import staged
from eddy.llm.texts import Texts, mix, pieces, worker_state
from eddy.sources.tables import read_table

BUCKETS = 1 << 14
TEXTS_AT_ONCE = 256
SAMPLE_PER_LANGUAGE = 500
UNDETERMINED = "und"


def _letters() -> np.ndarray:
    """Lower-case letter for every letter's code point, 0 for other characters."""
    state = worker_state()
    if "letters" not in state:
        table = np.zeros(0x110000, dtype=np.uint32)
        for i in range(0x110000):
            c = chr(i)
            if c.isalpha():
                low = c.lower()
                table[i] = ord(low) if len(low) == 1 else i
        state["letters"] = table
    return state["letters"]


def count_ngrams(texts: Texts) -> np.ndarray:
    """Counts per text and bucket of its n-grams that hold a letter."""
    n = len(texts)
    points = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    counts = np.zeros(n * BUCKETS, dtype=np.int64)
    if not len(points):
        return counts.reshape(n, BUCKETS)
    char = _letters()[points]
    text = np.repeat(np.arange(n, dtype=np.int64), texts.per_text((texts.data & 0xC0) != 0x80))
    key, letter = np.zeros(len(char), np.uint64), np.zeros(len(char), bool)
    for size in (1, 2, 3):
        m = len(char) - size + 1
        if m <= 0:
            break
        key = key[:m] * np.uint64(0x110000) + char[size - 1 :]
        letter = letter[:m] | (char[size - 1 :] > 0)
        use = letter & (text[:m] == text[size - 1 :])
        bucket = mix(key[use] + np.uint64(size << 62)) >> np.uint64(64 - 14)
        counts += np.bincount(text[:m][use] * BUCKETS + bucket.astype(np.int64), minlength=n * BUCKETS)
    return counts.reshape(n, BUCKETS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for part in pieces(batches, "text"):
        for at in range(0, part.num_rows, TEXTS_AT_ONCE):
            few = part.slice(at, TEXTS_AT_ONCE)
            yield few, count_ngrams(Texts.of(few.column("text")))


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1, with logarithmic term frequencies."""
    rows = np.log1p(counts.astype(np.float32)) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """How many texts of ``docs`` have each bucket; the last value is the number of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, dtype=np.int64)
        for few, counts in _counted(batches):
            total[:BUCKETS] += (counts > 0).sum(axis=0)
            total[BUCKETS] += few.num_rows
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(BUCKETS + 1)
    out[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"]
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # a row per bucket and one for the bias, a column per language
    temperature: float = 1.0

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        scores = (rows @ self.weights[:-1] + self.weights[-1]) / self.temperature
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def fit_leader(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
    *, rate: float = 1.0, l1: float = 2e-3, l2: float = 1e-3, epochs: int = 3, seed: int = 1,
) -> np.ndarray:
    """Multinomial weights by follow-the-regularised-leader with elastic-net penalties.

    A row is the buckets it has and their values; the last bucket is the bias.
    """
    z = np.zeros((BUCKETS + 1, classes))
    squares = np.zeros_like(z)

    def solve(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(squares)) / rate + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, x = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 1.0)[:, None]
            old = squares[at]
            w = solve(z[at], old)
            scores = (x * w).sum(axis=0)
            p = np.exp(scores - scores.max())
            p /= p.sum()
            p[labels[i]] -= 1
            slope = x * p
            squares[at] = old + slope**2
            z[at] += slope - (np.sqrt(squares[at]) - np.sqrt(old)) / rate * w
    return solve(z, squares)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which unseen labels are most likely.

    One label in ``len(labels) + 2`` is taken to be wrong, so that a sample
    without errors doesn't make the probabilities certain.
    """
    if not len(labels):
        return 1.0
    doubt = 1 / (len(labels) + 2)

    def loss(t: float) -> float:
        logs = scores / t - (scores / t).max(axis=1, keepdims=True)
        logs -= np.log(np.exp(logs).sum(axis=1, keepdims=True))
        return -((1 - doubt) * logs[np.arange(len(labels)), labels] + doubt * logs.mean(axis=1)).mean()

    return float(min(np.geomspace(0.02, 20, 61), key=loss))


def text_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """``lang``, ``text`` and ``place`` (from 1) of the ``per_language`` distinct texts with the smallest hashes.

    Copies of a text count once, however many there are.
    """
    keyed = docs.select("lang", "text", F.xxhash64("text").alias("text_key"))
    in_order = Window.partitionBy("lang").orderBy("text_key")
    smallest = (
        keyed.select("lang", "text_key").distinct()
        .withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= per_language)
    )
    return staged(
        keyed.join(F.broadcast(smallest), ["lang", "text_key"]).groupBy("lang", "text_key", "place").agg(F.min("text").alias("text"))
        .select("lang", "text", "place"),
        "language-sample",
    )


def train_language_model(docs: DataFrame, *, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on ``text`` and ``lang``; rows without either are left out. None without any rows.

    Document frequencies cover all rows. The fit takes ``sample_per_language``
    distinct texts of each language, those with the smallest hashes, or all if
    there are fewer; every fourth of them only sets the temperature.
    """
    usable = docs.where("text is not null and lang is not null").select("text", "lang")
    chosen = text_sample(usable, sample_per_language)
    languages = sorted(r["lang"] for r in chosen.select("lang").distinct().collect())
    if not languages:
        return None
    frequency = document_frequencies(usable)
    idf = (np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1).astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for few, counts in _counted(batches):
            text, bucket = np.nonzero(counts)
            ends = np.cumsum(np.bincount(text, minlength=few.num_rows))
            offsets = pa.array(np.concatenate(([0], ends)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (bucket, counts[text, bucket])]
            yield pa.RecordBatch.from_arrays([few.column("lang"), few.column("place"), *lists], ["lang", "place", "bucket", "n"])

    sample = (
        chosen.mapInArrow(run, "lang string, place int, bucket array<int>, n array<int>").toPandas()
        .sort_values(["place", "lang"], ignore_index=True)
    )
    labels = np.array([languages.index(x) for x in sample["lang"]], dtype=np.int64)
    rows = []
    for bucket, n in zip(sample["bucket"], sample["n"]):
        value = np.log1p(n) * idf[bucket]
        rows.append((bucket, value / max(np.linalg.norm(value), 1e-9)))
    fourth = sample["place"].to_numpy() % 4 == 0
    seen, unseen = np.flatnonzero(~fourth), np.flatnonzero(fourth)
    weights = fit_leader([rows[i] for i in seen], labels[seen], len(languages))
    scores = np.array([rows[i][1] @ weights[rows[i][0]] + weights[-1] for i in unseen]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights.astype(np.float32), fit_temperature(scores, labels[unseen]))


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` for every row of ``docs``.

    A null text, or one without a letter, gets ``und`` with score 0, as does
    every text when there was nothing to learn from. Only ``text`` is looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for few, counts in _counted(batches):
            known = counts.any(axis=1) & (model is not None)
            names, score = np.full(few.num_rows, UNDETERMINED, dtype=object), np.zeros(few.num_rows)
            if known.any():
                p = model.probabilities(weighted(counts[known], model.idf))
                names[known] = np.array(model.languages, dtype=object)[p.argmax(axis=1)]
                score[known] = np.minimum(p.max(axis=1), 1.0)
            yield pa.RecordBatch.from_arrays(
                [few.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )


def held_out(doc_id: Column | str) -> Column:
    """A third of the documents, chosen by id, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    model = train_language_model(docs.where(~held_out("doc_id")))
    return identify_language(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
