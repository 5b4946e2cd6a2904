"""A word-pair language model with Katz backoff, counted and evaluated in blocks.

A word's probability after another comes from the discounted count of the pair;
pairs that never occurred back off to the word's own probability, scaled so that
each history's probabilities sum to one. All words are told apart, however rare.

A corpus has nearly as many distinct pairs as words, so neither the counts nor
the words travel as rows. Documents are grouped into blocks; a block sends each
of its distinct words and pairs once, as sorted arrays cut by key range, and gets
the corpus totals back in the same order. A pair that fills the corpus thus costs
one number per block. What histories leave to pairs that never occurred is summed
and looked up in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.staging import staged
from eddy.llm.texts import Texts, mix, pieces, words
from eddy.sources.tables import read_table

BLOCK_TOKENS = 1_500_000
DISCOUNTED = 5  # pairs seen more often than this keep their counts
END = np.uint64(1)  # also the history of a text's first word


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words in lower case and an end, and the number of them."""
    word = words(texts.lowered())
    counts = np.bincount(word.text, minlength=len(texts))
    return np.insert(word.hash, np.cumsum(counts), END), counts + 1


def planes(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then their second bytes, and so on; small numbers compress well like this."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    """The numbers that ``planes`` has written."""
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def blocks(docs: DataFrame) -> DataFrame:
    """Documents in blocks: ids, what is held out, token counts, the hashes of distinct words and each token's place there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        number = TaskContext.get().partitionId() << 24

        def block() -> pa.RecordBatch:
            ids = pa.concat_arrays([x[0] for x in held])
            held_out, lengths, word = (np.concatenate([x[k] for x in held]) for k in range(1, 4))
            held.clear()
            distinct, tokens = np.unique(word, return_inverse=True)
            arrays = held_out.tobytes(), lengths.tobytes(), distinct.tobytes(), planes(tokens.astype(np.uint32))
            data = [pa.array([a], pa.binary()) for a in arrays]
            lists = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            return pa.RecordBatch.from_arrays([pa.array([number]), lists, *data], ["block", "doc_ids", "held_out", "lengths", "words", "tokens"])

        for part in pieces(batches, "text"):
            word, counts = _tokens(Texts.of(part.column("text")))
            out = part.column("held_out").to_numpy(zero_copy_only=False).astype(np.uint8)
            held.append((part.column("doc_id"), out, counts.astype(np.int32), word))
            if sum(len(x[3]) for x in held) > BLOCK_TOKENS:
                yield block()
                number += 1
        if held:
            yield block()

    return docs.mapInArrow(
        run, "block long, doc_ids array<long>, held_out binary, lengths binary, words binary, tokens binary"
    )


def unpack(row: dict) -> dict[str, np.ndarray]:
    """A block's arrays; ``doc`` numbers the document of each token, ``learned`` is false for held-out ones."""
    lengths, words_ = np.frombuffer(row["lengths"], np.int32), np.frombuffer(row["words"], np.uint64)
    tokens = from_planes(row["tokens"], "u4").astype(np.int64)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    before = np.concatenate(([0], tokens[:-1]))
    before[np.cumsum(lengths) - lengths] = np.searchsorted(words_, END)
    held_out = np.frombuffer(row["held_out"], np.uint8).astype(bool)
    return {
        "lengths": lengths, "words": words_, "tokens": tokens, "before": before, "doc": doc, "held_out": held_out,
        "learned": ~held_out[doc], "pairs": mix(mix(words_)[before] + words_[tokens]),
    }


def _word_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    b = unpack(row)
    return b["words"], np.bincount(b["tokens"], b["learned"], len(b["words"])).astype(np.uint32)


def _pair_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    b = unpack(row)
    distinct, back = np.unique(b["pairs"], return_inverse=True)
    return distinct, np.bincount(back, b["learned"], len(distinct)).astype(np.uint32)


def _history_sums(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["words"], np.uint64), from_planes(row["sums"], "f8").reshape(-1, 2)


def corpus_totals(blocked: DataFrame, values_of: Callable[[dict], tuple[np.ndarray, np.ndarray]], parts: int) -> DataFrame:
    """Corpus totals for every block's keys, in the order of the keys.

    ``values_of`` gives a block's distinct keys in order, evenly spread 64-bit
    numbers, and one or several values for each. One row per ``block`` and key range
    ``part`` has the ``totals`` of its keys. Rows without a block have, for one key
    range, the sum of all totals and how many keys have a total of 0, 1, 2, ...
    """
    width = np.uint64(-(-(1 << 64) // parts) if parts > 1 else (1 << 64) - 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, values = values_of(row)
                cuts = np.searchsorted(keys // width, np.arange(parts + 1, dtype=np.uint64))
                cuts[-1] = len(keys)
                rows = [(k, row["block"], keys[a:b].tobytes(), planes(values[a:b].ravel()), values.dtype.str) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_pylist([dict(zip(("part", "block", "keys", "values", "type"), r)) for r in rows], schema=pa.schema(
                    [("part", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("values", pa.binary()), ("type", pa.string())]))

    def add(table: pa.Table) -> pa.Table:
        rows = table.sort_by("block").to_pylist()
        keys = [np.frombuffer(r["keys"], np.uint64) for r in rows]
        distinct, back = np.unique(np.concatenate(keys), return_inverse=True)
        values = np.concatenate([from_planes(r["values"], r["type"]) for r in rows]).reshape(len(back), -1 if len(back) else 1)
        total = np.stack([np.bincount(back, v, len(distinct)) for v in values.T], axis=1)
        ends = np.cumsum([len(k) for k in keys])
        answer = total.astype(np.uint64) if rows[0]["type"] == "<u4" else total
        out = [{"part": r["part"], "block": r["block"], "totals": planes(answer[back[e - len(k) : e]].ravel())} for r, k, e in zip(rows, keys, ends)]
        often = np.bincount(np.minimum(total[:, 0], DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)
        out.append({"part": rows[0]["part"], "block": None, "totals": np.append(total[:, 0].sum(), often).tobytes()})
        return pa.Table.from_pylist(out, schema=pa.schema([("part", pa.int64()), ("block", pa.int64()), ("totals", pa.binary())]))

    sent = blocked.mapInArrow(send, "part long, block long, keys binary, values binary, type string")
    return staged(sent.groupBy("part").applyInArrow(add, "part long, block long, totals binary"), "corpus-totals")


def summary(totals: DataFrame) -> np.ndarray:
    """The sum of all totals, then how many keys have a total of 0, 1, 2, ...; the last number is of all larger ones."""
    rows = totals.where("block is null").select("totals").collect()
    return sum((np.frombuffer(r.totals) for r in rows), np.zeros(DISCOUNTED + 4))


def with_totals(blocked: DataFrame, **totals: DataFrame) -> DataFrame:
    """Blocks with their rows of each of the ``totals``, in the order of the keys."""
    for name, found in totals.items():
        rows = found.where("block is not null").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "totals"))).alias(name))
        blocked = blocked.join(rows, "block")
    return blocked


def _joined(answers: list[dict], kind: str = "u8") -> np.ndarray:
    return np.concatenate([from_planes(a["totals"], kind) for a in answers]).astype(np.float64)


def unmix(h: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    h = h ^ (h >> np.uint64(31)) ^ (h >> np.uint64(62))
    h = h * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    h = h ^ (h >> np.uint64(27)) ^ (h >> np.uint64(54))
    h = h * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return h ^ (h >> np.uint64(30)) ^ (h >> np.uint64(60))


def good_turing(types: np.ndarray) -> np.ndarray:
    """The share of a count from 0 to ``DISCOUNTED`` to keep, from the pairs seen 0, 1, 2, ... times.

    Where the counts of counts are too thin for a share between 0 and 1, half an
    occurrence is taken off.
    """
    keep = np.ones(DISCOUNTED + 1)
    rest = (DISCOUNTED + 1) * types[DISCOUNTED + 1] / types[1] if types[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        share = ((r + 1) * types[r + 1] / (r * types[r]) - rest) / (1 - rest) if types[r] and rest < 1 else 0.0
        keep[r] = share if 0 < share < 1 else (r - 0.5) / r
    return keep


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of each text under the model and under smoothed word counts.

    Learns from the rows of ``docs`` where the boolean column ``held_out`` is
    false. One row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``
    (words and an end), ``n_known`` (seen in learning), ``train_tokens``,
    ``base_score`` (each word by its count plus one) and ``score``. A null text
    counts as empty; repeated rows count each; other columns are ignored.
    """
    blocked = staged(blocks(docs.select("doc_id", "text", "held_out")), "token-blocks")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    word_totals, pair_totals = corpus_totals(blocked, _word_counts, parts), corpus_totals(blocked, _pair_counts, parts)
    known = summary(word_totals)
    n_train, n_types = int(known[0]), int(known[2:].sum())
    keep = good_turing(summary(pair_totals)[1:])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores but for the weights of histories, what each history adds to these, and where they are missing."""
        for batch in batches:
            for row in batch.to_pylist():
                b, count = unpack(row), _joined(row["word_totals"])
                tokens, before, learned, n = b["tokens"], b["before"], b["learned"], len(b["lengths"])
                pair = _joined(row["pair_totals"])[np.unique(b["pairs"], return_inverse=True)[1]]
                own = (count + 1) / (n_train + n_types + 1)
                kept = keep[np.where(pair > DISCOUNTED, 0, pair).astype(np.int64)]
                # An occurrence of a pair stands for its part of what the pair adds.
                after, times = before[learned], pair[learned]
                sums = [np.bincount(after, w, len(count)) for w in (1 - kept[learned], own[tokens[learned]] / times)]
                p = np.where(pair > 0, pair * kept / (count[before] + 1), own[tokens])
                missing = np.flatnonzero(pair == 0)
                scores = np.stack([np.bincount(b["doc"], w, n) for w in ((count > 0)[tokens], np.log10(own)[tokens], np.log10(p))])
                data = [np.stack(sums, axis=1), count, scores, b["doc"][missing].astype(np.uint32), before[missing].astype(np.uint32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"]]), pa.array([row["doc_ids"]], pa.list_(pa.int64())),
                     *(pa.array([x], pa.binary()) for x in (row["held_out"], row["lengths"], row["words"], *(planes(d.ravel()) for d in data)))],
                    ["block", "doc_ids", "held_out", "lengths", "words", "sums", "hits", "scores", "missing_doc", "missing_word"],
                )

    judged = staged(with_totals(blocked, word_totals=word_totals, pair_totals=pair_totals).mapInArrow(
        judge, "block long, doc_ids array<long>, held_out binary, lengths binary, words binary, sums binary, hits binary, scores binary, "
        "missing_doc binary, missing_word binary"
    ), "judged-blocks")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lost, share = _joined(row["history_totals"], "f8").reshape(-1, 2).T
                # One more hit than there were is left for pairs that never occurred, and one word is always unknown.
                weight = (lost + 1) / (from_planes(row["hits"], "f8") + 1) / np.maximum(1 - share, 1 / (n_train + n_types + 1))
                doc, word = (from_planes(row[c], "u4") for c in ("missing_doc", "missing_word"))
                n = len(row["doc_ids"])
                n_known, base, own = from_planes(row["scores"], "f8").reshape(3, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.frombuffer(row["held_out"], np.uint8).astype(bool)),
                     pa.array(np.frombuffer(row["lengths"], np.int32).astype(np.int64)), pa.array(n_known.astype(np.int64)),
                     pa.array(np.full(n, n_train)), pa.array(base), pa.array(own + np.bincount(doc, np.log10(weight)[word], n))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return with_totals(judged.drop("words", "sums"), history_totals=corpus_totals(judged.select("block", "words", "sums"), _history_sums, parts)).mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document under a model of the documents that aren't held out, a seventh by id."""
    docs = read_table(spark, base_dir, "documents")
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_documents(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), out.alias("held_out")))
