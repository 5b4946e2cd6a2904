"""Near duplicates from MinHash signatures, with candidates dropped as soon as they are unlikely.

* Every distinct set of five-word shingles gets a signature of 192 minima, one byte
  each. Documents that agree on all six bytes of one of its 32 bands are candidates;
  two that are 85 % alike miss each other once in four million times.
* Candidates are compared one batch of 32 bytes after another. How many bytes agree
  says how alike the sets may be: a pair is dropped once the posterior probability
  that it reaches the threshold is below the chosen miss probability. Far pairs
  leave after the first batch.
* A bit per hash bucket, set where a document has an odd number of shingles, bounds
  from below how many shingles two documents don't share. That drops pairs just below
  the threshold, which signatures can't tell from links.
* What is left is measured on the complete sets, so no link is wrong.

A band that thousands of documents share is not expanded into pairs. Its documents are
compared with a centre, the one that shares most bands with others. Copies that the
centre leaves apart are told by how they differ from it: two of them can only be linked
if they share much of that difference, hence one of its rarest shingles. Edits made
independently share none, so such copies are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.components import connected_components
from eddy.llm.jaccard_join import PIVOTS, least_difference, parities, shingle_sets, with_pivots
from eddy.llm.staging import staged
from eddy.llm.texts import Texts, mix, pieces
from eddy.sources.tables import read_table

LEAST_PERCENT = 85
BAND_BYTES = 6
BANDS = 32
BATCH = 32
SIGNATURE = BAND_BYTES * BANDS
MISS_PROBABILITY = 1e-6
# A list of ids up to this long is sent to every task, 16 MB at most.
IDS_TO_SEND = 2_000_000
_NO_ID = -(2**63)
BUCKET_BITS = 20


def _set_hash(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets share it."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))])).view(np.int64)[0])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SIGNATURE`` bytes per set; none may be empty."""
    draws = mix(np.arange(1, 2 * SIGNATURE + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, SIGNATURE)
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), SIGNATURE), dtype=np.uint8)
    for k in range(SIGNATURE):
        least = np.minimum.reduceat((values ^ draws[0, k]) * (draws[1, k] | np.uint32(1)), starts)
        out[:, k] = mix(least.astype(np.uint64) + np.uint64(k)) >> np.uint64(56)
    return out


def least_matches(similarity: float, miss: float) -> list[int]:
    """How many bytes must agree after each batch for a pair to stay.

    With an even prior, the similarity after ``m`` agreeing bytes of ``n`` has a beta
    distribution, and its upper tail is the chance of ``m`` or fewer hits in ``n + 1`` tries.
    Bytes agree by accident once in 256 times.
    """
    p = similarity + (1 - similarity) / 256
    least = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        tail, m = (1 - p) ** (n + 1), 0
        while tail < miss * BATCH / SIGNATURE:
            m += 1
            tail += comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m)
        least.append(m)
    return least


def profiles(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (the hash of the set, null if empty) and the set's ``signature`` and ``parities``.

    A task writes the signature and parities of a set once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in pieces(batches, "text"):
            sets = shingle_sets(Texts.of(part.column("text")))
            nodes = [_set_hash(s) if len(s) else None for s in sets]
            new = {node: i for i, node in enumerate(nodes) if node is not None and node not in seen}
            seen.update(new)
            signature: list[bytes | None] = [None] * len(sets)
            odd = [parities(s) if new.get(node) == i else None for i, (node, s) in enumerate(zip(nodes, sets))]
            if new:
                for i, row in zip(new.values(), signatures([sets[i] for i in new.values()])):
                    signature[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()), pa.array(signature, pa.binary()), pa.array(odd, pa.binary())],
                ["doc_id", "n_shingles", "node", "signature", "parities"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, node long, signature binary, parities binary")


def banded(sketches: DataFrame) -> DataFrame:
    """``region``, ``node`` and ``size`` for each band that several sets share, and the region's ``centre``.

    Of bands with the same documents one is kept. The centre is the set that shares
    most bands with others: an original rather than one of its edited copies.
    """
    band = F.expr(f"transform(sequence(0, {BANDS - 1}), b -> xxhash64(b, substring(signature, b * {BAND_BYTES} + 1, {BAND_BYTES})))")
    rows = sketches.select("node", "size", F.explode(band).alias("region"))
    shared = rows.groupBy("region").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node") % 2**40).alias("content")).where("n > 1")
    shared = shared.groupBy("n", "content").agg(F.min("region").alias("region"))
    placed = staged(rows.join(shared.select("region", "n"), "region"), "bands")
    scores = placed.groupBy("node").agg(F.sum("n").alias("score"))
    centres = placed.join(scores, "node").groupBy("region").agg(F.max(F.struct("score", "node", "size")).alias("centre"))
    return placed.join(centres, "region").select("region", "node", "size", "centre")


def probable(pairs: DataFrame, sketches: DataFrame, least: list[int], percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) that stay through all batches and may differ in few enough shingles, with the documents ``a_doc`` and ``b_doc`` to look at."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SIGNATURE) for c in ("x", "y"))
            left, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, dtype=np.int64)
            for k, enough in enumerate(least):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches[left] += (x[left, part] == y[left, part]).sum(axis=1)
                left = left[matches[left] >= enough]
            odd, most = batch.select(["x_odd", "y_odd"]).take(pa.array(left)).to_pydict(), (100 - percent) * batch.column("sizes").to_numpy()[left]
            differ = np.array([least_difference(p, q) for p, q in zip(odd["x_odd"], odd["y_odd"])], dtype=np.int64)
            left = left[(100 + percent) * differ <= most]
            yield batch.select(["a", "b", "a_doc", "b_doc"]).take(pa.array(left))

    for end, name in (("a", "x"), ("b", "y")):
        side = sketches.select(F.col("node").alias(end), F.col("doc").alias(f"{end}_doc"), F.col("signature").alias(name),
                               F.col("size").alias(f"{name}_size"), F.col("parities").alias(f"{name}_odd"))
        pairs = pairs.join(side, end)
    return pairs.select("a", "b", "a_doc", "b_doc", "x", "y", "x_odd", "y_odd", F.expr("x_size + y_size").alias("sizes")).mapInArrow(run, "a long, b long, a_doc long, b_doc long")


def with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """``a``, ``b`` and the texts ``x`` and ``y`` of the documents ``a_doc`` and ``b_doc``.

    A document's id may occur more than once, so a text need not be the one whose set is meant.
    """
    ids = staged(pairs.select(F.explode(F.array("a_doc", "b_doc")).alias("doc")).distinct(), "candidate-ids")
    few = ids.count() <= IDS_TO_SEND
    texts = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), "text").where("text is not null").join(F.broadcast(ids) if few else ids, "doc", "left_semi")
    for end, name in (("a", "x"), ("b", "y")):
        pairs = pairs.join(texts.select(F.col("doc").alias(f"{end}_doc"), F.col("text").alias(name)), f"{end}_doc")
    return pairs.select("a", "b", "x", "y")


def _meant(part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number and both complete sets, for the rows of ``with_texts`` whose texts have the sets that are meant."""
    sides = []
    for text, node in (("x", "a"), ("y", "b")):
        distinct = part.column(text).dictionary_encode()
        sets = shingle_sets(Texts.of(distinct.dictionary))
        hashes = np.array([_set_hash(s) if len(s) else 0 for s in sets], dtype=np.int64)
        at = distinct.indices.to_numpy()
        sides.append((sets, at, hashes[at] == part.column(node).to_numpy()))
    (xs, x, x_meant), (ys, y, y_meant) = sides
    for i in np.flatnonzero(x_meant & y_meant):
        yield i, xs[x[i]], ys[y[i]]


def linked(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """``a`` and ``b`` of those ``pairs`` whose complete sets are alike enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "x"):
            alike = []
            for i, x, y in _meant(part):
                common = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * common >= percent * (len(x) + len(y) - common):
                    alike.append(i)
            yield part.select(["a", "b"]).take(pa.array(alike, pa.int64()))

    return with_texts(pairs, docs).mapInArrow(run, "a long, b long").distinct()


def differences(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """How each set ``a`` differs from its centre ``b``.

    ``node``, ``size``, ``away`` (the number of shingles that only one of both has),
    ``differ`` (their hashes, mixed with the centre's) and ``last``: at which place of
    ``differ``, in any order that all sets use, the first shingle shared with a linked
    set can stand. Linked sets differ in at most a share of their summed sizes.
    """
    share = (100 - percent) / (100 + percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "x"):
            node, centre = part.column("a").to_numpy(), mix(part.column("b").to_numpy().view(np.uint64))
            out = []
            for i, x, y in _meant(part):
                differ = np.setxor1d(x, y, assume_unique=True)
                last = share * (len(x) + 100 * len(x) / percent)
                if len(differ) <= share * (len(x) + len(y)):
                    # Linked with the centre, so only sets that are not, and lie further away, matter.
                    last = (len(differ) + share * (len(x) - len(y))) / 2
                out.append((node[i], len(x), len(differ), mix(differ ^ centre[i]).tobytes(), int(last + 1e-6)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[k] for o in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()))],
                ["node", "size", "away", "differ", "last"],
            )

    return with_texts(pairs, docs).mapInArrow(run, "node long, size long, away long, differ binary, last long")


def differing_alike(differing: DataFrame, percent: int) -> DataFrame:
    """Regions of sets that differ from one centre in the same shingle: ``region``, ``node``, ``size``, ``away`` and ``place``.

    A difference is ordered by how many sets share each shingle of it, roughly, and
    only its start makes regions. ``place`` is where the region's shingle stands.
    """

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "differ"):
            region, n = np.unique(np.frombuffer(b"".join(batch.column("differ").to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(region), pa.array(n)], ["region", "n"])

    shared = differing.select("differ").mapInArrow(count_shared, "region long, n long").groupBy("region").agg(F.sum("n").alias("n")).where("n > 1")
    bucket = F.shiftrightunsigned("region", 64 - BUCKET_BITS)
    counts = shared.groupBy(bucket.alias("bucket")).agg(F.max("n").alias("n")).toPandas()
    common = np.ones(1 << BUCKET_BITS, dtype=np.int32)
    common[counts["bucket"].to_numpy(dtype=np.int64)] = np.minimum(counts["n"].to_numpy(dtype=np.int64), 2**31 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "differ"):
            starts = []
            for differ, last in zip(batch.column("differ").to_pylist(), batch.column("last").to_pylist()):
                region = np.frombuffer(differ, np.uint64)
                starts.append(region[np.lexsort((region, common[region >> np.uint64(64 - BUCKET_BITS)]))[: last + 1]].view(np.int64))
            n = [len(s) for s in starts]
            columns = [np.repeat(batch.column(c).to_numpy(), n) for c in ("node", "size", "away")]
            place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, n)])
            region = np.concatenate([np.zeros(0, np.int64), *starts])
            yield pa.RecordBatch.from_arrays([*map(pa.array, (region, *columns, place))], ["region", "node", "size", "away", "place"])

    placed = staged(differing.mapInArrow(run, "region long, node long, size long, away long, place long").distinct(), "differences")
    # The places of a shared shingle add up to no more than two linked sets may differ in.
    least = placed.groupBy("region").agg(F.count("*").alias("n"), F.min("place").alias("least")).where("n > 1")
    most = F.col("size") * ((100 - percent) / (100 + percent) * (1 + 100 / percent)) + 1e-6
    return placed.join(least, "region").where(F.col("place") + F.col("least") <= most).drop("n", "least")


def apart_from_centre(bands: DataFrame, components: DataFrame, sketches: DataFrame) -> DataFrame:
    """Each set ``a`` with its centre ``b``, where a centre's sets are in several components, and documents that have them."""
    members = bands.select("node", F.col("centre.node").alias("centre")).distinct().join(components, "node", "left")
    component = F.coalesce("component", "node")
    several = members.groupBy("centre").agg(F.min(component).alias("lo"), F.max(component).alias("hi")).where("lo != hi")
    pairs = members.where("node != centre").join(several, "centre").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    for end in "ab":
        pairs = pairs.join(sketches.select(F.col("node").alias(end), F.col("doc").alias(f"{end}_doc")), end)
    return staged(pairs, "apart-from-centre")


def similar_sets(docs: DataFrame, sketches: DataFrame, percent: int, miss: float) -> DataFrame:
    """``node`` and ``component`` for every set that is linked with another one."""
    least = least_matches(percent / 100, miss)
    fits = f"100 * least({{a}}, {{b}}) >= {percent} * greatest({{a}}, {{b}})"
    bands = staged(banded(sketches), "bands")
    pairs = bands.where("node != centre.node").where(fits.format(a="size", b="centre.size"))
    tried = staged(pairs.select(F.col("node").alias("a"), F.col("centre.node").alias("b")).distinct(), "tried-pairs")
    links = staged(linked(staged(probable(tried, sketches, least, percent), "probable-pairs"), docs, percent), "links")
    components = connected_components(links)
    differing = staged(differences(apart_from_centre(bands, components, sketches), docs, percent), "differences")
    rest = differing_alike(differing, percent)
    within = f"{100 - percent} * (p.size + o.size) / {100 + percent} + 1e-6"
    for turn in count():
        rest = staged(with_pivots(rest, components, turn, PIVOTS << 4 * turn), "differences")
        if rest.isEmpty():
            return components
        pairs = rest.where("is_pivot").alias("p").join(rest.alias("o"), "region").where(
            f"p.component != o.component and (not o.is_pivot or p.node < o.node) and {fits.format(a='p.size', b='o.size')}"
            f" and 2 * p.place <= p.away - o.away + {within} and 2 * o.place <= o.away - p.away + {within}"
        ).select(F.col("o.node").alias("a"), F.col("p.node").alias("b")).distinct()
        pairs = staged(pairs.join(tried, ["a", "b"], "left_anti"), "new-pairs")
        likely = staged(probable(pairs, sketches, least, percent), "probable-pairs")
        if not likely.isEmpty():
            new = staged(linked(likely, docs, percent), "links")
            if not new.isEmpty():
                links = links.union(new)
                components = connected_components(links)
        tried = staged(tried.union(pairs), "tried-pairs")
        rest = rest.where("not is_pivot").select("region", "node", "size", "away", "place")


def minhash_duplicates(docs: DataFrame, *, percent: int = LEAST_PERCENT, miss_probability: float = MISS_PROBABILITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of ``percent`` or
    more shingles in common; ``kept`` marks the document that has it. A null or empty
    text has no shingles and is linked with nothing. Rows with equal ``doc_id`` are
    judged by their own texts; a row without id is kept if no linked row has one.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = staged(profiles(texts), "profiles")
    sketches = found.where("signature is not null").groupBy("node").agg(
        F.min(F.coalesce("doc_id", F.lit(_NO_ID))).alias("doc"), F.min("n_shingles").alias("size"), F.min("signature").alias("signature"), F.min("parities").alias("parities")
    )
    components = similar_sets(texts, staged(sketches, "sketches"), percent, miss_probability)
    rows = found.select("doc_id", "n_shingles", "node")
    classed = rows.where("node is not null").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = classed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = rows.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    labelled = classed.join(smallest, "component").select("doc_id", "n_shingles", "component_id").union(alone)
    return labelled.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of every document under links of 85 % similarity, and which document of each class to keep."""
    return minhash_duplicates(read_table(spark, base_dir, "documents"))
