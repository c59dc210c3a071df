"""Find near-duplicate documents by the weighted Jaccard similarity of their word shingles.

A shingle weighs its count in the text times a factor that falls with the number of documents
that hold it, so notices and quotes that many documents share do not make them alike.
Improved consistent weighted sampling draws a signature in which two texts agree at each
place with a probability equal to their similarity.  Bands of the signature are the keys
under which candidates meet, and candidates are then compared exactly.

A set of candidates is compared in two steps that never list all its pairs: first each
text with the first of the set, which joins groups of copies of any size; then, in blocks
and only where a set still has different groups, the texts of these groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.components import connected_components
from rfmlens.llm.shingles import groups, shingles
from rfmlens.llm.tables import read_table, release_memory, sliced, stored_in_small_batches, text_bytes
from rfmlens.session import materialize, materialize_partitioned

SHINGLE_WORDS = 5
#: Texts with similarity 0.8 meet in at least one band with probability 0.998.
BANDS, ROWS = 12, 4
#: Parts in which shingles are counted: at least so many, and one for so many bytes of text.
LEAST_PARTS, PART_BYTES = 64, 4 << 20
#: Texts of one candidate set that a task compares with as many others, and the shingles
#: that it compares at once.
BLOCK, SLICE = 1000, 4096
#: Candidates up to this number are sent to all tasks, as ids, to pick out their texts.
SENT_IDS = 4_000_000

_draws = np.random.default_rng(20)
_POOL = 1 << 14
_RATE = _draws.gamma(2, 1, _POOL).astype(np.float32) + np.float32(1e-3)
_LEVEL = np.log(_draws.gamma(2, 1, _POOL)).astype(np.float32)
_SHIFT = _draws.random(_POOL, np.float32)
_SEEDS = _draws.integers(1, 2**63, BANDS * ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)


_OWNER = np.uint64(48)
_NO_ID = -(1 << 63)


def _blobs(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The values as bytes, cut at ``ends``."""
    offsets = (np.append(0, ends) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def common_shingles(docs: DataFrame, n_parts: int) -> DataFrame:
    """Columns doc_id and common: the shingles of each document that several documents hold.

    Column common is a list of pairs of hash and number of documents, as bytes.  ``docs`` has
    doc_id and text; rows without doc_id are counted only.
    """

    def dealt(batches):
        for batch in (part for whole in batches for part in sliced(whole, 4096)):
            texts, ids = batch["text"].to_pylist(), batch["doc_id"].fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            for a, b in groups(texts):
                owner, hashes, _ = shingles(texts[a:b], SHINGLE_WORDS)
                part = (hashes % np.uint64(n_parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                part, owner, hashes = part[order], owner[order], hashes[order]
                ends = np.flatnonzero(np.append(np.diff(part) != 0, True)) + 1 if len(part) else part
                # A part gets the ids of those texts only that have shingles in it.
                new = np.append(True, (np.diff(part) != 0) | (np.diff(owner) != 0))[:len(part)]
                held = np.cumsum(new)
                before = np.append(0, held[ends - 1])
                place = held - 1 - np.repeat(before[:-1], np.diff(np.append(0, ends)))
                own_ids = _blobs(ids[a:b][owner[new]].astype(np.int64), before[1:])
                # Owners apart from the 48 bits of the hashes, so that they compress well.
                columns = [place.astype(np.uint16), (hashes >> np.uint64(32)).astype(np.uint16), hashes.astype(np.uint32)]
                yield pa.record_batch(
                    [pa.array(part[ends - 1], pa.int32()), own_ids, *(_blobs(c, ends) for c in columns)],
                    names=["part", "ids", "owner", "high", "low"],
                )
        release_memory()

    def count(table: pa.Table) -> pa.Table:
        release_memory()  # that of the part before
        joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        ids = joined("ids", np.int64)
        lengths = [[len(x.as_py()) // size for x in table[name]] for name, size in (("ids", 8), ("owner", 2))]
        owner = joined("owner", np.uint16) + np.repeat(np.cumsum([0] + lengths[0])[:-1], lengths[1])
        hashes = joined("high", np.uint16).astype(np.uint64) << np.uint64(32) | joined("low", np.uint32)
        _, place, n = np.unique(hashes, return_inverse=True, return_counts=True)
        several = np.flatnonzero((n[place] > 1) & (ids[owner] != _NO_ID))
        owner = owner[several]
        ends = np.flatnonzero(np.append(np.diff(owner) != 0, True)) + 1 if len(owner) else owner
        pairs = np.column_stack([hashes[several], n[place[several]].astype(np.uint64)]).ravel()
        return pa.table({"doc_id": ids[owner[ends - 1]], "common": _blobs(pairs, 2 * ends)})

    parts = docs.select("doc_id", "text").mapInArrow(dealt, "part int, ids binary, owner binary, high binary, low binary")
    return parts.groupBy("part").applyInArrow(count, "doc_id long, common binary")


def _factors(owner: np.ndarray, hashes: np.ndarray, common: list[list[bytes] | None], n_docs: int) -> np.ndarray:
    """The weight factor of each shingle: 1 for those of one document, towards 1/2 for ubiquitous ones."""
    own = [b"".join(x or []) for x in common]
    pairs = np.frombuffer(b"".join(own), np.uint64).reshape(-1, 2)
    keys = np.repeat(np.arange(len(own), dtype=np.uint64), [len(x) // 16 for x in own]) << _OWNER | pairs[:, 0]
    order = np.argsort(keys)
    held, n = np.append(keys[order], np.uint64(2**64 - 1)), np.append(pairs[order, 1], np.uint64(1))
    wanted = owner.astype(np.uint64) << _OWNER | hashes
    at = np.searchsorted(held, wanted)
    return (1 - np.log(np.where(held[at] == wanted, n[at], 1)) / (2 * math.log(max(2, n_docs)))).astype(np.float32)


def _signatures(texts: list[bytes], common: list, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the texts that have words, and which these are.

    The least sampled value stands for the shingle and level it came from.
    """
    owner, hashes, counts = shingles(texts, SHINGLE_WORDS)
    first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else np.zeros(0, np.int64)
    drawn = np.zeros((len(first), BANDS * ROWS), np.float32)
    if not len(first):
        return drawn, owner
    weight, mask = np.log(counts.astype(np.float32) * _factors(owner, hashes, common, n_docs)), np.uint64(_POOL - 1)
    for k, seed in enumerate(_SEEDS):
        z = hashes * seed
        rate, shift = _RATE[(z >> np.uint64(50)).view(np.int64)], _SHIFT[(z >> np.uint64(22) & mask).view(np.int64)]
        level = np.floor(weight / rate + shift)
        drawn[:, k] = np.minimum.reduceat(_LEVEL[(z >> np.uint64(36) & mask).view(np.int64)] - rate * (level - shift + 1), first)
    return drawn, owner[first]


def band_table(texts: DataFrame, n_docs: int) -> DataFrame:
    """copy, id, common and bands of texts with their common shingles; bands is null without words."""

    @F.arrow_udf("array<long>")
    def banded(texts: pa.Array, common: pa.Array) -> pa.Array:
        texts, common = texts.to_pylist(), common.to_pylist()
        bands = [None] * len(texts)
        for a, b in groups(texts):
            drawn, owners = _signatures(texts[a:b], common[a:b], n_docs)
            keys = drawn.view(np.uint32).astype(np.uint64).reshape(len(drawn), BANDS, ROWS)
            mixed = np.arange(BANDS, dtype=np.uint64)[None, :] + np.uint64(1)
            for row in range(ROWS):
                mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) ^ keys[:, :, row]
                mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            for i, keyed in zip(owners.tolist(), mixed.view(np.int64)):
                bands[a + i] = keyed
        found = pa.array(bands, pa.list_(pa.int64()))
        release_memory()
        return found

    return texts.select("copy", "id", "common", banded("text", "common").alias("bands"))


def weighted_similarity(a: bytes, b: bytes, common: list, n_docs: int) -> float:
    """The weighted Jaccard similarity of two texts; 0 if one has no words."""
    owner, hashes, counts = shingles([a, b], SHINGLE_WORDS)
    weights = counts * _factors(owner, hashes, common, n_docs)
    of_a = owner == 0
    _, at_a, at_b = np.intersect1d(hashes[of_a], hashes[~of_a], assume_unique=True, return_indices=True)
    shared = np.minimum(weights[of_a][at_a], weights[~of_a][at_b]).sum()
    return float(shared / max(1e-9, weights.sum() - shared))


def verified(pairs: DataFrame, texts: DataFrame, n_docs: int, threshold: float) -> DataFrame:
    """The pairs (a, b) of ids whose texts have at least the threshold's similarity."""

    @F.arrow_udf("double")
    def similarity(a: pa.Array, b: pa.Array, common_a: pa.Array, common_b: pa.Array) -> pa.Array:
        rows = zip(a, b, common_a, common_b)
        return pa.array([weighted_similarity(x.as_py(), y.as_py(), [p.as_py(), q.as_py()], n_docs) for x, y, p, q in rows], pa.float64())

    # A text b may have very many partners: it goes to them, who are evenly spread, not they to it.
    return (
        pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"), F.col("common").alias("common_b")), "b")
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"), F.col("common").alias("common_a")), "a")
        .where(similarity("text_a", "text_b", "common_a", "common_b") >= threshold)
        .select("a", "b")
    )


def _shared_weights(texts: list[bytes], common: list, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """The weight that each two texts share, and the weight of each text."""
    parts = [[x + first * (k == 0) for k, x in enumerate(shingles(texts[first:last], SHINGLE_WORDS))] for first, last in groups(texts)]
    owner, hashes, counts = (np.concatenate(x) for x in zip(*parts))
    weights = _factors(owner, hashes, common, n_docs).astype(float)
    total = np.bincount(owner, weights * counts, len(texts))
    # The k-th occurrence of a shingle is a feature of its own, so that products count the smaller number.
    repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    owner, weights = np.repeat(owner, counts), np.repeat(weights, counts)
    features, place, held = np.unique(np.repeat(hashes, counts) + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    common = held[place] > 1
    column = np.cumsum(held > 1)[place[common]] - 1
    order = np.argsort(column, kind="stable")
    column, owner, weights = column[order], owner[common][order], weights[common][order]
    shared = np.zeros((len(texts), len(texts)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, SLICE):
        a, b = np.searchsorted(column, [first, first + SLICE])
        has = np.zeros((len(texts), SLICE), np.float32)
        has[owner[a:b], column[a:b] - first] = np.sqrt(weights[a:b])
        shared += has @ has.T
    return shared, total


def _across_groups(members: DataFrame, n_docs: int, threshold: float) -> DataFrame:
    """Links that join different groups of a band: enough to connect them, not all there are.

    ``members`` has band, n (members of the band), id, component, text and common.  Each task
    compares two blocks of a band exactly.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids, group, block = (table[c].to_numpy() for c in ("id", "component", "block"))
        shared, total = _shared_weights(table["text"].to_pylist(), table["common"].to_pylist(), n_docs)
        near = shared >= threshold * (total[:, None] + total[None, :] - shared)
        near &= (block[:, None] == table["left"][0].as_py()) & (block[None, :] == table["right"][0].as_py())
        group, a, b = group.copy(), [], []
        for i in np.flatnonzero(near.any(axis=1)):
            while len(others := np.flatnonzero(near[i] & (group != group[i]))):
                a.append(ids[i])
                b.append(ids[others[0]])
                group[group == group[others[0]]] = group[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = members.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
    columns = ["band", "left", "right", "block", "id", "component", "text", "common"]
    return dealt.select(columns).groupBy("band", "left", "right").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` with doc_id, group_id and kept.

    ``group_id`` is the smallest doc_id that chains of texts at least ``threshold`` alike
    lead to, and ``kept`` marks that document.  Texts without words are alone in their
    group.  Rows that repeat a doc_id are one document; a row without one is alone and kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    threshold -= 1e-6  # for rounding: texts exactly at the threshold are alike
    # Documents with the same text are one, known by a digest and the smallest doc_id.
    named = docs.select("doc_id", text_bytes().alias("text")).withColumn("copy", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))
    n_docs, n_bytes = named.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    # Stored, so that the shingles' shuffle files are gone before the texts move.
    common = stored_in_small_batches(common_shingles(named, max(LEAST_PARTS, (n_bytes or 0) // PART_BYTES)))
    known = materialize(named.where("doc_id is not null").groupBy("doc_id").agg(F.max("copy").alias("copy")))
    first = known.groupBy("copy").agg(F.min("doc_id").alias("doc_id"))
    # All of this is dealt out by doc_id, so that texts move once.
    distinct = named.join(first, "doc_id", "left_semi").groupBy("doc_id").agg(F.max(F.struct("copy", "text")).alias("own"))
    distinct = distinct.join(common.groupBy("doc_id").agg(F.collect_list("common").alias("common")), "doc_id", "left")
    distinct = distinct.select(F.col("doc_id").alias("id"), "own.*", "common")
    distinct = stored_in_small_batches(band_table(distinct, n_docs).where("bands is not null"))
    members = distinct.select("id", F.explode("bands").alias("band"))
    bands = materialize(members.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    members = materialize(members.join(bands, "band"))

    ids = materialize(members.select("id").distinct())
    held = named
    if ids.count() <= SENT_IDS:  # then only the texts and shingles of candidates are moved
        ids = F.broadcast(ids)
        held = named.join(ids, F.col("doc_id") == F.col("id"), "left_semi")
    needed = distinct.join(ids, "id", "left_semi").groupBy("id").agg(F.max(F.struct("copy", "common")).alias("own"))
    own_text = F.max(F.when(F.col("copy") == F.col("own.copy"), F.col("text")))
    texts = held.join(needed, F.col("doc_id") == F.col("id")).groupBy("id").agg(own_text.alias("text"), F.first("own.common").alias("common"))
    texts = materialize_partitioned(texts)  # by id, for all joins below
    to_first = members.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    links = stored_in_small_batches(verified(to_first, texts, n_docs, threshold))
    found = materialize(connected_components(links))

    placed = members.where("n > 2").join(found.withColumnRenamed("node", "id"), "id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    placed = placed.join(mixed.select("band"), "band", "left_semi").join(texts, "id")
    more = stored_in_small_batches(_across_groups(placed, n_docs, threshold))
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))

    copies = distinct.select("copy", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
    copies = copies.select("copy", F.coalesce("component", "id").alias("group_id"))
    placed = docs.select("doc_id").join(known.join(copies, "copy"), "doc_id", "left")
    placed = placed.select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
    return placed.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True)))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and which document stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
