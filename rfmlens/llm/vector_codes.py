"""Compress vectors to one byte for each part, by codebooks that ball k-means learns.

A vector is scaled to integers and cut into equal parts, and each part position has a
codebook of its own.  All arithmetic is on integers, so results do not depend on the order
or the partitioning of the rows.

Each round keeps every part's entry.  An entry and its parts form a ball.  Once the entries
have moved, only entries within twice the ball's radius are neighbours that can take a part
over.  A part nearer to its entry than half the way to the first neighbour is in the stable
core and keeps its code unseen.  The others lie in rings around the core: a part in the k-th
ring is compared with the k nearest neighbours and no further entry.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.tables import read_table
from rfmlens.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Scaled components beyond this count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Up to this size, products of components are exact in floating point, which is faster.
_EXACT = 1 << 21
#: Labels up to this number are sent to all tasks to attach their totals.
SENT_LABELS = 100_000


@dataclass(frozen=True)
class Codebooks:
    """The entries of every part position, and how far each entry's ball reaches."""

    entries: np.ndarray  # position, entry, component
    reach: np.ndarray  # position, entry: no part of the entry is farther from it

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by position, entry and component."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of parts to entries, less the square of the part itself."""
    if max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) <= _EXACT:
        parts, entries = parts.astype(float), entries.astype(float)
    return (entries * entries).sum(axis=1) - 2 * (parts @ entries.T)


def nearest(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of every part, the first of equally near ones."""
    return _distances(parts, entries).argmin(axis=1)


def reassign(parts: np.ndarray, own: np.ndarray, entries: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """As ``nearest``, given each part's earlier entry ``own`` and the reach of the entries' balls."""
    new, far = own.copy(), 4 * ((parts - entries[own]) ** 2).sum(axis=1)
    order = np.argsort(own, kind="stable")
    heads = np.flatnonzero(np.append(True, np.diff(own[order]) != 0)) if len(own) else own
    for members in np.split(order, heads[1:]) if len(own) else []:
        entry = own[members[0]]
        gaps = ((entries - entries[entry]) ** 2).sum(axis=1)
        near = np.flatnonzero(gaps <= 4 * (reach[entry] + 1) ** 2)
        near = near[near != entry]
        near = near[np.argsort(gaps[near], kind="stable")]
        ring = np.searchsorted(gaps[near], far[members], side="right")
        outer = int(ring.max())
        while outer > 0:
            # Rings are taken together from the outermost one to half as many neighbours.
            here = members[(ring <= outer) & (ring > outer // 2)]
            rivals = np.sort(np.append(near[:outer], entry))
            new[here] = rivals[nearest(parts[here], entries[rivals])]
            outer //= 2
    return new


def usable(column: str, size: int | Column) -> Column:
    """Whether a vector has ``size`` components, all of them finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(column) == size) & finite, F.lit(False))


def scaled(vectors: list, n_parts: int) -> np.ndarray:
    """Vectors as integers, by vector, position and component."""
    found = np.floor(np.array(vectors, float) * SCALE)
    return np.clip(found, -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), n_parts, -1)


def _stored(values: np.ndarray) -> pa.Array:
    """One binary value for each row of a two-dimensional array."""
    flat = np.ascontiguousarray(values)
    ends = np.arange(len(flat) + 1, dtype=np.int32) * (flat.itemsize * flat.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(flat), [None, pa.py_buffer(ends), pa.py_buffer(flat)])


def _unpacked(parts: pa.Array, codes: pa.Array, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    whole = np.frombuffer(b"".join(parts.to_pylist()), np.int32).astype(np.int64)
    return whole.reshape(len(parts), n_parts, -1), np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(parts), n_parts)


def _coded(state: DataFrame, books: Codebooks) -> DataFrame:
    """``state`` with each part's code brought up to date with ``books``."""
    n_parts = len(books.entries)

    @F.arrow_udf("binary")
    def codes(parts: pa.Array, earlier: pa.Array) -> pa.Array:
        if not len(parts):
            return pa.array([], pa.binary())
        whole, own = _unpacked(parts, earlier, n_parts)
        new = [reassign(whole[:, p], own[:, p].astype(np.int64), books.entries[p], books.reach[p]) for p in range(n_parts)]
        return _stored(np.column_stack(new).astype(np.uint8))

    return state.withColumn("codes", codes("parts", "codes"))


def _moved(state: DataFrame, books: Codebooks) -> Codebooks:
    """Entries at the mean of their parts, rounded down; each task sends one row an entry at most."""
    n_parts, n_entries, width = books.entries.shape

    def sums(batches):
        n = np.zeros((n_parts, n_entries), np.int64)
        total, reach = np.zeros((n_parts, n_entries, width), np.int64), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            whole, own = _unpacked(batch["parts"], batch["codes"], n_parts)
            for p in range(n_parts):
                np.add.at(total[p], own[:, p], whole[:, p])
                np.maximum.at(reach[p], own[:, p], ((whole[:, p] - books.entries[p][own[:, p]]) ** 2).sum(axis=1))
                n[p] += np.bincount(own[:, p], minlength=n_entries)
        at = np.argwhere(n > 0)
        columns = {"position": at[:, 0], "entry": at[:, 1], "n": n[n > 0], "reach": reach[n > 0]}
        values = [pa.array(v.astype(np.int64)) for v in columns.values()] + [pa.array(list(total[n > 0]), pa.list_(pa.int64()))]
        yield pa.record_batch(values, names=[*columns, "total"])

    found = state.select("parts", "codes").mapInArrow(sums, "position long, entry long, n long, reach long, total array<long>")
    totals = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"t{i}") for i in range(width)]
    entries, reach = books.entries.copy(), np.zeros((n_parts, n_entries))
    for row in found.groupBy("position", "entry").agg(F.sum("n").alias("n"), F.max("reach").alias("reach"), *totals).collect():
        at = row["position"], row["entry"]
        entries[at] = [int(row[f"t{i}"]) // row["n"] for i in range(width)]
        reach[at] = row["reach"] ** 0.5 + ((entries[at] - books.entries[at]) ** 2).sum() ** 0.5
    return Codebooks(entries, np.ceil(reach))


def compress(
    vectors: DataFrame, column: str = "embedding", id_column: str = "vec_id",
    n_parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all ``vectors`` and code them: the coded rows, and the codebooks.

    Instead of the vectors' column the rows have code (a byte for each part, at most 256 entries)
    and error (the squared distance to the coded vector, on the scaled integers); those replace
    columns of the same name.  Codebooks start from the vectors that come first by id, then by
    content; rows without an id start none.  Rows are left out if their vector is null, empty,
    has a component that is null or not finite, or is not as long as the first vector.  If that
    length can't be cut into equal parts, zeros complete the last one.
    """
    kept = vectors.where(usable(column, F.size(column)) & (F.size(column) > 0))
    named = kept.where(F.col(id_column).isNotNull()).select(id_column, column)
    first = [row[1] for row in named.orderBy(id_column, column).limit(n_entries).collect()]
    size = len(first[0]) if first else n_parts
    padding = -size % n_parts
    seeds = [list(v) + [0.0] * padding for v in first if len(v) == size] or [[0.0] * (size + padding)]
    books = Codebooks(scaled(seeds, n_parts).transpose(1, 0, 2).copy(), np.zeros(0))

    @F.arrow_udf("parts binary, codes binary")
    def begun(found: pa.Array) -> pa.Array:
        whole = found.flatten().to_numpy(zero_copy_only=False).reshape(len(found), size)
        whole = scaled(np.pad(whole, ((0, 0), (0, padding))), n_parts)
        own = np.column_stack([nearest(whole[:, p], books.entries[p]) for p in range(n_parts)])
        columns = [_stored(whole.reshape(len(whole), -1).astype(np.int32)), _stored(own.astype(np.uint8))]
        return pa.StructArray.from_arrays(columns, names=["parts", "codes"])

    others = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c.lower() not in (column.lower(), "code", "error")])
    kept = kept.where(F.size(column) == size).select(others.alias("row"), begun(F.col(column).cast("array<double>")).alias("s"))
    state = materialize(kept.select("row", "s.parts", "s.codes"))
    for _ in range(rounds):
        books = _moved(state, books)
        state = materialize(_coded(state, books))

    @F.arrow_udf("long")
    def error(parts: pa.Array, codes: pa.Array) -> pa.Array:
        if not len(parts):
            return pa.array([], pa.int64())
        whole, own = _unpacked(parts, codes, n_parts)
        return pa.array(sum(((whole[:, p] - books.entries[p][own[:, p]]) ** 2).sum(axis=1) for p in range(n_parts)))

    return state.select("row.*", F.col("codes").alias("code"), error("parts", "codes").alias("error")), books


def with_group_error(coded: DataFrame, label: str = "label") -> DataFrame:
    """Add label_error, the error summed over the rows of equal label, nulls together."""
    totals = materialize(coded.groupBy(F.col(label).alias("_own")).agg(F.sum("error").alias("label_error")))
    if totals.count() <= SENT_LABELS:
        totals = F.broadcast(totals)
    return coded.join(totals, F.col(label).eqNullSafe(F.col("_own"))).drop("_own")


def vector_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, its error and that of its label, and a digest of the codebooks."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = compress(vectors)
    return with_group_error(materialize(coded)).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
