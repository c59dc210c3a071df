"""Link embeddings by cosine similarity and group those that links connect.

Unit vectors are turned so that their principal components come first.  Sorted by the cells
of their leading components, they are cut into tiles of equal size, and tiles that hold the
same or neighbouring cells are compared.  In a pair of tiles, products of the leading
dimensions are added up first.  What the rest can add is at most the product of the rests'
norms, so most blocks end there; the others are finished with whole vectors.

Every tile is sent once for each tile that it is compared with.  This happens in turns of a
limited number of vectors, so the disk that it takes does not grow with the pairs of tiles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.components import connected_components
from rfmlens.llm.tables import read_table
from rfmlens.session import materialize

#: Vectors in a tile and in a block of it, dimensions that are compared first, and components that choose the cell.
TILE, BLOCK, LEADING, CELL_AXES = 8000, 2000, 16, 3
#: Vectors sent in one turn: twice the table, or this number if that is more.
TURN = 1_000_000


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """Distinct usable vectors: embedding, id (the smallest), copies (how many ids) and size."""
    number = lambda x: x.cast("double")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) < math.inf))
    usable = usable & F.exists("embedding", lambda x: x != 0)
    distinct = rows.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).groupBy("embedding")
    return distinct.agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")).withColumn("size", F.size("embedding"))


def _units(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Unit vectors as rows, shorter ones filled up with zeros."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    out, at = np.zeros((len(column), width)), 0
    for part in parts:
        sizes = part.value_lengths().to_numpy(zero_copy_only=False)
        out[at:at + len(part)][np.arange(width) < sizes[:, None]] = part.flatten().cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
        at += len(part)
    # Dividing by the largest component first keeps squares in range.
    out /= np.abs(out).max(axis=1, initial=0, keepdims=True)
    return out / np.sqrt(np.square(out).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The principal axes of all vectors as columns, the widest first."""

    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = _units(batch["embedding"], width)
            total += x.T @ x
        yield pa.record_batch([pa.array(range(width), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())], names=["axis", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(r.as_py()) for r in table["sums"])
        return pa.table({"axis": table["axis"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    sums = vectors.select("embedding").mapInArrow(products, "axis int, sums binary").groupBy("axis").applyInArrow(add, "axis int, sums binary").collect()
    covariance = np.zeros((width, width))
    for row in sums:
        covariance[row["axis"]] = np.frombuffer(row["sums"])
    return np.linalg.eigh(covariance)[1][:, ::-1]


def _tile_pairs(tiled: DataFrame) -> DataFrame:
    """Pairs of tiles (left, right) with the same or neighbouring cells, each once, and their number of vectors."""
    ends = [f(F.col("cell")[k]).alias(f"{name}{k}") for k in range(CELL_AXES + 1) for name, f in (("low", F.min), ("high", F.max))]
    tiles = tiled.groupBy("tile").agg(F.count("*").alias("n"), *ends)
    a, b = tiles.alias("a"), tiles.alias("b")
    near = F.col("a.tile") <= F.col("b.tile")
    for k in range(CELL_AXES + 1):
        step = min(k, 1)  # the first number is the vectors' size, which must be the same
        near &= (F.col(f"a.low{k}") <= F.col(f"b.high{k}") + step) & (F.col(f"b.low{k}") <= F.col(f"a.high{k}") + step)
    return a.join(b, near).select(F.col("a.tile").alias("left"), F.col("b.tile").alias("right"), (F.col("a.n") + F.col("b.n")).alias("n"))


def _spanning(linked: np.ndarray, a: np.ndarray, b: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Links between rows ``a`` and columns ``b`` that join different groups; the groups are joined in place."""
    out = []
    for i in np.flatnonzero(linked.any(axis=1)):
        while len(others := np.flatnonzero(linked[i] & (group[b] != group[a[i]]))):
            j = b[others[0]]
            out.append((a[i], j))
            group[group == group[j]] = group[a[i]]
    return out


def _compare(tiles: DataFrame, axes, threshold: float) -> DataFrame:
    """From groups of two tiles: n_links of each vector there, and links (id, other) that connect what is linked."""

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, sizes, second = (table[c].to_numpy() for c in ("id", "copies", "size", "second"))
        turned = _units(table["embedding"], len(axes.value)) @ axes.value
        rest = np.sqrt(np.maximum(0, 1 - np.square(turned[:, :LEADING]).sum(axis=1)))
        leading = np.column_stack([turned[:, :LEADING], rest]).astype(np.float32)
        order = np.argsort(turned[:, 0])
        first, other = order[~second[order]], order[second[order]]
        own = not len(other)
        other = first if own else other
        links, group, pairs = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for i in range(0, len(first), BLOCK):
            for j in range(i if own else 0, len(other), BLOCK):
                a, b = first[i:i + BLOCK], other[j:j + BLOCK]
                near = leading[a] @ leading[b].T >= threshold - 1e-5
                a, b = a[near.any(axis=1)], b[near.any(axis=0)]
                linked = turned[a] @ turned[b].T >= threshold - 1e-12
                linked &= sizes[a, None] == sizes[None, b]
                if own and i == j:
                    linked &= a[:, None] != b[None, :]
                links[a] += linked @ copies[b]
                if not own or i != j:
                    links[b] += linked.T @ copies[a]
                pairs += _spanning(linked, a, b, group)
        some = np.flatnonzero(links)
        left, right = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({
            "id": pa.array(np.concatenate([ids[some], ids[left]])),
            "other": pa.array([None] * len(some) + ids[right].tolist(), pa.int64()),
            "n_links": pa.array(np.concatenate([links[some], np.zeros(len(left), np.int64)])),
        })

    return tiles.groupBy("left", "right").applyInArrow(compare, "id long, other long, n_links long")


def _compare_in_turns(tiled: DataFrame, axes, threshold: float, n_vectors: int) -> DataFrame:
    """The results of all pairs of tiles; each turn's shuffle files are deleted before the next turn."""
    pairs = materialize(_tile_pairs(tiled))
    turns = max(1, math.ceil((pairs.agg(F.sum("n")).first()[0] or 0) / max(TURN, 2 * n_vectors)))
    found = None
    for turn in range(turns):
        own = pairs.where(F.pmod(F.xxhash64("left", "right"), F.lit(turns)) == turn)
        sides = own.select(F.col("left").alias("tile"), "left", "right", F.lit(False).alias("second"))
        sides = sides.unionByName(own.where("left <> right").select(F.col("right").alias("tile"), "left", "right", F.lit(True).alias("second")))
        sent = tiled.join(F.broadcast(sides), "tile").select("left", "right", "second", "id", "copies", "size", "embedding")
        compared = materialize(_compare(sent, axes, threshold).groupBy("id", "other").agg(F.sum("n_links").alias("n_links")))
        found = compared if found is None else found.unionByName(compared)
    return found


def link_embeddings(rows: DataFrame, threshold: float = 0.95) -> DataFrame:
    """One row per row of ``rows`` (columns vec_id, embedding): vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors with at least the threshold's cosine and
    ``component_id`` is the smallest vec_id that links lead to.  Vectors that are null or
    zero, or hold a null or non-finite component, have no links, nor have those of different
    sizes with each other.  Rows that repeat a vec_id are one vector; without vec_id a row
    has no links and is kept.
    """
    # Adding zero turns -0.0 into 0.0, so that equal vectors also print alike.
    zero = F.lit(0).cast(rows.schema["embedding"].dataType.elementType)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: x + zero).alias("embedding"))
    vectors = materialize(distinct_vectors(rows))
    n_vectors, width = vectors.agg(F.count("*"), F.max("size")).first()
    width = width or 1
    axes = vectors.sparkSession.sparkContext.broadcast(principal_axes(vectors, width))
    # Unit vectors at the threshold differ by this much at most, in any direction.
    reach = math.sqrt(2 - 2 * threshold) + 1e-9

    @F.arrow_udf("array<int>")
    def cell(embeddings: pa.Array) -> pa.Array:
        turned = _units(embeddings, width) @ axes.value[:, :CELL_AXES]
        cells = np.zeros((len(turned), CELL_AXES), np.int32)
        cells[:, :width] = np.floor(turned / reach)
        return pa.array(list(cells), pa.list_(pa.int32()))

    placed = vectors.withColumn("cell", F.concat(F.array("size"), cell("embedding")))
    tiled = placed.repartitionByRange(max(1, math.ceil(n_vectors / TILE)), "cell", "id").withColumn("tile", F.spark_partition_id())
    compared = _compare_in_turns(materialize(tiled), axes, threshold, n_vectors)

    found = connected_components(compared.where("other is not null").select("id", "other"))
    links = compared.groupBy("id").agg(F.sum("n_links").alias("others"))
    known = vectors.select("embedding", "id", "copies").join(links, "id", "left").join(found.withColumnRenamed("node", "id"), "id", "left")
    known = known.select("embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    # Identical vectors share a row; it is joined back by a digest, which is cheaper to sort than the vector.
    digest = F.md5(F.to_json(F.struct("embedding")))
    rows = rows.select("vec_id", F.when(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull(), digest).alias("digest"))
    return (
        rows.join(known.withColumn("digest", digest).drop("embedding"), "digest", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def embedding_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and whether it stays, for every embedding."""
    return link_embeddings(read_table(spark, tables_dir, "embeddings"))
