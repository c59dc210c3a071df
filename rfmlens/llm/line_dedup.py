"""Drop lines that many documents repeat, such as menus, notices and licence headers.

Lines are counted by 128-bit hashes in one shuffle.  The lines over the limit go into an
index: shards, each with a minimal perfect hash that points into compact arrays of
fingerprints, document counts and keepers.  Documents then probe those arrays where they
are, so no text is shuffled and no line is joined.  The index is sent out in blocks of
bounded size; a larger index takes more passes, never less work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm import perfect_hash
from rfmlens.llm.tables import read_table, release_memory, sliced, text_bytes, with_fields
from rfmlens.session import materialize

#: Lines in one shard of the index, on average.
SHARD_LINES = 100_000
#: Bytes of the index that one pass sends to the executors.
BLOCK_BYTES = 64 << 20

_SPACE = b" \t\n\x0b\x0c\r"
_ARRAYS = {
    "sizes": np.int64, "bits": np.uint64, "before": np.int64,
    "fingerprints": np.uint64, "counts": np.int64, "keepers": np.int64,
}


def _key(line: bytes, min_chars: int) -> bytes | None:
    """The 16-byte hash of a line without outer white space and ASCII case, or None if short."""
    key = line.strip(_SPACE)
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return hashlib.blake2b(key.lower(), digest_size=16).digest()


def _halves(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    return pairs[:, 0].copy(), pairs[:, 1].copy()


def repeated_lines(docs: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """Hashes of the lines found in enough documents: high, low, n_docs and keeper (largest doc_id)."""

    def lines(batches):
        for batch in (part for whole in batches for part in sliced(whole)):
            keys, ids = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                own = {_key(line, min_chars) for line in text.split(b"\n")} - {None}
                keys += own
                ids += [doc_id] * len(own)
            high, low = _halves(keys)
            yield pa.record_batch(
                [pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), pa.array(ids, pa.int64())],
                names=["high", "low", "doc_id"],
            )
        release_memory()

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return (
        found.mapInArrow(lines, "high long, low long, doc_id long")
        .groupBy("high", "low")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_documents)
    )


def line_index(lines: DataFrame) -> DataFrame:
    """One row per shard: its perfect hash and the arrays that the hash points into."""
    n_shards = max(1, -(-lines.count() // SHARD_LINES))

    def build(table: pa.Table) -> pa.Table:
        high, low = (table[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        arrays = perfect_hash.build(high, low)
        place = np.empty(len(high), np.int64)
        place[perfect_hash.lookup(arrays, high, low)] = np.arange(len(high))
        arrays |= {"fingerprints": low[place], "counts": table["n_docs"].to_numpy()[place], "keepers": table["keeper"].to_numpy()[place]}
        row = {"shard": table["shard"][0].as_py()} | {k: arrays[k].astype(t).tobytes() for k, t in _ARRAYS.items()}
        return pa.Table.from_pylist([row], pa.schema([("shard", pa.int64())] + [(k, pa.binary()) for k in _ARRAYS]))

    shards = lines.withColumn("shard", F.pmod("high", F.lit(n_shards)))
    index = shards.groupBy("shard").applyInArrow(build, "shard long, " + ", ".join(f"{k} binary" for k in _ARRAYS))
    return index.withColumn("n_shards", F.lit(n_shards))


def _blocks(index: DataFrame) -> list[list[int]]:
    """Shards grouped so that a block stays under the size limit."""
    size = sum((F.octet_length(k) for k in _ARRAYS), F.lit(0))
    blocks, room = [[]], BLOCK_BYTES
    for row in index.select("shard", size.alias("size")).orderBy("shard").toLocalIterator():
        if blocks[-1] and row["size"] > room:
            blocks.append([])
            room = BLOCK_BYTES
        blocks[-1].append(row["shard"])
        room -= row["size"]
    return blocks


def _probe(docs: DataFrame, shards: list, min_chars: int) -> DataFrame:
    """Drop the lines that these shards list; adds n_lines and n_dropped."""
    sent = docs.sparkSession.sparkContext.broadcast(
        {r["shard"]: (r["n_shards"], {k: bytes(r[k]) for k in _ARRAYS}) for r in shards}
    )

    def keepers(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each line is listed, and the document that keeps it."""
        listed, keeper = np.zeros(len(high), bool), np.zeros(len(high), np.int64)
        for shard, (n_shards, data) in sent.value.items():
            arrays = {k: np.frombuffer(data[k], t) for k, t in _ARRAYS.items()}
            own = np.flatnonzero(high.view(np.int64) % n_shards == shard)
            place = perfect_hash.lookup(arrays, high[own], low[own])
            own, place = own[place >= 0], place[place >= 0]
            same = arrays["fingerprints"][place] == low[own]
            listed[own[same]], keeper[own[same]] = True, arrays["keepers"][place[same]]
        return listed, keeper

    kind = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            parts = sliced(pa.record_batch([ids, texts], names=["doc_id", "text"]))
            yield pa.concat_arrays([pa.array([], kind), *(without_listed(part["doc_id"], part["text"]) for part in parts)])
        release_memory()

    def without_listed(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        lines = [text.split(b"\n") for text in texts.to_pylist()]
        keys, places = [], []
        for i, own in enumerate(lines):
            for j, line in enumerate(own):
                if key := _key(line, min_chars):
                    keys.append(key)
                    places.append((i, j))
        listed, keeper = keepers(*_halves(keys))
        ids, drop = doc_ids.to_pylist(), {}
        for k in np.flatnonzero(listed).tolist():
            i, j = places[k]
            if ids[i] != keeper[k]:
                drop.setdefault(i, set()).add(j)
        rows = []
        for i, own in enumerate(lines):
            gone = drop.get(i, ())
            left = [line for j, line in enumerate(own) if j not in gone] if gone else own
            rows.append({"text": b"\n".join(left).decode("utf-8", "replace"), "n_lines": len(own), "n_dropped": len(gone)})
        return pa.array(rows, kind)

    return with_fields(docs, kept(F.col("doc_id").cast("long"), text_bytes()), ["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Remove lines that at least ``min_documents`` documents hold, except in the largest doc_id.

    Lines are compared without outer white space and ASCII case; those under ``min_chars``
    characters always stay.  Needs columns doc_id and text; all other columns stay, and
    n_lines (before dropping) and n_dropped are added, replacing columns of those names.
    A null text counts as one empty line.  Rows that repeat a doc_id are one document, and a
    row without doc_id adds nothing to the counts and loses every listed line.
    """
    index = materialize(line_index(materialize(repeated_lines(docs, min_chars, min_documents))))
    counted = None
    for block in _blocks(index):
        shards = index.where(F.col("shard").isin(block)).collect() if block else []
        if counted is None:
            docs = counted = _probe(docs, shards, min_chars)
        else:
            before = materialize(docs.withColumnsRenamed({"n_lines": "_lines", "n_dropped": "_dropped"}))
            docs = (
                _probe(before, shards, min_chars)
                .withColumn("n_lines", F.col("_lines"))
                .withColumn("n_dropped", F.col("_dropped") + F.col("n_dropped"))
                .drop("_lines", "_dropped")
            )
    return docs


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many lines it has and loses, and a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256")
    )
