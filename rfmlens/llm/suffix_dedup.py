"""Remove long passages that an earlier document already holds, byte by byte.

Every string of LENGTH bytes has an anchor: of the short strings in it, the one with the
least hash.  Equal strings have equal anchors, so a passage and its copies meet wherever
they stand.  The steps:

1. A bitmap of hashed anchors marks those that may occur in two documents.  It has a bounded
   size; over very large inputs it lets more anchors through, and none is lost.
2. The text around each marked anchor goes to the anchor's task, each distinct text once.
   There suffixes are sorted and neighbours with a common prefix of LENGTH bytes are equal
   strings, each known with the first document that holds it.
3. Every place whose string an earlier document holds is removed from its document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.shingles import groups
from rfmlens.llm.suffix_array import equal_next, suffix_order
from rfmlens.llm.tables import read_table, release_memory, text_bytes
from rfmlens.session import materialize

LENGTH = 50
ANCHOR = 16
#: Bits of the bitmap: at least 16 for every anchor, at most 64 MB in all.
LEAST_BITS, MOST_BITS, BLOCK_BITS = 1 << 20, 1 << 29, 1 << 20
#: Bytes of text whose anchored passages one task sorts, and of text hashed at once.
TASK_BYTES, GROUP_BYTES = 8 << 20, 1 << 20
_PLACE = np.uint64(24)


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring LENGTH-byte strings with one anchor: text, start, number of strings, anchor hash.

    Starts count from the beginning of each text.
    """
    data = np.frombuffer(b"".join(texts) + bytes(16), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    n = int(ends[-1]) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    least = eight[:n + LENGTH - ANCHOR] * np.uint64(0x9E3779B97F4A7C15) + eight[8:n + LENGTH - ANCHOR + 8] * np.uint64(0xC2B2AE3D27D4EB4F)
    least = (least ^ (least >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    # Of equal ones, the first.  Places may start again at 0: only those in one string are compared.
    least = least >> _PLACE << _PLACE | np.arange(len(least), dtype=np.uint64) & np.uint64((1 << 24) - 1)
    width = 1
    while 2 * width <= LENGTH - ANCHOR + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = LENGTH - ANCHOR + 1 - width
    least = np.minimum(least[:len(least) - rest], least[rest:])[:n]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[:n]
    whole = np.arange(n) + LENGTH <= ends[owner]
    new = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])))
    sizes, keep = np.diff(np.append(new, n)), whole[new]
    new, sizes = new[keep], sizes[keep]
    begins = ends - [len(t) for t in texts]
    return owner[new], new - begins[owner[new]], sizes, least[new] >> _PLACE


def _bits(anchors: np.ndarray, n_bits: int) -> np.ndarray:
    return (anchors % np.uint64(n_bits)).astype(np.int64)


def shared_anchors(docs: DataFrame, n_bits: int) -> np.ndarray:
    """A bitmap in which the bit of every anchor that two rows hold is set."""

    def packed(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in groups(texts, GROUP_BYTES):
                owner, _, _, anchors = passages(texts[a:b])
                once = np.unique(owner.astype(np.uint64) << np.uint64(40) | anchors)  # once a document
                bits = np.sort(_bits(once & np.uint64(2**40 - 1), n_bits))
                heads = np.flatnonzero(np.append(True, np.diff(bits // BLOCK_BITS) != 0)) if len(bits) else []
                parts = [p for p in np.split(bits, heads[1:]) if len(p)] if len(bits) else []
                yield pa.record_batch(
                    [pa.array([int(p[0]) // BLOCK_BITS for p in parts], pa.int32()), pa.array([(p % BLOCK_BITS).astype(np.uint32).tobytes() for p in parts], pa.binary())],
                    names=["block", "bits"],
                )
            release_memory()

    def twice(table: pa.Table) -> pa.Table:
        seen, again = np.zeros(BLOCK_BITS, bool), np.zeros(BLOCK_BITS, bool)
        for part in table["bits"]:
            bits = np.frombuffer(part.as_py(), np.uint32)
            again[bits[seen[bits]]] = True
            again[bits[1:][bits[1:] == bits[:-1]]] = True
            seen[bits] = True
        return pa.table({"block": table["block"][:1], "bits": pa.array([np.packbits(again, bitorder="little").tobytes()], pa.binary())})

    marked = np.zeros(n_bits // 8, np.uint8)
    blocks = docs.select("text").mapInArrow(packed, "block int, bits binary").groupBy("block").applyInArrow(twice, "block int, bits binary")
    for row in materialize(blocks).collect():
        at = row["block"] * BLOCK_BITS // 8
        marked[at:at + BLOCK_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return marked


def _marked_passages(docs: DataFrame, marked: np.ndarray) -> tuple[DataFrame, DataFrame]:
    """The text around each marked anchor: every occurrence, and passages with their documents.

    The first has doc_id, start, anchor and passage.  The second has anchor, passage, low and
    high (the least and largest doc_id), already combined within a batch.
    """
    sent = docs.sparkSession.sparkContext.broadcast(marked)

    def found(batches):
        for batch in batches:
            texts, ids = batch["text"].to_pylist(), batch["doc_id"].to_numpy(zero_copy_only=False)
            for a, b in groups(texts, GROUP_BYTES):
                owner, start, size, anchors = passages(texts[a:b])
                bits = _bits(anchors, 8 * len(sent.value))
                held = np.flatnonzero(sent.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)
                owner, start, size = owner[held] + a, start[held], size[held]
                own = [texts[i][s:s + n + LENGTH - 1] for i, s, n in zip(owner.tolist(), start.tolist(), size.tolist())]
                yield pa.record_batch(
                    [pa.array(ids[owner].astype(np.int64)), pa.array(start), pa.array(anchors[held].view(np.int64)), pa.array(own, pa.binary())],
                    names=["doc_id", "start", "anchor", "passage"],
                )
            release_memory()

    def combined(batches):
        for batch in found(batches):
            ids = pa.table({"anchor": batch["anchor"], "passage": batch["passage"], "low": batch["doc_id"], "high": batch["doc_id"]})
            ids = ids.group_by(["anchor", "passage"]).aggregate([("low", "min"), ("high", "max")])
            yield from ids.rename_columns({"low_min": "low", "high_max": "high"}).combine_chunks().to_batches()

    docs = docs.select("doc_id", "text")
    every = docs.mapInArrow(found, "doc_id long, start long, anchor long, passage binary")
    return every, docs.mapInArrow(combined, "anchor long, passage binary, low long, high long")


_RUNS = pa.list_(pa.struct([("at", pa.int32()), ("n", pa.int32()), ("first", pa.int64())]))


def _first_of_strings(texts: list[bytes], low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each LENGTH-byte string of the passages, its passage and the least ``low`` of all that hold it."""
    text, sizes = b"".join(texts), np.array([len(t) for t in texts], np.int64)
    ends, owner = np.cumsum(sizes), np.repeat(np.arange(len(texts)), sizes)
    starts = np.arange(len(text)) + LENGTH <= ends[owner]
    order = suffix_order(text)
    order = order[starts[order]]
    heads = np.flatnonzero(np.append(True, ~equal_next(text, order, LENGTH)))
    first = np.zeros(len(text), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(low[owner[order]], heads), np.diff(np.append(heads, len(order))))
    return owner[starts], first[starts]


def _first_holders(held: DataFrame, n_tasks: int) -> DataFrame:
    """For each distinct passage, runs of strings and the first document that holds them.

    Only passages that some later document holds in part are returned.
    """

    def sort(table: pa.Table) -> pa.Table:
        release_memory()  # that of the group before
        anchors, low, high = (table[c].to_numpy() for c in ("anchor", "low", "high"))
        _, place, different = np.unique(anchors, return_inverse=True, return_counts=True)
        least, most = np.full(len(different), low.max()), np.full(len(different), low.min())
        np.minimum.at(least, place, low)
        np.maximum.at(most, place, high)
        # Anchors of one document only were marked by chance.
        shared = least[place] < most[place]
        # The only passage of an anchor has nothing to be compared with.
        alone = np.flatnonzero(shared & (different[place] == 1))
        several = np.flatnonzero(shared & (different[place] > 1))
        owner, first = alone, low[alone]
        sizes = pa.compute.binary_length(table["passage"]).to_numpy().astype(np.int64) - LENGTH + 1
        at, n = np.zeros(len(alone), np.int64), sizes[alone]
        if len(several):
            own, holder = _first_of_strings(table["passage"].take(pa.array(several)).to_pylist(), low[several])
            heads = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (holder[1:] != holder[:-1])))
            begins = np.cumsum(sizes[several]) - sizes[several]
            owner, first = np.append(owner, several[own[heads]]), np.append(first, holder[heads])
            at, n = np.append(at, heads - begins[own[heads]]), np.append(n, np.diff(np.append(heads, len(own))))
        useful = first < high[owner]
        owner, at, n, first = owner[useful], at[useful], n[useful], first[useful]
        heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else owner
        runs = pa.StructArray.from_arrays([pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(first)], fields=list(_RUNS.value_type))
        runs = pa.ListArray.from_arrays(pa.array(np.append(heads, len(owner)).astype(np.int32)), runs, type=_RUNS)
        return table.select(["anchor", "passage"]).take(pa.array(owner[heads], pa.int64())).append_column("runs", runs)

    # Dealt out by task once, for both the grouping of equal passages and the sorting.
    dealt = held.withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(n_tasks))).repartition("task")
    distinct = dealt.groupBy("task", "anchor", "passage").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return distinct.groupBy("task").applyInArrow(sort, "anchor long, passage binary, runs array<struct<at:int,n:int,first:long>>")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans.

    Removes every byte of column text, as UTF-8, that is covered by a 50-byte string which
    also starts in a document with a smaller doc_id.  Strings are judged on the input and
    never cross documents.  A null text is empty.  Rows that repeat a doc_id are one
    document; a row without doc_id stays whole and takes nothing from others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    known = docs.where("doc_id is not null")
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_bits = min(MOST_BITS, max(LEAST_BITS, 1 << int(total).bit_length()))
    # Passages are larger than the text, so they are found twice rather than stored.
    found, combined = _marked_passages(known, shared_anchors(known, n_bits))
    digest = F.xxhash64("passage").alias("digest")
    # Stored without the passages, whose shuffle files go before the places are shuffled.
    first = materialize(_first_holders(combined, max(1, total // TASK_BYTES)).select("runs", "anchor", digest))
    earlier = F.filter("runs", lambda r: r["first"] < F.col("doc_id"))
    places = found.select("doc_id", "start", "anchor", digest).join(first, ["anchor", "digest"])
    places = places.select("doc_id", F.transform(earlier, lambda r: F.struct((F.col("start") + r["at"]).alias("at"), r["n"].alias("n"))).alias("places"))
    # Stored as well, before the documents move.
    places = materialize(places.where(F.size("places") > 0).groupBy("doc_id").agg(F.flatten(F.collect_list("places")).alias("places")))
    kind = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.to_pylist(), places):
            change = np.zeros(len(text) + 1, np.int64)
            if own.is_valid:
                # Rows that repeat a doc_id may have another text, which these places exceed.
                starts, n = (own.values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                ends = starts + n + LENGTH - 1
                np.add.at(change, starts[ends <= len(text)], 1)
                np.add.at(change, ends[ends <= len(text)], -1)
            gone = np.cumsum(change)[:-1] > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
            rows.append({"kept": kept, "n_removed": int(gone.sum()), "n_spans": spans})
        return pa.array(rows, kind)

    joined = docs.join(places, "doc_id", "left")
    return joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "places").alias("r")).select("doc_id", "n_bytes", "r.*")


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its bytes, those removed as repeats, and a digest of what stays."""
    docs = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
