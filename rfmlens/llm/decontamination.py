"""Find and remove passages of evaluation benchmarks in training documents.

The benchmark's word windows become a hash set that every task gets.  Documents are scanned
window by window against it without a shuffle; a window whose hash is in the set is then
compared by its words.  A benchmark with more windows than one set may hold takes several
passes over the documents.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.tables import bound, read_table
from rfmlens.session import materialize

WINDOW_WORDS = 10
#: Windows in the hash set of one pass; about 20 MB.
WINDOWS_PER_PASS = 200_000

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RESULTS = ["n_words", "n_hit", "items", "contaminated"]


def _words(text: str) -> Column:
    """The words of a text column, without ASCII case; none for null."""
    folded = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase + _BETWEEN, string.ascii_lowercase + " " * len(_BETWEEN))
    return F.array_remove(F.split(folded, " "), "")


def _window(words: Column, at: Column, size: int) -> list[Column]:
    """The words from position ``at`` (from 1), taken one by one: slicing would copy a long text each time."""
    return [words[at + (k - 1)] for k in range(size)]


def items_with_full_window(benchmark: DataFrame) -> DataFrame:
    """The items of at least ten words, whose windows hardly occur in a text by chance."""
    return benchmark.where(F.size(_words("text")) >= WINDOW_WORDS)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the items: size, joined words, hash and the items that hold them.

    A window is ten consecutive words; an item of fewer words, but not none, is one window.
    """
    words = benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") > 0)
    found = None
    for size in range(1, WINDOW_WORDS + 1):
        own = words.where(F.size("words") == size) if size < WINDOW_WORDS else words.where(F.size("words") >= size)
        own = own.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)))
        window = _window(F.col("words"), F.col("at"), size)
        own = own.select("item_id", F.lit(size).alias("size"), F.concat_ws(" ", *window).alias("joined"), F.xxhash64(*window).alias("hash"))
        found = found.unionByName(own) if found else own
    return found.groupBy("size", "joined", "hash").agg(F.collect_set("item_id").alias("items"))


def _slots(windows: DataFrame, n_slots: int, value: Column) -> Column:
    """A hash table as one constant: an array with, at each slot, the values whose hash falls there."""
    filled = windows.groupBy(F.pmod("hash", F.lit(n_slots)).alias("slot")).agg(F.collect_list(value).alias("held"))
    every = windows.sparkSession.range(n_slots).withColumnRenamed("id", "slot").join(filled, "slot", "left")
    listed = every.agg(F.sort_array(F.collect_list(F.struct("slot", "held"))).alias("all"))
    held = listed.select(F.transform("all", lambda s: F.coalesce(s["held"], F.array())).alias("held"))
    row = held.select(F.to_json("held")).first()
    return F.from_json(F.lit(row[0]), held.schema["held"].dataType)


def _scan(docs: DataFrame, windows: DataFrame, sizes: list[int], n_slots: int) -> DataFrame:
    """Append to _found what these windows match: start, size and items of each occurrence."""
    hashes = _slots(windows, n_slots, F.col("hash"))
    entries = _slots(windows, n_slots, F.struct("joined", "items"))
    slot = lambda table, hashed: F.element_at(table, (F.pmod(hashed, F.lit(n_slots)) + 1).cast("int"))

    def matches(words: Column, size: int) -> Column:
        every = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
        hashed = F.transform(every, lambda at: F.xxhash64(*_window(words, at, size)))
        starts = F.array_compact(F.transform(hashed, lambda h, i: F.when(F.array_contains(slot(hashes, h), h), i + 1)))

        def match(at: Column) -> Column:
            window = _window(words, at, size)
            same = F.filter(slot(entries, F.xxhash64(*window)), lambda e: e["joined"] == F.concat_ws(" ", *window))
            return F.struct(at.alias("at"), F.lit(size).alias("size"), F.flatten(F.transform(same, lambda e: e["items"])).alias("items"), (F.size(same) > 0).alias("same"))

        return F.filter(F.transform(starts, match), lambda m: m["same"])

    found = bound(F.col("_words"), lambda words: F.concat(*[matches(words, size) for size in sizes]))
    return docs.withColumn("_found", F.concat("_found", found))


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add n_words, n_hit, items and contaminated for column text.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, ``items`` lists
    the item_ids of the occurring windows and ``contaminated`` tells whether there are any.
    ``hit_words`` has the positions of the hit words, from 1.  Null has no words.  All other
    columns stay; those named like a result are replaced.
    """
    windows = materialize(benchmark_windows(benchmark))
    total = windows.count()
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    passes = -(-total // WINDOWS_PER_PASS)
    found = docs.withColumn("_words", _words("text"))
    found = found.withColumn("_found", F.array().cast("array<struct<at:int,size:int,items:array<bigint>,same:boolean>>"))
    for k in range(passes):
        own = windows.where(F.pmod(F.xxhash64("joined"), F.lit(passes)) == k)
        found = _scan(found if k == 0 else materialize(found), own, sizes, max(1, 2 * total // passes))
    covered = F.flatten(F.transform("_found", lambda m: F.sequence(m["at"], m["at"] + m["size"] - 1)))
    taken = {*_RESULTS, "hit_words", "_words", "_found"}
    return (
        found.withColumn("hit_words", F.array_distinct(covered))
        .select(
            *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken],
            F.size("_words").cast("long").alias("n_words"),
            F.size("hit_words").cast("long").alias("n_hit"),
            F.array_distinct(F.flatten(F.transform("_found", lambda m: m["items"]))).alias("items"),
            (F.size("_found") > 0).alias("contaminated"),
            "hit_words",
        )
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = True) -> DataFrame:
    """Drop the documents that hold a benchmark window, or only cut its words out of their texts.

    Cutting a word also takes what stands between it and the next word.  The columns stay.
    """
    found = find_benchmark_words(docs, benchmark)
    if whole_documents:
        return found.where(~F.col("contaminated")).select(docs.columns)
    words = F.regexp_extract_all("text", F.lit(_ANY_CASE_WORD), F.lit(0))
    between = F.split("text", _ANY_CASE_WORD)
    pieces = F.zip_with(words, F.slice(between, 2, F.size(words)), lambda word, after: F.concat(word, after))
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_words").cast("int") - 1), F.transform("hit_words", lambda at: at - 1))
    joined = bound(pieces, lambda own: F.array_join(F.transform(kept, lambda i: own[i]), ""))
    cut = F.when(F.col("contaminated"), F.concat(between[0], joined)).otherwise(F.col("text"))
    return found.withColumn("text", cut).select(docs.columns)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark windows, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_words(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), "contaminated"
    )
