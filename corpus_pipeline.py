"""From raw documents to token digests: the standard preparation of a text corpus.

``STAGES`` lists the steps by name.  Each takes (spark, docs, tables_dir) and returns what it
keeps, with the columns of ``docs``; the last returns the encoding report.  ``run`` writes
every step's result as Parquet before the next one reads it, so a lost executor costs one
step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.bpe import read_vocabulary
from rfmlens.llm.bpe_codec import encoding_report
from rfmlens.llm.decontamination import items_with_full_window, remove_contaminated
from rfmlens.llm.language_id import UNKNOWN, identify_documents
from rfmlens.llm.line_dedup import drop_repeated_lines
from rfmlens.llm.minhash_dedup import near_duplicates
from rfmlens.llm.tables import read_table, stored_in_small_batches
from rfmlens.session import new_work_dir


def _packed(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns, and every whole row beside them, where no result can replace its columns."""
    return docs.select(*columns, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; texts that are null or without letters go."""
    return identify_documents(_packed(docs, "text"), docs).where(F.col("lang_pred") != UNKNOWN).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the long lines that many of them share; n_chars follows the text."""
    kept = drop_repeated_lines(_packed(docs, "doc_id", "text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id.

    Of several rows with that doc_id any one stays; rows without doc_id all stay.
    """
    groups = near_duplicates(docs)
    kept = groups.where("kept and doc_id is not null").select("doc_id").distinct()
    known = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.unionByName(docs.where("doc_id is null")).select(*[F.col(f"`{c}`") for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no ten-word passage of the benchmark table.

    Shorter items, such as a one-word answer, also stand in texts that have nothing to do with
    the benchmark, so they are no reason to drop or change a document.
    """
    items = items_with_full_window(read_table(spark, tables_dir, "benchmark"))
    return remove_contaminated(_packed(docs, "text"), items).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded text of every document."""
    return stored_in_small_batches(encoding_report(docs, read_vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("tokens", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; results go below spark.checkpoint.dir."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
