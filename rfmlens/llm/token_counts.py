"""Count the tokens of documents without producing any token.

Every merge turns two symbols into one, so a word has as many tokens as it has bytes less
the merges that apply to it.  Words repeat, so a task remembers the counts of those it met.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.bpe import Merges, WordMemo, read_vocabulary
from rfmlens.llm.tables import read_table, with_fields

_counters: dict[int, tuple[Merges, WordMemo]] = {}


def _counter(key: int, vocabulary: str) -> tuple[Merges, WordMemo]:
    """The merges and counts of one vocabulary, kept while the Python worker lives."""
    if key not in _counters:
        merges = Merges(vocabulary)
        _counters.clear()
        _counters[key] = merges, WordMemo(lambda word: len(word.encode("utf-8")) - merges.merge(word)[1])
    return _counters[key]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for column text.

    ``vocabulary`` is the content of a byte-level vocabulary file.  A special token's string
    inside a text is one token; none are added around it.  A null text counts as empty.  All
    other columns stay; those named like a result are replaced.
    """
    sent, key = docs.sparkSession.sparkContext.broadcast(vocabulary), hash(vocabulary)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        merges, counts = _counter(key, sent.value)
        found = []
        for text in texts.to_pylist():
            total = 0
            for part in merges.special.split(text):
                total += 1 if part in merges.specials else sum(map(counts.__getitem__, merges.words(part)))
            found.append(total)
        return pa.array(found, pa.int64())

    text = F.coalesce(F.col("text"), F.lit(""))
    counted = with_fields(docs, F.struct(F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")), ["n_bytes", "n_tokens"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 2048-token context."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary("word_bpe_49k.json")).select("doc_id", "n_bytes", "n_tokens", "over_limit")
