"""Score texts for toxicity with a recurrent network learned from labelled documents.

The network learns in one task from a bounded sample of labelled documents, as whole texts.
Scoring needs no shuffle: every text is read whole, in overlapping windows, where it lies.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.language_id import held_out
from rfmlens.llm.recurrent import highest, train
from rfmlens.llm.tables import read_table, release_memory, text_bytes, with_fields

#: Texts of a batch that a task holds as Python objects at once.
SLICE = 1024


def learn(docs: DataFrame, labels: DataFrame, sample_per_label: int = 600) -> dict[str, np.ndarray] | None:
    """Weights learned from texts (doc_id, text) and labels (doc_id, toxic: 1 or 0), or None without both labels.

    About ``sample_per_label`` documents of each label are used, chosen by a hash of doc_id.  Rows
    without doc_id, text or label are left out.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {int(r["toxic"]): r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    million = 1_000_000
    share = F.when(F.col("toxic") == 1, sample_per_label / sizes[1]).otherwise(sample_per_label / sizes[0])
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(million)) < share * million)
    sample = docs.where("text is not null").join(F.broadcast(chosen), "doc_id")

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        weights, held = train(table["text"].to_pylist(), table["toxic"].to_numpy().astype(float)), io.BytesIO()
        np.savez(held, **weights)
        return pa.table({"weights": [held.getvalue()]})

    rows = sample.select(F.lit(0).alias("all"), "doc_id", text_bytes().alias("text"), F.col("toxic").cast("int").alias("toxic"))
    found = rows.groupBy("all").applyInArrow(fit, "weights binary").first()
    return dict(np.load(io.BytesIO(found["weights"]))) if found else None


def score_toxicity(docs: DataFrame, weights: dict[str, np.ndarray] | None) -> DataFrame:
    """Add score, from 0 to 1, for column text; 0.5 and more means toxic.

    Texts that are null or without words score 0, and so does every text without ``weights``.
    All other columns stay; one named score is replaced.
    """
    if weights is None:
        return with_fields(docs, F.struct(F.lit(0.0).alias("score")), ["score"])
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [batch.slice(at, SLICE).to_pylist() for at in range(0, len(batch), SLICE)]
            found = np.concatenate([*(highest(sent.value, part) for part in parts), np.zeros(0)])
            yield pa.array(0.5 + 0.5 * np.tanh(found / 2))
        release_memory()

    return with_fields(docs, F.struct(scores(text_bytes()).alias("score")), ["score"])


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document and whether it was kept out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    scored = score_toxicity(docs, learn(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
