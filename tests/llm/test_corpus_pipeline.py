"""The stages in turn over a small table, with documents made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    passage = spark.read.parquet(f"{sf0001}/benchmark.parquet").orderBy("item_id").first().text
    body = " ".join(f"word{i} stands here" for i in range(200))
    extra = [(900_001, "1234 5678"), (900_002, None), (900_003, body), (900_004, body + " changed"), (900_005, "Seen before: " + passage), (900_005, "Seen before: " + passage)]
    more = spark.createDataFrame([(i, t, None, "made up", len(t or "")) for i, t in extra], docs.schema)
    docs, ids = docs.unionByName(more), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert {900_001, 900_002}.isdisjoint(ids[0]) and {900_003, 900_004, 900_005} <= ids[0]
    assert ids[1] == ids[0]
    assert 900_003 in ids[2] and 900_004 not in ids[2]
    assert 900_005 in ids[2] and 900_005 not in ids[3] and 900_003 in ids[3]
    assert 150 < len(ids[3]) < 200


def test_short_benchmark_items_leave_documents_whole(spark, workdir):
    ten = "one two three four five six seven eight nine ten"
    items = [(1, "Yes"), (2, "the red house"), (3, ten), (4, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "Yes, the red house is old."), (2, f"So: {ten}!"), (3, None)], "doc_id long, text string")
    left = corpus_pipeline.without_benchmarks(spark, docs, workdir).collect()
    assert sorted(map(tuple, left)) == [(1, "Yes, the red house is old."), (3, None)]


def test_other_columns_stay_as_they_are(spark, sf0001):
    own = {"score": 0.25, "n_words": 777, "_address": "kept", "meta.url": "a.b/c", "row": "r", "lang_pred": "own"}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("*", *[F.lit(v).alias(k) for k, v in own.items()])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf0001).collect(), docs.schema)
        assert {tuple(r[c] for c in own) for r in docs.collect()} == {tuple(own.values())}
    assert docs.where("lang is not null").count() > 50


def test_run_returns_the_last_stage(spark, sf0001):
    got = corpus_pipeline.run(spark, sf0001)
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] and got.count() > 100
