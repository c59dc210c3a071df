"""Jobs over the line table keep what one task holds bounded; the lines are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from rfmlens.operators import profiling
from rfmlens.sources import ingest, schemas


def made_up_lines(spark, invoices: int, copies: int):
    known = {"invoice_no": F.col("id").cast("string"), "loaded_at": F.timestamp_seconds("copy").cast("timestamp_ntz")}
    known["invoice_ts"] = F.add_months(F.lit("2020-01-15"), (F.col("id") % 30).cast("int")).cast("timestamp_ntz")
    rows = spark.range(invoices).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    fields = schemas.INVOICE_LINE_SCHEMA.fields
    return rows.select(*[known.get(f.name, F.when(F.col("id") < 0, F.col("id"))).cast(f.dataType).alias(f.name) for f in fields])


def test_more_tasks_compare_more_lines(spark, monkeypatch):
    monkeypatch.setattr(profiling, "COMPARED_LINES", 20, raising=False)
    found = profiling.duplicate_lines(made_up_lines(spark, 500, 2)).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 500 and {r["copies"] for r in found} == {2}
    assert len({r["task"] for r in found}) > 40


def test_ingestion_writes_months_side_by_side_without_sorting(spark, workdir, monkeypatch):
    made_up_lines(spark, 300, 1).write.parquet(f"{workdir}/source")
    name, held = "spark.sql.maxConcurrentOutputFileWriters", []
    drain = ingest.run_until_drained
    monkeypatch.setattr(ingest, "run_until_drained", lambda query: (held.append(int(spark.conf.get(name))), drain(query)))
    before = spark.conf.get(name)
    ingest.ingest_lines(spark, f"{workdir}/source", f"{workdir}/lines", f"{workdir}/checkpoint", f"{workdir}/quarantine")
    assert len(held) == 2 and min(held) > 30 and spark.conf.get(name) == before
    assert ingest.read_line_table(spark, f"{workdir}/lines").exceptAll(spark.read.parquet(f"{workdir}/source")).isEmpty()
    assert ingest.read_line_table(spark, f"{workdir}/lines").count() == 300
