"""Jobs that write: published segment tables, exports, snapshot upserts, ingestion,
the scheduled daily run and the incremental metric refresh.

Each job takes an explicit output root.  The ``(spark, tables_dir)`` entry points at the
end run a job into a fresh folder below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and return what it wrote, read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.config import FISCAL_2023, AnalysisWindow
from rfmlens.functions.money import MONEY, line_value, sum_value
from rfmlens.functions.time import ts, whole_days
from rfmlens.operators import baskets, campaigns, metrics, offers, repurchase, scoring, segments, snapshots
from rfmlens.operators.cleaning import purchase_lines
from rfmlens.operators.joins import join_null_safe
from rfmlens.session import materialize, new_work_dir, table_exists
from rfmlens.sources import export, ingest, publication, tables
from rfmlens.sources.schemas import SEGMENT_COLUMNS

WINDOW = FISCAL_2023


def _run_date(window: AnalysisWindow) -> str:
    return window.as_of_instant[:10]


def segment_tables(lines: DataFrame, window: AnalysisWindow = WINDOW) -> tuple[DataFrame, DataFrame]:
    """The detailed and the simplified segment tables, sharing one scored metric table."""
    scored = scoring.add_fm_score(scoring.rfm_scores(metrics.rfm_by_customer_country(lines, window)))
    return segments.detailed_segments(scored), segments.simplified_segments(scored)


def publish_segments(lines: DataFrame, root: str, window: AnalysisWindow = WINDOW, simplified: bool = False) -> None:
    """Compute a segment table and store it with its counts for the window's as-of date."""
    detailed, simple = segment_tables(lines, window)
    table = simple if simplified else detailed
    export.publish_run(table, segments.segment_counts(table), root, _run_date(window))


def daily_run(
    spark: SparkSession,
    source_path: str,
    snapshot_history: DataFrame,
    root: str,
    window: AnalysisWindow = WINDOW,
) -> DataFrame:
    """The scheduled end-to-end run; safe to stop and start again, or to repeat.

    1. Ingest the files not loaded yet into ``root/lines`` and copy lines missing a
       required field to ``root/quarantine`` (exactly once per file).
    2. Score and label the customers, reading only the months of the window.
    3. Publish the segment table and its counts together under the as-of date
       (``root/published``).
    4. Replace the as-of date in the snapshot store ``root/snapshots`` (seeded from
       ``snapshot_history`` on the first run).

    Returns the stored segment table.
    """
    ingest.ingest_lines(spark, source_path, f"{root}/lines", f"{root}/_checkpoints", quarantine_path=f"{root}/quarantine")
    lines = ingest.read_line_table(spark, f"{root}/lines", window)
    published = f"{root}/published"
    run_date = _run_date(window)
    detailed, _ = segment_tables(lines, window)
    export.publish_run(detailed, segments.segment_counts(detailed), published, run_date)
    stored = export.read_published_segments(spark, published, run_date)
    export.seed_snapshot_store(snapshot_history, f"{root}/snapshots")
    export.upsert_snapshot(stored, f"{root}/snapshots", run_date)
    return stored


# ---------------------------------------------------------------------------
# Incremental metric refresh
# ---------------------------------------------------------------------------

#: Largest number of loaded_at days folded in by one Spark job while catching up.
DAYS_PER_JOB = 92

#: Files written per arrival day of state; a day is spread over this many tasks by
#: customer and invoice hash, so one busy day or customer never lands on a single task.
FILES_PER_DAY = 8


def _finished_days(spark: SparkSession, progress: str) -> dict:
    """The number of lines that each finished arrival day had when it was folded in."""
    if not table_exists(spark, progress):
        return {}
    return {row["day"]: row["lines"] for row in spark.read.schema("lines long, day date").parquet(progress).collect()}


def refresh_customer_metrics(
    lines: DataFrame,
    root: str,
    window: AnalysisWindow = WINDOW,
    days_per_job: int = DAYS_PER_JOB,
    files_per_day: int = FILES_PER_DAY,
) -> DataFrame:
    """Fold newly arrived lines into the customer metric table, one loaded_at day per batch.

    State: ``root/state/day=<d>`` holds, for the purchase lines that arrived on day
    ``d``, one row per (customer, invoice) with its latest time, value and line count.
    ``root/progress`` lists the finished days with their number of lines.  A run processes
    the days that are new or have more lines than before, oldest first, up to
    ``days_per_job`` of them per Spark job, writes their state partitions whole (replacing
    those of an earlier or a stopped run) and only then records them as finished, so every
    input row counts exactly once.  The metric
    table ``root/customer_metrics`` is then rebuilt from the state, where an invoice
    seen on several days counts once in frequency.

    The arrival days with their counts (one row per calendar day) are all that is collected.
    """
    spark = lines.sparkSession
    state, progress = f"{root}/state", f"{root}/progress"
    arrival = lines.groupBy(F.to_date("loaded_at").alias("day")).count()
    counts = {r["day"]: r["count"] for r in arrival.collect()}
    finished = _finished_days(spark, progress)
    days = [day for day, n in counts.items() if finished.get(day) != n]
    purchases = purchase_lines(lines, window).withColumn("day", F.to_date("loaded_at"))
    batches = []
    if None in days:
        # Lines without an arrival time form one batch of their own, folded in first.
        batches.append(([None], F.col("loaded_at").isNull()))
    pending = sorted(d for d in days if d is not None)
    for i in range(0, len(pending), days_per_job):
        chunk = pending[i : i + days_per_job]
        first, after_last = chunk[0], chunk[-1] + datetime.timedelta(days=1)
        # A plain range on loaded_at reaches the Parquet scan, so a batch reads only
        # the row groups of its arrival days instead of the whole table.
        in_chunk = (F.col("loaded_at") >= ts(f"{first.isoformat()} 00:00:00")) & (
            F.col("loaded_at") < ts(f"{after_last.isoformat()} 00:00:00")
        )
        batches.append((chunk, in_chunk))
    for chunk, in_batch in batches:
        partial = purchases.where(in_batch).groupBy("day", "customer_id", "invoice_no").agg(
            F.max("invoice_ts").alias("last_ts"),
            F.sum(line_value()).cast(MONEY).alias("value"),
            F.count(F.lit(1)).alias("lines"),
        )
        (
            partial.repartition("day", F.pmod(F.xxhash64("customer_id", "invoice_no"), F.lit(files_per_day)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(state)
        )
        done = spark.createDataFrame([(counts[d], d) for d in chunk], "lines long, day date")
        done.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(progress)

    if table_exists(spark, state):
        merged = (
            spark.read.parquet(state)
            .groupBy("customer_id", "invoice_no")
            .agg(F.max("last_ts").alias("last_ts"), F.sum("value").cast(MONEY).alias("value"))
        )
        table = merged.groupBy("customer_id").agg(
            whole_days(F.max("last_ts"), ts(window.as_of_instant)).alias("recency"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("value").cast(MONEY).alias("monetary"),
        )
        table.write.mode("overwrite").parquet(f"{root}/customer_metrics")
    else:
        empty = metrics.rfm_by_customer(lines.limit(0), window)
        empty.write.mode("overwrite").parquet(f"{root}/customer_metrics")
    return spark.read.parquet(f"{root}/customer_metrics")


# ---------------------------------------------------------------------------
# Audit of the snapshot history
# ---------------------------------------------------------------------------


def invoices_by_arrival(lines: DataFrame, start: str, instants: list[str]) -> DataFrame:
    """Purchase lines summed up per customer, country, invoice and the instant they are known from.

    ``known_from`` is the first of the ordered ``instants`` at which a line has both happened and
    arrived.  Each sum stands as one line with the latest time and the whole value, so the
    segments at each instant come out as they do from the single lines.
    """
    last = instants[-1]
    arrived = purchase_lines(lines, AnalysisWindow(start, last, last)).where(F.col("loaded_at") <= ts(last))
    known = F.filter(F.array(*[ts(i) for i in instants]), lambda i: (F.col("invoice_ts") <= i) & (F.col("loaded_at") <= i))
    return (
        arrived.groupBy("customer_id", "country", "invoice_no", F.get(known, F.lit(0)).alias("known_from"))
        .agg(F.max("invoice_ts").alias("invoice_ts"), sum_value().alias("unit_price"))
        .withColumn("quantity", F.lit(1))
    )


def rebuild_snapshots(lines: DataFrame, stored: DataFrame, root: str, start: str = WINDOW.start) -> DataFrame:
    """Segments on every stored snapshot date, from the lines that had arrived by then.

    Each date is a partition of ``root/rebuilt`` and is listed in ``root/finished`` once it is
    whole.  A run that starts again after a stop goes on with the dates not listed.  The lines
    are read once for all dates of a run.
    """
    spark = lines.sparkSession
    rebuilt, finished = f"{root}/rebuilt", f"{root}/finished"
    # One row per earlier run of the segmentation.
    dates = {str(r["snapshot_date"]) for r in stored.where("snapshot_date is not null").select("snapshot_date").distinct().collect()}
    if table_exists(spark, finished):
        dates -= {r["snapshot_date"] for r in spark.read.schema("snapshot_date string").parquet(finished).collect()}
    instants = [f"{date} 00:00:00" for date in sorted(dates)]
    if instants:
        invoices = materialize(invoices_by_arrival(lines, start, instants))
    for date, instant in zip(sorted(dates), instants):
        known = invoices.where(F.col("known_from") <= ts(instant))
        detailed, _ = segment_tables(known, AnalysisWindow(start, instant, instant))
        detailed.write.mode("overwrite").parquet(f"{rebuilt}/snapshot_date={date}")
        spark.createDataFrame([(date,)], "snapshot_date string").coalesce(1).write.mode("append").parquet(finished)
    kind = "customer_id long, country string, rfm_segment string, snapshot_date date"
    return spark.read.schema(kind).parquet(rebuilt) if table_exists(spark, rebuilt) else spark.createDataFrame([], kind)


def compare_snapshots(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Stored and rebuilt label of every customer row, and whether they agree."""
    keys = snapshots.SNAPSHOT_KEY
    old = snapshots.latest_snapshots(stored).select(*keys, F.col("rfm_segment").alias("stored_segment"), F.lit(True).alias("was_stored"))
    new = rebuilt.select(*keys, F.col("rfm_segment").alias("rebuilt_segment"), F.lit(True).alias("was_rebuilt"))
    status = (
        F.when(F.col("was_stored").isNull(), "missing")
        .when(F.col("was_rebuilt").isNull(), "unsupported")
        .when(F.col("stored_segment").eqNullSafe(F.col("rebuilt_segment")), "same")
        .otherwise("different")
    )
    return join_null_safe(old, new, keys, "full").select(*keys, "stored_segment", "rebuilt_segment", status.alias("status"))


# ---------------------------------------------------------------------------
# Tables for campaigns and reporting tools
# ---------------------------------------------------------------------------


def publish_reports(lines: DataFrame, root: str, window: AnalysisWindow = WINDOW) -> str:
    """Publish the segment table, its counts and its summary as one version; returns its folder."""
    spark = lines.sparkSession
    stored = lambda folder: spark.read.parquet(f"{folder}/customer_segments")
    return publication.publish(spark, root, {
        "customer_segments": lambda folder: segment_tables(lines, window)[0],
        "segment_counts": lambda folder: segments.segment_counts(stored(folder)),
        "segment_summary": lambda folder: segments.segment_summary(stored(folder)),
    })


#: First days of the months that basket values are reported for.
BASKET_MONTHS = (*(f"2023-{month:02d}-01" for month in range(1, 13)), "2024-01-01")

#: Start, outcome limit and scoring instant of each repurchase model: it learns who bought between
#: the first two, and is applied at the second.
REPURCHASE_QUARTERS = (("2023-07-01 00:00:00", "2023-10-01 00:00:00"), ("2023-10-01 00:00:00", "2024-01-01 00:00:00"))


def repurchase_run(lines: DataFrame, root: str, window: AnalysisWindow = WINDOW) -> DataFrame:
    """Score customers at the end of each quarter by a model of the quarter before.

    Models are saved below ``root/models``.  Where the window shows who bought in the three months
    that followed, bought is known and ``root/quality`` tells how well the scores rank buyers.
    """
    purchases = purchase_lines(lines, window)
    parts = []
    for (start, as_of), until in zip(REPURCHASE_QUARTERS, [*(end for _, end in REPURCHASE_QUARTERS[1:]), None]):
        labelled = materialize(repurchase.with_outcome(repurchase.features_at(purchases, start), purchases, start, as_of))
        model = repurchase.learn_repurchase(labelled)
        share = labelled.agg(F.avg(F.col("bought").cast("double"))).first()[0]
        if model is not None:
            model.write().save(f"{root}/models/as_of={as_of[:10]}")
        scored = repurchase.score_repurchase(repurchase.features_at(purchases, as_of), model, 0.5 if share is None else share)
        if until:
            scored = materialize(repurchase.with_outcome(scored, purchases, as_of, until))
            repurchase.ranking_quality(scored).write.parquet(f"{root}/quality/as_of={as_of[:10]}")
        else:
            scored = scored.withColumn("bought", F.lit(None).cast("boolean"))
        parts.append(scored.select(ts(as_of).alias("as_of"), "customer_id", "probability", "bought"))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Entry points over a tables folder
# ---------------------------------------------------------------------------


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the detailed segment table with its counts; return the stored table."""
    root = new_work_dir(spark, "segments")
    publish_segments(tables.invoice_lines(spark, tables_dir), root)
    return export.read_published_segments(spark, root, _run_date(WINDOW))


def customer_segments_simplified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the simplified segment table with its counts; return the stored table."""
    root = new_work_dir(spark, "segments-simplified")
    publish_segments(tables.invoice_lines(spark, tables_dir), root, simplified=True)
    cols = [*SEGMENT_COLUMNS[:-1], "fm_score", "rfm_segment"]
    return export.read_published(spark, root, "segments", _run_date(WINDOW), cols)


def segment_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the segment table as one folder per segment and read it back."""
    folder = new_work_dir(spark, "export")
    detailed, _ = segment_tables(tables.invoice_lines(spark, tables_dir))
    export.export_segments(detailed, segments.segment_counts(detailed), folder)
    return export.read_exported_segments(spark, folder)


def segment_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge this run into a copy of the stored snapshot history; return the history."""
    store = f"{new_work_dir(spark, 'snapshots')}/snapshots"
    export.seed_snapshot_store(tables.segment_snapshots(spark, tables_dir), store)
    detailed, _ = segment_tables(tables.invoice_lines(spark, tables_dir))
    export.upsert_snapshot(detailed, store, _run_date(WINDOW))
    return export.read_snapshot_store(spark, store)


def ingest_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the invoice-line files into a fresh line table; return the table."""
    root = new_work_dir(spark, "ingest")
    source = tables.table_path(tables_dir, "invoice_lines")
    ingest.ingest_lines(spark, source, f"{root}/lines", f"{root}/_checkpoints")
    return ingest.read_line_table(spark, f"{root}/lines")


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines missing a required field to a quarantine table; return it."""
    folder = f"{new_work_dir(spark, 'quarantine')}/quarantine"
    ingest.write_quarantine(tables.invoice_lines(spark, tables_dir), folder)
    return ingest.read_quarantine(spark, folder)


def daily_segmentation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run over the invoice-line files; returns the stored segment table."""
    root = new_work_dir(spark, "daily-run")
    source = tables.table_path(tables_dir, "invoice_lines")
    return daily_run(spark, source, tables.segment_snapshots(spark, tables_dir), root)


def rfm_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the customer metric table by day batches of arrival; returns it."""
    root = new_work_dir(spark, "refresh")
    return refresh_customer_metrics(tables.invoice_lines(spark, tables_dir), root)


def snapshot_history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored segment labels against those rebuilt from the lines known on each date."""
    stored = tables.segment_snapshots(spark, tables_dir)
    rebuilt = rebuild_snapshots(tables.invoice_lines(spark, tables_dir), stored, new_work_dir(spark, "snapshot-audit"))
    return compare_snapshots(stored, rebuilt)


def next_product_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the offer list of every customer row for campaign tools; returns the published list."""
    root = new_work_dir(spark, "offers")
    lines = tables.invoice_lines(spark, tables_dir)
    table = materialize(segment_tables(lines)[0])
    found = offers.next_product_offers(table, purchase_lines(lines, WINDOW), tables.products(spark, tables_dir))
    publication.publish(spark, root, {"offers": lambda folder: found})
    return publication.read_published_table(spark, root, "offers")


def campaign_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the campaign and control groups for campaign tools; returns the published list."""
    root = new_work_dir(spark, "campaign")
    table = segment_tables(tables.invoice_lines(spark, tables_dir))[0]
    publication.publish(spark, root, {"groups": lambda folder: campaigns.campaign_groups(table)})
    return publication.read_published_table(spark, root, "groups")


def basket_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store monthly basket summaries, and answer every period of the window's months from them."""
    folder = f"{new_work_dir(spark, 'baskets')}/summaries"
    baskets.monthly_basket_summaries(purchase_lines(tables.invoice_lines(spark, tables_dir), WINDOW)).write.parquet(folder)
    return baskets.basket_value_quantiles(spark.read.parquet(folder), BASKET_MONTHS)


def segment_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the segment tables together; returns the customers per label in each of them."""
    root = new_work_dir(spark, "reports")
    publish_reports(tables.invoice_lines(spark, tables_dir), root)
    folder = publication.current_version(spark, root)
    read = lambda name: spark.read.parquet(f"{folder}/{name}")
    counts = {
        "customer_segments": read("customer_segments").groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("customer_cnt")),
        "segment_counts": read("segment_counts"),
        "segment_summary": read("segment_summary"),
    }
    rows = [df.select(F.lit(name).alias("table_name"), "rfm_segment", "customer_cnt") for name, df in counts.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def repurchase_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of every customer to buy again within three months, with a back-test."""
    return repurchase_run(tables.invoice_lines(spark, tables_dir), new_work_dir(spark, "repurchase"))
