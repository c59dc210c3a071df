"""How far segment labels depend on the choices made when the lines were cleaned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.config import CANCEL_PREFIX, AnalysisWindow
from rfmlens.functions.money import MONEY, line_value, sum_value, to_cents
from rfmlens.functions.time import as_column, whole_days
from rfmlens.operators import scoring, segments
from rfmlens.operators.cleaning import identified_lines, is_cancellation
from rfmlens.session import materialize

#: Label column: the columns holding its recency, frequency and monetary value.
CHOICES = {
    "rfm_segment": ("recency", "frequency", "monetary"),
    "without_repeats": ("recency", "frequency", "monetary_once"),
    "without_negatives": ("recency_plain", "frequency_plain", "monetary_plain"),
    "net_of_returns": ("recency", "frequency", "monetary_net"),
}


def _invoices(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Per customer, country and invoice: latest time and value, for each way of counting lines.

    Lines are dealt out by invoice and time, so that repeated ones meet and an invoice is summed
    up where its lines are.  A number that many invoices share still goes to many tasks by its
    times.  Repeated lines are told by a digest of their description, so that long texts are not
    shuffled.
    """
    invoice, rest = ["invoice_no", "invoice_ts", "customer_id", "country"], ["stock_code", "quantity", "unit_price", "description"]
    dealt = (
        identified_lines(lines, window)
        .where(F.col("invoice_no").isNotNull())
        .select(*invoice, *rest[:-1], F.unhex(F.md5("description")).alias("description"))
        .repartition(*invoice)
    )
    copy = F.row_number().over(Window.partitionBy(*invoice, *rest).orderBy("invoice_no"))
    plain = ~F.coalesce((F.col("quantity") < 0) | (F.col("unit_price") < 0), F.lit(False))
    return dealt.withColumn("copy", copy).groupBy("customer_id", "country", "invoice_no").agg(
        F.max("invoice_ts").alias("last_ts"),
        sum_value().alias("value"),
        F.sum(F.when(F.col("copy") == 1, line_value())).cast(MONEY).alias("value_once"),
        F.max(F.when(plain, F.col("invoice_ts"))).alias("last_plain_ts"),
        F.sum(F.when(plain, line_value())).cast(MONEY).alias("value_plain"),
    )


def segment_sensitivity(lines: DataFrame, window: AnalysisWindow, prefix: str = CANCEL_PREFIX) -> DataFrame:
    """Every row of the segment table with its label under four other cleaning choices.

    ``without_repeats`` counts repeated lines once, ``without_negatives`` leaves out lines with
    a negative quantity or price, ``net_of_returns`` takes cancellations off the spend, and
    ``across_countries`` scores a customer once over all countries.  Each choice has cut points
    of its own.  A label is NULL where a choice leaves a row without lines; ``changes`` counts
    the labels that differ from ``rfm_segment``.  The lines are read once for all choices.
    """
    invoices = materialize(_invoices(lines, window))
    as_of, bought = as_column(window.as_of_instant), ~is_cancellation(prefix)

    def age(column: str) -> Column:
        return whole_days(F.max(F.when(bought, F.col(column))), as_of)

    def spend(column: str, counted: Column = bought) -> Column:
        return to_cents(F.sum(F.when(counted, F.col(column))).cast(MONEY))

    rows = materialize(
        invoices.groupBy("customer_id", "country")
        .agg(
            age("last_ts").alias("recency"),
            F.count_if(bought).alias("frequency"),
            spend("value").alias("monetary"),
            spend("value_once").alias("monetary_once"),
            age("last_plain_ts").alias("recency_plain"),
            F.count(F.when(bought, F.col("last_plain_ts"))).alias("frequency_plain"),
            spend("value_plain").alias("monetary_plain"),
            spend("value", F.lit(True)).alias("monetary_net"),
        )
        .where(F.col("frequency") > 0)
    )
    labelled = rows.select("customer_id", "country", F.struct(*rows.columns[2:]).alias("held"))
    for label, columns in CHOICES.items():
        measures = dict(zip(scoring.METRICS, columns))
        scored = rows.where(F.col(columns[0]).isNotNull()).select(*[F.col(c).alias(m) for m, c in measures.items()])
        cuts = scoring.cut_literals(scored, scoring.global_cutpoints(scored))
        labelled = scoring.apply_scores(labelled.withColumns({m: F.col("held")[c] for m, c in measures.items()}), cuts)
        found = F.when(F.col("recency").isNotNull(), F.col("label"))
        labelled = segments.label_detailed(labelled, column="label").withColumn(label, found)
    # An invoice number may stand under several countries and still counts once.
    customers = (
        invoices.where(bought)
        .groupBy("customer_id", "invoice_no")
        .agg(F.max("last_ts").alias("last_ts"), F.sum("value").cast(MONEY).alias("value"))
        .groupBy("customer_id")
        .agg(whole_days(F.max("last_ts"), as_of).alias("recency"), F.count(F.lit(1)).alias("frequency"), to_cents(F.sum("value").cast(MONEY)).alias("monetary"))
    )
    whole = segments.label_detailed(scoring.rfm_scores(customers), column="across_countries").select("customer_id", "across_countries")
    others = [*list(CHOICES)[1:], "across_countries"]
    changes = sum((~F.col(c).eqNullSafe(F.col("rfm_segment"))).cast("int") for c in others)
    return labelled.join(whole, "customer_id", "left").select(
        "customer_id", "country", "rfm_segment", *others, changes.alias("changes")
    )
