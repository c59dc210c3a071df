"""Trace cancelled lines to the purchases that they may reverse."""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.config import AnalysisWindow
from rfmlens.functions.time import whole_days
from rfmlens.operators.cleaning import identified_lines, is_cancellation, purchase_lines

_MATCH = "invoice_no string, stock_code string, customer_id long, invoice_ts timestamp_ntz, quantity long, purchase_invoice_no string, purchase_ts timestamp_ntz"
_NAMES = ["invoice_no", "stock_code", "customer_id", "invoice_ts", "quantity", "purchase_invoice_no", "purchase_ts"]


def _latest_fitting(batches):
    """Sweep lines sorted by customer, product and time, purchases first and larger ones before smaller.

    Of the purchases so far only those are kept that no later one of at least the same
    quantity replaces.  Their quantities fall with time, so the latest that fits is found by
    bisection, and memory follows the number of different quantities, not of purchases.
    """
    own, sizes, kept = None, [], []  # sizes: negative quantities, ascending towards 0
    for batch in batches:
        found = []
        for customer, stock, at, is_cancelled, quantity, invoice in zip(*(c.to_pylist() for c in batch.columns)):
            if own != (customer, stock):
                own, sizes, kept = (customer, stock), [], []
            if not is_cancelled:
                same_time = bool(kept) and kept[-1][1] == at
                if same_time:
                    invoice = min(invoice, kept[-1][0])
                while sizes and -sizes[-1] <= quantity:
                    sizes.pop()
                    kept.pop()
                sizes.append(-quantity)
                kept.append((invoice, at))
                continue
            # The last purchase of at least as many units as were cancelled.
            place = bisect_left(sizes, quantity + 1) if stock is not None else 0
            found.append((invoice, stock, customer, at, quantity, *(kept[place - 1] if place else (None, None))))
        columns = list(zip(*found)) if found else [[] for _ in _NAMES]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.timestamp("us"), pa.int64(), pa.string(), pa.timestamp("us")]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=_NAMES)


def cancellation_matches(lines: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Each cancelled line with the latest earlier purchase that it can reverse.

    A purchase fits if customer and product are the same, its time is not later and its quantity
    not smaller than the number of units cancelled.  Of several at the latest time the smallest
    invoice number counts.  purchase_invoice_no, purchase_ts and days_kept are NULL if none fits.

    Lines are dealt out by customer and product, so that a customer with very many lines is
    spread over tasks, and only products that the customer cancelled are looked at.  Repeated
    purchases are combined before the shuffle.
    """
    keys = ["customer_id", "stock_code"]
    cancelled = identified_lines(lines, window).where(is_cancellation() & (F.col("quantity") < 0))
    bought = purchase_lines(lines, window).where("stock_code is not null and quantity > 0")
    bought = bought.join(cancelled.select(*keys).distinct(), keys, "left_semi").groupBy(*keys, "invoice_ts", "quantity").agg(
        F.min("invoice_no").alias("invoice_no")
    )
    columns = [*keys, "invoice_ts", "is_cancelled", "quantity", "invoice_no"]
    every = bought.withColumn("is_cancelled", F.lit(False)).select(columns).unionByName(
        cancelled.withColumn("is_cancelled", F.lit(True)).select(columns)
    )
    swept = every.repartition(*keys).sortWithinPartitions(*keys, "invoice_ts", "is_cancelled", F.desc("quantity"))
    return swept.mapInArrow(_latest_fitting, _MATCH).withColumn("days_kept", whole_days(F.col("purchase_ts"), F.col("invoice_ts")))
