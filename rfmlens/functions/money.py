"""Exact decimal money expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Type of an unrounded sum of quantity x unit price.
MONEY = "decimal(38,4)"
#: Type of money rounded to cents, as the segment table stores it.
CENTS = "decimal(38,2)"


def line_value(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Quantity x unit price as an exact decimal; NULL when either is NULL."""
    return (F.col(quantity) * F.col(unit_price)).cast(MONEY)


def sum_value(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Exact sum of line values, skipping NULLs; NULL when no line has both values."""
    return F.sum(line_value(quantity, unit_price)).cast(MONEY)


def to_cents(col: Column) -> Column:
    """Round half away from zero to two decimals."""
    return F.round(col, 2).cast(CENTS)
