"""Volume discount, net amount and log revenue of a sales line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's volume discount: 10% of the unit price, per unit, from 10 units up.
DISCOUNT_THRESHOLD = 10
DISCOUNT_RATE = 0.1


def discount(quantity: Column, unit_price: Column,
             threshold: int = DISCOUNT_THRESHOLD, rate: float = DISCOUNT_RATE) -> Column:
    """Discount per unit: `rate` x price when quantity >= threshold, else 0.0."""
    return F.when(quantity >= threshold, unit_price * F.lit(rate)).otherwise(F.lit(0.0))


def net_amount(quantity: Column, unit_price: Column, unit_discount: Column) -> Column:
    """quantity x (unit_price - discount), unrounded."""
    return quantity * (unit_price - unit_discount)


def log_revenue(total: Column) -> Column:
    """ln(1 + total); NULL when total is NULL or at most -1."""
    return F.when(total > -1, F.log1p(total))


def cents_half_up(x: Column) -> Column:
    """Round a double to cents, halves away from zero."""
    return F.round(x, 2)
