"""Shop business rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from cartwheel.functions.parsing import QUANTITY, plain_decimal

# Value segments by total revenue: lower bound and label, highest first.
SEGMENT_TIERS = ((10000, "VIP"), (1000, "High Value"), (100, "Regular"))
DEFAULT_SEGMENT = "Occasional"

CHURN_DAYS = 90

COMPLETED = "completed"
REFUNDED = "refunded"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Exact decimal revenue of an order line: quantity times the plain price.

    NULL when the quantity has over ten digits or the price over eighteen before the point.
    """
    return _col(quantity).try_cast(QUANTITY) * plain_decimal(unit_price)


def as_money(c: Column) -> Column:
    """Decimal money to double, at the end of a computation."""
    return c.cast("double")


def segment(revenue: Column | str, tiers=SEGMENT_TIERS, default: str = DEFAULT_SEGMENT) -> Column:
    """Value segment of a total revenue; NULL revenue is the default segment."""
    r = _col(revenue)
    expr = None
    for bound, label in tiers:
        expr = F.when(r >= bound, label) if expr is None else expr.when(r >= bound, label)
    return expr.otherwise(default)


def churn_flag(days: Column | str, threshold: int = CHURN_DAYS) -> Column:
    """Churned when strictly more than ``threshold`` days passed; NULL stays NULL."""
    return _col(days) > threshold


def ratio(numerator: Column, denominator: Column, default=None) -> Column:
    """``numerator / denominator`` as double; ``default`` when the denominator is 0."""
    value = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if default is None:
        return value
    return F.when(denominator > 0, value).otherwise(F.lit(float(default)))
