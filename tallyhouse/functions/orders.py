"""Row-level business rules for orders, order lines and reviews."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse import rules

# Status predicates as SQL strings, for use inside larger expressions.
IS_DELIVERED = f"order_status = '{rules.DELIVERED}'"
IS_CANCELLED = f"order_status IN ({', '.join(map(repr, rules.CANCELLED_STATUSES))})"


def is_delivered() -> Column:
    """Return whether the order was delivered and therefore counts towards revenue."""
    return F.expr(IS_DELIVERED)


def is_cancelled() -> Column:
    """Return whether the order was cancelled or became unavailable."""
    return F.expr(IS_CANCELLED)


def normalised_status() -> Column:
    """Trim and lowercase the order status."""
    return F.lower(F.trim("order_status"))


def delivered_before_purchase() -> Column:
    """Return whether a raw order's delivery timestamp precedes its purchase. Never null."""
    return F.expr(
        "coalesce(order_delivered_customer_date < order_purchase_timestamp, false)"
    )


def late_flag(by_date: bool = False) -> Column:
    """Return 1 if a raw order was delivered after its estimate; 0 if not, or if either is null.

    Estimates are normally at midnight, so a delivery on the estimated day is late unless
    ``by_date`` is set.
    """
    delivered = "order_delivered_customer_date"
    estimated = "order_estimated_delivery_date"
    if by_date:
        delivered = f"date({delivered})"
        estimated = f"date({estimated})"
    return F.expr(f"if({delivered} > {estimated}, 1, 0)")


def delivery_days() -> Column:
    """Return calendar days from purchase to delivery for a raw order, or null if undelivered."""
    return F.datediff("order_delivered_customer_date", "order_purchase_timestamp")


def has_valid_price() -> Column:
    """Return whether the price is positive. A null price gives null: neither valid nor rejected."""
    return F.expr("price > 0")


def has_valid_score() -> Column:
    """Return whether the review score is in range. A null score gives null and is never imputed."""
    return F.col("review_score").between(rules.LOWEST_SCORE, rules.HIGHEST_SCORE)
