"""Exact distinct customer counts that shuffle individual keys only for repeat buyers.

A distinct count over many overlapping groups normally shuffles every customer once per group.
Most customers buy only once, so counting their delivered orders is equivalent. Grouping by
:func:`repeat_buyer_key` puts them under one null key, which is pre-aggregated before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def repeat_buyer_key() -> Column:
    """Return the customer grouping key, null for one-time buyers. Requires ``has_reordered``."""
    return F.expr("if(NOT has_reordered, NULL, customer_unique_id) AS repeat_buyer")


def count_active_customers(order_count: str, condition: str = "true") -> Column:
    """Count customers with at least one order, given the delivered ``order_count`` per key."""
    customer_count = f"if(repeat_buyer IS NULL, {order_count}, least({order_count}, 1))"
    return F.expr(f"sum(if({condition}, {customer_count}, 0))")


def count_repeat_customers(order_count: str) -> Column:
    """Count customers with multiple orders, given the delivered ``order_count`` per key."""
    return F.expr(f"count_if(repeat_buyer IS NOT NULL AND {order_count} > 1)")
