"""SQL expressions for additive per-order metrics. All rates and means are ratios of their sums."""

from tallyhouse.functions.orders import IS_CANCELLED, IS_DELIVERED
from tallyhouse.warehouse.dimensions import AMOUNTS

# Order counts by outcome, plus delivery days for delivered orders with a delivery timestamp.
ORDER_METRICS = {
    "orders": "1",
    "delivered_orders": f"if({IS_DELIVERED}, 1, 0)",
    "cancelled_orders": f"if({IS_CANCELLED}, 1, 0)",
    "late_orders": f"if({IS_DELIVERED}, is_late, 0)",
    "timed_orders": f"if({IS_DELIVERED} AND delivery_days IS NOT NULL, 1, 0)",
    "days_sum": f"if({IS_DELIVERED}, delivery_days, NULL)",
}

# Order metrics at basket grain, plus basket amounts for delivered orders.
BASKET_METRICS = ORDER_METRICS | {
    name: f"if({IS_DELIVERED}, {name}, NULL)" for name in AMOUNTS
}

# Review totals for delivered orders, overall and split by on-time or late delivery.
REVIEW_METRICS = {
    "reviewed_orders": f"if({IS_DELIVERED} AND review_rows IS NOT NULL, 1, 0)",
    "delivered_reviews": f"if({IS_DELIVERED}, review_rows, NULL)",
    "delivered_score_sum": f"if({IS_DELIVERED}, score_sum, NULL)",
    "on_time_reviews": f"if({IS_DELIVERED} AND is_late = 0, review_rows, NULL)",
    "on_time_score_sum": f"if({IS_DELIVERED} AND is_late = 0, score_sum, NULL)",
    "late_reviews": f"if({IS_DELIVERED} AND is_late = 1, review_rows, NULL)",
    "late_score_sum": f"if({IS_DELIVERED} AND is_late = 1, score_sum, NULL)",
}
