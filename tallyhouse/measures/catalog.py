"""Single source of truth for measure definitions. Only measures defined here are reported."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money, ratio, relative_change


class Scope(Enum):
    """The slicers that apply to a measure."""

    ALL = "every slicer"
    SELLER_AWARE = "every slicer, through the orders that hold the selected lines"
    ORDER = "period and customer only; an order has no single category or seller"


class Format(Enum):
    """A measure's display format, as a Spark ``format_number`` pattern."""

    WHOLE = "#,##0"
    ONE_DECIMAL = "#,##0.0"
    TWO_DECIMALS = "#,##0.00"
    PERCENT = "#,##0.0%"


@dataclass(frozen=True)
class Measure:
    """A named calculation: ``formula`` applied to the columns named in ``inputs``.

    Each input is a base aggregate column or a field of :class:`~tallyhouse.rules.Thresholds`.
    A ``helper`` is a building block of other measures and is not meant to be shown alone.
    """

    name: str
    description: str
    formula: Callable[..., Column]
    inputs: tuple[str, ...]
    format: Format = Format.WHOLE
    scope: Scope = Scope.ALL
    helper: bool = False

    def named(self, name: str) -> Measure:
        """Return a copy of this measure with a different column name."""
        return replace(self, name=name)

    def value(self) -> Column:
        """Return the expression that computes this measure from its input columns."""
        return self.formula(*map(F.expr, self.inputs))

    def is_blank(self) -> Column:
        """Return whether the measure is blank: zero for counts, null for other measures."""
        return (
            self.value() == 0
            if self.formula in (_count_or_zero, _remainder)
            else self.value().isNull()
        )


def _count_or_zero(count: Column) -> Column:
    return F.zeroifnull(count)


def _remainder(whole: Column, part: Column) -> Column:
    return F.zeroifnull(whole - part)


def _remainder_ratio(part: Column, whole: Column) -> Column:
    return ratio(whole - part, whole)


def _change_above_threshold(
    current: Column, previous: Column, threshold: Column
) -> Column:
    return F.when(current >= threshold, relative_change(current, previous))


def _mean_with_min_count(
    total: Column, rows: Column, distinct: Column, threshold: Column
) -> Column:
    return F.when(distinct >= threshold, ratio(total, rows))


def _difference_of_means(
    total: Column, rows: Column, other_total: Column, other_rows: Column
) -> Column:
    return ratio(total, rows) - ratio(other_total, other_rows)


REVENUE_MEASURES = (
    Measure(
        "total_revenue",
        "The price of the goods in delivered orders, without freight.",
        money,
        ("revenue",),
    ),
    Measure(
        "total_orders",
        "Distinct delivered orders with a line.",
        _count_or_zero,
        ("delivered_orders",),
    ),
    Measure(
        "average_order_value",
        "Revenue per delivered order.",
        ratio,
        ("revenue", "delivered_orders"),
        Format.TWO_DECIMALS,
    ),
    Measure(
        "units_sold",
        "Lines of delivered orders; each line is one unit.",
        _count_or_zero,
        ("units",),
    ),
    Measure(
        "revenue_previous_month",
        "Revenue with all selected days moved back one month.",
        money,
        ("month_ago_revenue",),
        helper=True,
    ),
    Measure(
        "revenue_mom_change",
        "Revenue against the same days a month earlier. For a long period, the two overlap.",
        relative_change,
        ("calendar_revenue", "month_ago_revenue"),
        Format.PERCENT,
    ),
    Measure(
        "revenue_mom_change_material",
        "The month-on-month change, hidden where revenue is below the materiality threshold.",
        _change_above_threshold,
        ("calendar_revenue", "month_ago_revenue", "material_revenue"),
        Format.PERCENT,
    ),
    Measure(
        "revenue_previous_year",
        "Revenue with all selected days moved back one year.",
        money,
        ("year_ago_revenue",),
        helper=True,
    ),
    Measure(
        "revenue_yoy_change",
        "Revenue against the same days a year earlier.",
        relative_change,
        ("calendar_revenue", "year_ago_revenue"),
        Format.PERCENT,
    ),
    Measure(
        "category_revenue_share",
        "Revenue as a share of that of all products, whatever category is selected.",
        ratio,
        ("revenue", "all_products_revenue"),
        Format.PERCENT,
    ),
    Measure(
        "freight_cost_ratio",
        "Freight charged on delivered orders, as a share of revenue.",
        ratio,
        ("freight", "revenue"),
        Format.PERCENT,
    ),
)

CUSTOMER_MEASURES = (
    Measure(
        "active_customers",
        "Distinct persons with a delivered order. Does not add up across months.",
        _count_or_zero,
        ("active_persons",),
    ),
    Measure(
        "new_customers",
        "Active customers whose first delivered order ever falls on the selected days.",
        _count_or_zero,
        ("new_persons",),
    ),
    Measure(
        "returning_customers",
        "Active customers who had a delivered order before the selected days.",
        _remainder,
        ("active_persons", "new_persons"),
    ),
    Measure(
        "repeat_customers",
        "Persons with more than one delivered order within the selection.",
        _count_or_zero,
        ("repeat_persons",),
        helper=True,
    ),
    Measure(
        "repeat_purchase_rate",
        "Repeat customers as a share of active ones. Grows with the length of the period.",
        ratio,
        ("repeat_persons", "active_persons"),
        Format.PERCENT,
    ),
    Measure(
        "orders_per_customer",
        "Delivered orders per active customer.",
        ratio,
        ("delivered_orders", "active_persons"),
        Format.TWO_DECIMALS,
    ),
    Measure(
        "revenue_per_customer",
        "Revenue per active customer.",
        ratio,
        ("revenue", "active_persons"),
    ),
)

SELLER_MEASURES = (
    Measure(
        "total_sellers",
        "Distinct sellers with a delivered line, listed in the seller table or not.",
        _count_or_zero,
        ("sellers",),
    ),
    Measure(
        "seller_review_count",
        "Distinct reviews of the orders, of any status, that hold the selected lines.",
        _count_or_zero,
        ("review_count",),
        scope=Scope.SELLER_AWARE,
        helper=True,
    ),
    Measure(
        "avg_seller_review_score",
        "The mean score of those orders, hidden while they have too few reviews.",
        _mean_with_min_count,
        ("score_sum", "review_rows", "review_count", "seller_reviews"),
        Format.TWO_DECIMALS,
        Scope.SELLER_AWARE,
    ),
    Measure(
        "avg_seller_delivery_days",
        "Mean days to delivery of the delivered orders that hold the selected lines.",
        ratio,
        ("days_sum", "timed_orders"),
        Format.ONE_DECIMAL,
        Scope.SELLER_AWARE,
    ),
    Measure(
        "seller_late_rate",
        "The share of those delivered orders that arrived after their estimate.",
        ratio,
        ("late_orders", "delivered_orders"),
        Format.PERCENT,
        Scope.SELLER_AWARE,
    ),
    Measure(
        "seller_cancellation_rate",
        "The share of all orders holding the selected lines that were cancelled or unavailable.",
        ratio,
        ("cancelled_orders", "orders"),
        Format.PERCENT,
        Scope.SELLER_AWARE,
    ),
    Measure(
        "top_10_seller_share",
        "Revenue of the ten largest selected sellers, as a share of that of all sellers.",
        ratio,
        ("largest_sellers_revenue", "all_sellers_revenue"),
        Format.PERCENT,
    ),
)

_ON_TIME_SCORES = ("whole_on_time_score_sum", "whole_on_time_reviews")
_LATE_SCORES = ("whole_late_score_sum", "whole_late_reviews")

DELIVERY_MEASURES = (
    Measure(
        "average_delivery_days",
        "Mean calendar days from purchase to delivery.",
        ratio,
        ("whole_days_sum", "whole_timed_orders"),
        Format.ONE_DECIMAL,
        Scope.ORDER,
    ),
    Measure(
        "on_time_delivery_rate",
        "The share of delivered orders that did not arrive after their estimate.",
        _remainder_ratio,
        ("whole_late_orders", "whole_delivered_orders"),
        Format.PERCENT,
        Scope.ORDER,
    ),
    Measure(
        "late_delivery_rate",
        "The share of delivered orders that arrived after their estimate.",
        ratio,
        ("whole_late_orders", "whole_delivered_orders"),
        Format.PERCENT,
        Scope.ORDER,
    ),
    Measure(
        "average_review_score",
        "The mean over all review rows of delivered orders.",
        ratio,
        ("whole_delivered_score_sum", "whole_delivered_reviews"),
        Format.TWO_DECIMALS,
        Scope.ORDER,
    ),
    Measure(
        "reviewed_orders",
        "Delivered orders that hold the selected lines and have a review.",
        _count_or_zero,
        ("reviewed_orders",),
        helper=True,
    ),
    Measure(
        "review_coverage",
        "Reviewed orders as a share of total orders. Never above 1, whatever the filters.",
        ratio,
        ("reviewed_orders", "delivered_orders"),
        Format.PERCENT,
    ),
    Measure(
        "avg_score_on_time",
        "The mean review score of orders delivered on time.",
        ratio,
        _ON_TIME_SCORES,
        Format.TWO_DECIMALS,
        Scope.ORDER,
        helper=True,
    ),
    Measure(
        "avg_score_late",
        "The mean review score of orders delivered late.",
        ratio,
        _LATE_SCORES,
        Format.TWO_DECIMALS,
        Scope.ORDER,
        helper=True,
    ),
    Measure(
        "review_gap",
        "The on-time score minus the late score. An association, not a proven cause.",
        _difference_of_means,
        (*_ON_TIME_SCORES, *_LATE_SCORES),
        Format.TWO_DECIMALS,
        Scope.ORDER,
    ),
    Measure(
        "cancellation_rate",
        "The share of all orders, with or without lines, that were cancelled or unavailable.",
        ratio,
        ("whole_cancelled_orders", "whole_orders"),
        Format.PERCENT,
        Scope.ORDER,
    ),
)

MEASURES = {
    measure.name: measure
    for measure in (
        *REVENUE_MEASURES,
        *CUSTOMER_MEASURES,
        *SELLER_MEASURES,
        *DELIVERY_MEASURES,
    )
}
