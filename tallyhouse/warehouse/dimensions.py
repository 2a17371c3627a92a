"""Dimension definitions, their join keys to the fact tables, and the queryable columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its join ``key`` to the fact tables and the ``attributes`` it provides."""

    table: str
    key: str
    attributes: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        """The key and attribute columns available for grouping."""
        return (self.key, *self.attributes)


# Attributes derived from a customer's full order history, required by the customer measures.
CUSTOMER_HISTORY = ("first_order_date", "has_reordered")

DATE = Dimension(
    "dim_date",
    "purchase_date",
    (
        "year",
        "quarter",
        "month_number",
        "month_name",
        "year_month",
        "day_of_week",
        "is_weekend",
    ),
    {"date": "purchase_date"},
)
CUSTOMER = Dimension(
    "dim_customer",
    "customer_unique_id",
    ("customer_city", "customer_state", *CUSTOMER_HISTORY),
    {
        "most_recent_customer_city": "customer_city",
        "most_recent_customer_state": "customer_state",
    },
)
PRODUCT = Dimension(
    "dim_product",
    "product_id",
    (
        "category",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
)
SELLER = Dimension("dim_seller", "seller_id", ("seller_city", "seller_state"))

DIMENSIONS = (CUSTOMER, PRODUCT, SELLER, DATE)

# Date and customer dimensions apply at order grain, and therefore also to lines and reviews.
# Product and seller dimensions apply only at order line grain.
LINE_COLUMNS = (*PRODUCT.columns, *SELLER.columns)

# Order-level columns on every order, line and basket. ``month`` is the purchase month index.
ORDER_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "order_status",
    "purchase_date",
    "month",
    "is_late",
    "delivery_days",
)

# Order line aggregates: total price, total freight and line count.
AMOUNTS = ("revenue", "freight", "units")

# Review count and total review score per order.
REVIEW_TOTALS = ("review_rows", "score_sum")
