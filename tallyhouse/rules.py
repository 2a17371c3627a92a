"""Business rules and constants shared by all jobs."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from tallyhouse.period import Period

# Order status values from the source system. Filters match them exactly.
DELIVERED = "delivered"
CANCELLED_STATUSES = ("canceled", "unavailable")
KNOWN_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "processing")

# Quarantine reasons used in staging for orders, order items and reviews, respectively.
DELIVERED_BEFORE_PURCHASE = "delivered_before_purchase"
NON_POSITIVE_PRICE = "non_positive_price"
SCORE_OUT_OF_RANGE = "score_out_of_range"

# Default label for products without a category, so their revenue stays in the totals.
UNCATEGORISED = "Uncategorised"

# Valid review score range (inclusive).
LOWEST_SCORE = 1
HIGHEST_SCORE = 5

# Validated percentage of delivered orders with a review. Lower coverage suggests a faulty export.
COVERAGE_BASELINE_PCT = Decimal("99.33")

# Default date ranges for the date dimension and the report.
CALENDAR = Period(date(2016, 1, 1), date(2018, 12, 31))
REPORTING_PERIOD = Period(date(2017, 1, 1), date(2018, 7, 31))

# Number of sellers in the revenue concentration metric and on the watchlist.
CONCENTRATION_SELLERS = 10
WATCHLIST_SELLERS = 20


@dataclass(frozen=True)
class Thresholds:
    """Minimum volumes below which a metric is suppressed as too noisy. Its row is kept."""

    material_revenue: int = 50_000
    seller_reviews: int = 20


THRESHOLDS = Thresholds()


def get_covering_calendar(period: Period) -> Period:
    """Return the default calendar, extended by whole years as needed to cover ``period``."""
    first_year = min(period.start.year, CALENDAR.start.year)
    last_year = max(period.end.year, CALENDAR.end.year)
    return Period(date(first_year, 1, 1), date(last_year, 12, 31))
