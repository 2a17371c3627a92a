"""Generate a small, messy marketplace dataset. All rows, including malformed text, are synthetic.

Values have low cardinality so that ties, rounding midpoints and duplicate keys are common. The data
is skewed, with one hot key each for orders, customers, sellers, products and reviews.
"""

from datetime import datetime, timedelta
from random import Random

from tests.marketplace import Marketplace

NUM_ORDERS = 700
HOT_ORDER = "o0"

STATES = [
    "AA",
    "AA",
    " aa ",
    "BB",
    "bb",
    "CC",
    "\tCC",
    "ÉÉ",
    "",
    "  ",
    None,
    *"DEFGHIJ",
]
STATUSES = [
    *["delivered"] * 18,
    "shipped",
    "canceled",
    "unavailable",
    "Delivered ",
    "cancelled",
]
CATEGORIES = [
    "luz",
    "luz",
    " luz",
    "LUZ",
    "mesa",
    "cama",
    "vazio",
    "",
    " ",
    None,
    *"tuvwx",
]
PRICES = [10, 10, 49.99, 50, 100, 200, 0.01, 0.05, 12_500, 0, -3, None]
SCORES = [1, 2, 3, 4, 5, 5, 5, 0, 6, None]
POSTCODES = ["001", "01", "002", "003", "004", "nowhere", None]
COMMENTS = [
    None,
    None,
    "",
    "it broke, sadly",
    'late "again"\n\\o/',
    "fine 🙂",
    "no reply",
]

# Boundary dates for the calendar, the reporting period and months of different lengths.
BOUNDARY_DATES = [
    "2015-12-31",
    "2016-01-01",
    "2016-02-29",
    "2016-12-01",
    "2016-12-31",
    "2017-01-01",
    "2017-02-28",
    "2017-03-31",
    "2018-05-01",
    "2018-06-30",
    "2018-07-31",
    "2018-08-01",
    "2018-12-31",
    "2019-01-02",
]

SELECTION_WINDOWS = [
    ("2017-01-01", "2018-07-31"),
    ("2017-01-01", "2018-07-31"),
    ("1900-01-01", "9999-12-31"),
    ("2015-01-01", "2015-12-31"),
    ("2019-01-01", "2019-12-31"),
    ("2017-02-01", "2017-02-28"),
    ("2017-03-31", "2017-03-29"),
    ("2018-07-31", "2017-01-01"),
    ("2017-01-15", "2018-04-30", "light"),
    ("2016-01-01", "2018-12-31", "Uncategorised", "AA"),
    ("2016-01-01", "2018-12-31", "light", "AA", "AA"),
    ("2016-01-01", "2018-12-31", None, ""),
    ("2016-01-01", "2018-12-31", None, "aa"),
    ("2016-01-01", "2018-12-31", None, None, "BB"),
    ("2016-01-01", "2018-12-31", None, None, ""),
    ("2016-01-01", "2018-12-31", "", None, None),
]


class RandomValueGenerator(Random):
    """Random generator for keys and order rows in the source exports."""

    def key(self, prefix: str, num_keys: int) -> str:
        """Return hot key 0 with 30% probability; otherwise sample uniformly from ``num_keys`` keys."""
        return f"{prefix}{0 if self.random() < 0.3 else self.randrange(num_keys)}"

    def order(self, index: int) -> tuple:
        """Generate a random order row with all seven columns."""
        regular_date = datetime(2016, 12, 1) + timedelta(days=7 * self.randrange(92))
        order_date = (
            datetime.fromisoformat(self.choice(BOUNDARY_DATES))
            if self.random() < 0.2
            else regular_date
        )
        purchased_at = order_date + timedelta(
            microseconds=self.choice([0, 43_200 * 10**6, 86_400 * 10**6 - 1])
        )
        delivered_at = purchased_at + timedelta(
            hours=self.choice([-1, 0, 12, 120, 120, 132, 240, 480, 960])
        )
        estimated_delivery = order_date + timedelta(
            days=self.choice([-1, 5, 5, 10, 20])
        )
        customer_id = (
            self.key("c", NUM_ORDERS + 30) if self.random() < 0.2 else f"c{index}"
        )
        timestamps = [
            None if self.random() < 0.1 else ts
            for ts in (purchased_at, delivered_at, estimated_delivery)
        ]
        return (
            f"o{index}",
            customer_id,
            self.choice(STATUSES),
            purchased_at,
            *timestamps,
        )


def populate_messy_data(shop: Marketplace, seed: int = 7) -> Marketplace:
    """Populate every input table with seeded random data."""
    dice = RandomValueGenerator(seed)
    for populate in (
        _add_reference_data,
        _add_orders,
        _add_order_lines,
        _add_reviews,
        _add_later_exports,
        _add_text_lines,
    ):
        populate(shop, dice)
    for selection_id, selection in enumerate(SELECTION_WINDOWS, 1):
        shop.add("report_selections", selection_id, *selection)
    _add_later_months(shop, dice)
    for rows in shop.rows.values():
        dice.shuffle(rows)
    return shop


def _add_reference_data(shop: Marketplace, dice: RandomValueGenerator) -> None:
    translations = {
        "luz": " light ",
        "mesa": "light",
        "cama": None,
        "vazio": " ",
        "t": "Total",
    }
    for category, english_name in translations.items():
        shop.add("raw_translation", category, english_name)
    for i in range(70):
        weight = dice.choice([None, 0, 250, 2_000_000_000])
        shop.add("raw_products", f"p{i}", CATEGORIES[i % len(CATEGORIES)], weight)
    for i in range(27):
        state = STATES[i % len(STATES)]
        shop.add("raw_sellers", f"s{i}", dice.choice(POSTCODES), " São  Tomé\t ", state)
    for _ in range(40):
        latitude = dice.choice([dice.uniform(-30, 0), dice.uniform(-30, 0), -120, None])
        shop.add(
            "raw_geolocation",
            dice.choice(POSTCODES[:5]),
            latitude,
            dice.uniform(-60, -30),
        )


def _add_orders(shop: Marketplace, dice: RandomValueGenerator) -> None:
    shop.add(
        "raw_orders", HOT_ORDER, "c0", "delivered", "2017-06-15", None, "2017-06-30"
    )
    for i in range(1, NUM_ORDERS):
        shop.add("raw_orders", *dice.order(i))
    for i in range(NUM_ORDERS + 15):
        address = (
            dice.choice(POSTCODES),
            dice.choice([" Town ", " ", None]),
            dice.choice(STATES),
        )
        shop.add("raw_customers", f"c{i}", dice.key("u", NUM_ORDERS), *address)


def _add_order_lines(shop: Marketplace, dice: RandomValueGenerator) -> None:
    shop.add(
        "raw_order_items", HOT_ORDER, 1, "p1", "s1", "9999999999.99", "9999999999.99"
    )
    for _ in range(3 * NUM_ORDERS):
        order_id = dice.key("o", NUM_ORDERS + 30)
        line_number = dice.randint(1, 4)
        price = dice.choice(PRICES)
        freight = dice.choice([None, 0, 2.5, -1])
        line = (
            order_id,
            line_number,
            dice.key("p", 75),
            dice.key("s", 30),
            price,
            freight,
        )
        for _ in range(dice.choice([1, 1, 1, 2])):
            shop.add("raw_order_items", *line)
        if dice.random() < 0.9:
            shop.add("raw_payments", order_id, 1, None, 1, price)


def _add_reviews(shop: Marketplace, dice: RandomValueGenerator) -> None:
    for _ in range(3 * NUM_ORDERS):
        ids = dice.key("r", 3 * NUM_ORDERS), dice.key("o", NUM_ORDERS + 30)
        created_at = dice.choice([None, "2018-01-01 23:59:59"])
        for _ in range(dice.choice([1, 1, 1, 2])):
            shop.add(
                "raw_reviews",
                *ids,
                dice.choice(SCORES),
                created_at,
                dice.choice(COMMENTS),
            )


def _add_later_exports(shop: Marketplace, dice: RandomValueGenerator) -> None:
    for week in range(5):
        exported_at = datetime(2019, 2, 4) + timedelta(weeks=week)
        for i in dice.sample(range(NUM_ORDERS - 150, NUM_ORDERS + 30), 60):
            order_update = dice.order(i)
            for _ in range(dice.choice([1, 1, 2])):
                shop.add("raw_order_updates", *order_update, exported_at)


def _add_later_months(shop: Marketplace, dice: RandomValueGenerator) -> None:
    for i in range(NUM_ORDERS - 60, NUM_ORDERS + 100):
        shop.add("later_orders", *dice.order(i))
    for i in range(NUM_ORDERS - 90, NUM_ORDERS + 90):
        shop.add(
            "later_customers", f"c{i}", dice.key("u", 99), None, "", dice.choice(STATES)
        )
    for _ in range(300):
        line = (
            f"o{dice.randrange(NUM_ORDERS - 120, NUM_ORDERS + 110)}",
            1,
            "p1",
            "s1",
            dice.choice(PRICES),
        )
        for _ in range(dice.choice([1, 1, 2])):
            shop.add("later_order_items", *line)
    for trial_id, arms in enumerate(
        [["test", "control", "TEST", None], ["test"], ["excluded"]]
    ):
        for i in range(110):
            window = dice.choice(SELECTION_WINDOWS)[:2]
            assignment = trial_id, None, *window, f"u{i}", None, dice.choice(arms)
            for _ in range(dice.choice([1, 1, 2])):
                shop.add("trial_assignments", *assignment)


def _add_text_lines(shop: Marketplace, dice: RandomValueGenerator) -> None:
    valid_id = "0123456789abcdef" * 2
    ids = [
        *[valid_id, f'"{valid_id}"'] * 12,
        valid_id.upper(),
        valid_id[1:],
        f'"{valid_id}',
    ]
    item_numbers = [
        *["1", "007", '"2"', "999999999"] * 3,
        "1234567890",
        "-1",
        "",
        " 1",
        "١",
    ]
    amounts = [
        *["9.9", "10", '"0.01"', "", '""', "-0", "-2.50"] * 3,
        "1,5",
        "1.234",
        ".5",
        "1e3",
    ]
    for line_number in range(1, 200):
        field_choices = (ids, item_numbers, ids, ids, amounts, amounts)
        line = ",".join(map(dice.choice, field_choices)) + dice.choice(
            [*["", "\r"] * 5, "\r\r", ",", " "]
        )
        for file_name in dice.choices(["a.csv", "b.csv"], k=2):
            shop.add("item_export_lines", file_name, line_number, line)
