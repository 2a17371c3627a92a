"""Helpers for building small marketplace test datasets. All names and values are synthetic."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import Period, Warehouse, open_warehouse
from tallyhouse.sources.schemas import INPUT_SCHEMAS

# Maps each Spark SQL type to its Arrow type and a parser for string values.
TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "double": (pa.float64(), float),
    "decimal(12,2)": (pa.decimal128(12, 2), Decimal),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
}


class Line(NamedTuple):
    """An order line. ``Marketplace.order`` also accepts a plain price as shorthand."""

    price: float | str | None
    product: str = "lamp"
    seller: str = "s1"
    freight: float | str | None = None


class Marketplace:
    """Test data builder that collects rows for each input table and writes them to a directory."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self.rows: dict[str, list[tuple]] = {name: [] for name in INPUT_SCHEMAS}

    def add(self, table_name: str, *values: object) -> None:
        """Add a row with values in schema order. Omitted trailing columns default to null."""
        self.rows[table_name].append(values)

    def order(
        self,
        bought: str,
        *lines: Line | float | str | None,
        order_id: str | None = None,
        person: str | None = None,
        status: str = "delivered",
        delivered: str | None = None,
        estimated: str | None = None,
        state: str | None = "AA",
        postcode: str | None = None,
        scores: Sequence[int | None] = (),
    ) -> str:
        """Add an order with its own customer row, lines and reviews, and return the order ID."""
        order_id = order_id or f"o{len(self.rows['raw_orders']) + 1:03d}"
        customer_id = f"c-{order_id}"
        self.add(
            "raw_orders",
            order_id,
            customer_id,
            status,
            bought,
            None,
            delivered,
            estimated,
        )
        self.add(
            "raw_customers",
            customer_id,
            person or f"p-{order_id}",
            postcode,
            "Town",
            state,
        )
        for index, line in enumerate(lines, 1):
            price, product_id, seller_id, freight = (
                line if isinstance(line, Line) else Line(line)
            )
            self.add(
                "raw_order_items",
                order_id,
                index,
                product_id,
                seller_id,
                price,
                freight,
            )
        for index, score in enumerate(scores, 1):
            self.add("raw_reviews", f"r{index}-{order_id}", order_id, score)
        return order_id

    def products(self, **categories: str | None) -> None:
        """Add products from ``product_id=category`` pairs."""
        for product_id, category in categories.items():
            self.add("raw_products", product_id, category)

    def sellers(self, **states: str | None) -> None:
        """Add sellers from ``seller_id=state`` pairs."""
        for seller_id, state in states.items():
            self.add("raw_sellers", seller_id, None, None, state)

    def save(self) -> str:
        """Write each table as a single Parquet file and return the directory path."""
        for name, rows in self.rows.items():
            write_rows(name, rows, self.folder / f"{name}.parquet")
        return str(self.folder)

    def run(
        self, job: Callable[..., DataFrame], *args: object, **kwargs: object
    ) -> DataFrame:
        """Save the current rows and run a job on them."""
        return job(self.spark, self.save(), *args, **kwargs)

    def warehouse(self) -> Warehouse:
        """Save the current rows and open a warehouse over them."""
        return open_warehouse(self.spark, self.save())


def write_rows(table_name: str, rows: Sequence[tuple], path: Path) -> None:
    """Write rows to a Parquet file using the input table's declared schema."""
    schema_tokens = [
        token.rstrip(",") for token in INPUT_SCHEMAS[table_name].split() if token != ","
    ]
    fields = list(zip(schema_tokens[::2], schema_tokens[1::2]))
    columns = {}
    for (name, data_type), values in zip_longest(fields, zip_longest(*rows)):
        arrow_type, parse = TYPES[data_type]
        parsed = [
            None if value is None else parse(str(value)) for value in values or ()
        ]
        columns[name] = pa.array(parsed or [None] * len(rows), arrow_type)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def days(start_date: str, end_date: str) -> Period:
    """Create a period from two ISO date strings."""
    return Period(date.fromisoformat(start_date), date.fromisoformat(end_date))
