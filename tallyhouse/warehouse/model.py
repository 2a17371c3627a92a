"""Query layer over the star schema: orders, order lines, baskets and customers."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.concurrency import JobPool
from tallyhouse.functions.columns import sum_columns
from tallyhouse.functions.dates import month_index, in_period
from tallyhouse.functions.orders import is_delivered
from tallyhouse.operators.joins import lookup_join, salted_join, union_all
from tallyhouse.operators.merging import filter_by_keys
from tallyhouse.period import Period, to_month_index, format_month
from tallyhouse.sources.lazy import LazyTables, Tables, override_tables
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.scratch import materialise
from tallyhouse.sources.tables import TableArea
from tallyhouse.warehouse import star
from tallyhouse.warehouse.dimensions import (
    AMOUNTS,
    CUSTOMER,
    DATE,
    DIMENSIONS,
    LINE_COLUMNS,
    ORDER_COLUMNS,
    REVIEW_TOTALS,
    Dimension,
)
from tallyhouse.warehouse.reviews import review_bundles, aggregate_reviews_by_order
from tallyhouse.warehouse.short_keys import with_short_keys
from tallyhouse.warehouse.staging import build_staging_tables


class Warehouse:
    """The seven star schema tables and the datasets derived from them.

    Each dataset method takes a period, or ``None`` for all history, and the ``attributes`` to
    return in addition to ``ORDER_COLUMNS``: any dimension column, plus ``REVIEW_TOTALS`` for orders
    and baskets. Only the required tables are joined. Rows whose product or seller is missing from
    its dimension are kept with null attributes.
    """

    def __init__(self, spark: SparkSession, tables: Tables):
        self.spark = spark
        self.tables = tables

    @cached_property
    def calendar(self) -> Period:
        """The range of the date dimension. Monthly trends exclude orders outside it."""
        return Period(
            *self.tables["dim_date"].agg(F.min("date"), F.max("date")).first()
        )

    @cached_property
    def purchases(self) -> Period | None:
        """The purchase date range across all order statuses, or ``None`` if there are no orders."""
        min_date, max_date = (
            self.tables["fact_orders"].agg(F.min(DATE.key), F.max(DATE.key)).first()
        )
        return min_date and Period(min_date, max_date)

    def order_days(self, period: Period | None = None) -> DataFrame:
        """Return the period's order ids and purchase dates without a join. May be a superset."""
        return self._fact("fact_orders", period).select("order_id", "purchase_date")

    def review_bundles(self, period: Period | None) -> DataFrame:
        """Return the reviews of the period's orders, pre-aggregated for attribution to sellers."""
        return review_bundles(
            self.tables["fact_reviews"], period and self.order_days(period)
        )

    def dimension(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Select a dimension's key and the given attributes, aliased to their output names."""
        stored_names = {name: column for column, name in dimension.renamed.items()}
        columns = (
            f"{stored_names.get(name, name)} AS {name}"
            for name in (dimension.key, *attributes)
        )
        return self.tables[dimension.table].selectExpr(*columns)

    def describe(self, df: DataFrame, attributes: Collection[str]) -> DataFrame:
        """Add the missing ``attributes`` from each dimension whose join key is in ``df``."""
        existing_columns = df.columns
        missing = set(attributes).difference(existing_columns)
        for dimension in DIMENSIONS:
            lookup_columns = [name for name in dimension.attributes if name in missing]
            if lookup_columns and dimension.key in existing_columns:
                df = lookup_join(
                    df, self.dimension(dimension, *lookup_columns), dimension.key
                )
        return df

    def orders(self, period: Period | None = None, *attributes: str) -> DataFrame:
        """Return one row per order of any status. Any ``AMOUNTS`` are null if it has no lines."""
        orders = self._with_totals(
            self._fact("fact_orders", period), period, attributes
        )
        return _select_order_columns(self.describe(orders, attributes), attributes)

    def lines(self, period: Period | None = None, *attributes: str) -> DataFrame:
        """Return the order line ``AMOUNTS`` for orders of any status.

        An order's lines with identical attributes may be combined, so sum ``units`` to count them.
        """
        if set(attributes).isdisjoint(LINE_COLUMNS) and self._sums_by_order(period):
            return self.baskets(period, *attributes)
        return _select_order_columns(
            self.described_lines(period, *attributes), [*attributes, *AMOUNTS]
        )

    def baskets(self, period: Period | None = None, *attributes: str) -> DataFrame:
        """Aggregate the ``AMOUNTS`` by order and the requested product and seller columns.

        For each combination of those columns, the row count equals the distinct order count.
        """
        group_columns = [name for name in LINE_COLUMNS if name in attributes]
        if not group_columns and self._sums_by_order(period):
            return self.orders(period, *attributes, *AMOUNTS).filter(
                "units IS NOT NULL"
            )
        lines = self.described_lines(period, *group_columns)
        return self.to_baskets(lines, group_columns, period, *attributes)

    def delivered_orders(
        self, period: Period | None = None, *attributes: str
    ) -> DataFrame:
        """Return the :meth:`orders` that were delivered."""
        return self.orders(period, *attributes).filter(is_delivered())

    def sold_lines(self, period: Period | None = None, *attributes: str) -> DataFrame:
        """Return the :meth:`lines` of delivered orders, which count as revenue."""
        return self.lines(period, *attributes).filter(is_delivered())

    def sold_baskets(self, period: Period | None = None, *attributes: str) -> DataFrame:
        """Return the :meth:`baskets` of delivered orders, which count as revenue."""
        return self.baskets(period, *attributes).filter(is_delivered())

    def order_count(self, period: Period | None) -> Column:
        """Count the orders in :meth:`lines` queried without attributes. Costs nothing if pruned."""
        return (
            F.count("*")
            if self._sums_by_order(period)
            else F.count_distinct("order_id")
        )

    def has_order_amounts(self, period: Period | None) -> bool:
        """Return whether the period's orders already have pre-aggregated ``AMOUNTS``."""
        return set(AMOUNTS).issubset(self._fact("fact_orders", period).columns)

    def persons(
        self, period: Period | None, totals: Mapping[str, str], *attributes: str
    ) -> DataFrame:
        """Aggregate delivered orders by unique customer, using the SQL aggregates in ``totals``.

        Customer attributes are returned; other attributes are only inputs to the aggregates.
        """
        customer_attributes = [
            name for name in attributes if name in CUSTOMER.attributes
        ]
        return (
            self.delivered_orders(
                period,
                *(name for name in attributes if name not in customer_attributes),
            )
            .groupBy(CUSTOMER.key)
            .agg(
                *(F.expr(f"{agg_expr} AS {name}") for name, agg_expr in totals.items())
            )
            .join(self.dimension(CUSTOMER, *customer_attributes), CUSTOMER.key)
        )

    def described_lines(self, period: Period | None, *attributes: str) -> DataFrame:
        """Return individual lines with product and seller attributes, before the join to orders.

        The result includes all lines in the period, but may also include lines outside it.
        """
        return self.describe(
            _with_amounts(self._fact("fact_order_items", period)), attributes
        )

    def to_baskets(
        self,
        lines: DataFrame,
        group_columns: Sequence[str],
        period: Period | None,
        *attributes: str,
    ) -> DataFrame:
        """Sum :meth:`described_lines` by order and ``group_columns``, and add the order columns."""
        order_attributes = [name for name in attributes if name not in LINE_COLUMNS]
        keys = _select_order_columns(lines, [*group_columns, *order_attributes]).columns
        baskets = self.describe(
            lines.groupBy(*keys).agg(*sum_columns(*AMOUNTS)), order_attributes
        )
        if not set(attributes).isdisjoint(REVIEW_TOTALS):
            baskets = lookup_join(
                baskets,
                aggregate_reviews_by_order(self.tables["fact_reviews"]),
                "order_id",
            )
        return baskets

    def only_orders(self, wanted: DataFrame, scratch_dir: str) -> Warehouse:
        """Filter the fact tables to the ``wanted`` orders. A small set needs a scan but no shuffle.

        Use for order-level queries, not customer-level ones. ``scratch_dir`` holds temporary data.
        """
        facts = {
            name: filter_by_keys(self.tables[name], wanted, ["order_id"])
            for name in star.FACTS
        }
        return Warehouse(self.spark, override_tables(self.tables, **facts))

    def with_short_keys(self, *output_columns: str) -> Warehouse:
        """Return this stored warehouse with hashed order and customer ids.

        Ids in ``output_columns`` are unchanged. The extra id scan pays off over many queries.
        """
        return Warehouse(self.spark, with_short_keys(self.tables, output_columns))

    def prejoined(
        self,
        scratch_dir: str,
        period: Period,
        order_attributes: Collection[str],
        line_attributes: Collection[str],
    ) -> Warehouse:
        """Return a warehouse with the period's facts and attributes written to ``scratch_dir``.

        Orders also include their amounts and review totals, so a job with many queries runs each
        join only once. Queries that extend beyond the period, or need other product or seller
        columns, fall back to the source fact tables.
        """
        with JobPool(self.spark) as pool:
            lines_future = pool.submit(
                materialise, self.lines(period, *line_attributes), scratch_dir
            )
            orders = self.orders(period, *order_attributes, *AMOUNTS, *REVIEW_TOTALS)
            orders = materialise(orders, scratch_dir)
            bundles = materialise(
                review_bundles(self.tables["fact_reviews"], orders), scratch_dir
            )
            calendar = self.calendar
        warehouse = _PrejoinedWarehouse(
            self, period, orders, lines_future.result(), bundles
        )
        warehouse.calendar = calendar
        return warehouse

    def _sums_by_order(self, period: Period | None) -> bool:
        """Return whether to read order amounts from :meth:`orders` rather than from lines."""
        return self.has_order_amounts(period)

    def _fact(self, name: str, period: Period | None) -> DataFrame:
        df = self.tables[name]
        if period is not None and star.PURCHASE_MONTH in df.columns:
            start_month, end_month = (
                format_month(to_month_index(day)) for day in (period.start, period.end)
            )
            df = df.filter(F.col(star.PURCHASE_MONTH).between(start_month, end_month))
        return _filter_by_purchase_period(df, period)

    def _with_totals(
        self, orders: DataFrame, period: Period | None, attributes: Collection[str]
    ) -> DataFrame:
        """Add the requested line and review totals, aggregating before the join to limit skew."""
        missing = set(attributes).difference(orders.columns)
        if missing.intersection(AMOUNTS):
            amounts = (
                self.described_lines(period)
                .groupBy("order_id")
                .agg(*sum_columns(*AMOUNTS))
            )
            orders = orders.join(amounts, "order_id", "left")
        if missing.intersection(REVIEW_TOTALS):
            orders = orders.join(
                aggregate_reviews_by_order(self.tables["fact_reviews"]),
                "order_id",
                "left",
            )
        return orders


class _PrejoinedWarehouse(Warehouse):
    """A warehouse that reads from prejoined facts whenever they cover the query period."""

    def __init__(
        self,
        source: Warehouse,
        span: Period,
        orders: DataFrame,
        lines: DataFrame,
        bundles: DataFrame,
    ):
        super().__init__(source.spark, source.tables)
        self._source = source
        self._span = span
        self._bundles = bundles
        self._copies = {"fact_orders": orders, "fact_order_items": lines}

    def review_bundles(self, period: Period | None) -> DataFrame:
        return self._bundles if self._covers(period) else super().review_bundles(period)

    def lines(self, period: Period | None = None, *attributes: str) -> DataFrame:
        """Return lines. If the period starts before the prejoined span, join only that part."""
        span_start = self._span.start
        if (
            period is None
            or not period.start < span_start <= period.end <= self._span.end
        ):
            return super().lines(period, *attributes)
        earlier_lines = super().lines(
            Period(period.start, span_start - timedelta(days=1)), *attributes
        )
        return union_all(
            [super().lines(Period(span_start, period.end), *attributes), earlier_lines]
        )

    def described_lines(self, period: Period | None, *attributes: str) -> DataFrame:
        """Use the prejoined lines if they have the requested line columns, otherwise the source."""
        lines = super().described_lines(period, *attributes)
        line_attributes = set(attributes).intersection(LINE_COLUMNS)
        if line_attributes and line_attributes.issubset(lines.columns):
            return lines
        return self._source.described_lines(period, *attributes)

    def _fact(self, name: str, period: Period | None) -> DataFrame:
        if self._covers(period):
            return _filter_by_purchase_period(self._copies[name], period)
        return super()._fact(name, period)

    def _covers(self, period: Period | None) -> bool:
        return period is not None and self._span.overlap(period) == period


class LiveWarehouse(Warehouse):
    """An unmaterialised warehouse whose queries run directly against the staging tables.

    It returns the same rows as a stored warehouse. The order line fact and customer dimension
    would be recomputed for every query, so it bypasses them wherever that saves a join.
    """

    def __init__(
        self, spark: SparkSession, staged: Tables, calendar: Period = rules.CALENDAR
    ):
        super().__init__(spark, star.build_star_schema(spark, staged, calendar))
        self.staged = staged
        self.calendar = calendar

    def order_days(self, period: Period | None = None) -> DataFrame:
        """Return staged order ids and purchase dates, including orders without a customer."""
        return (
            self.staged["orders"]
            .filter(in_period(period))
            .select("order_id", "purchase_date")
        )

    def only_orders(self, wanted: DataFrame, scratch_dir: str) -> Warehouse:
        """Filter the staging tables to the ``wanted`` orders, so that no others are joined."""
        orders = materialise(
            filter_by_keys(self.staged["orders"], wanted, ["order_id"]), scratch_dir
        )
        join_keys = {
            "order_items": "order_id",
            "reviews": "order_id",
            "customers": "customer_id",
        }

        def filter_table(name: str) -> DataFrame:
            table = self.staged[name]
            return (
                filter_by_keys(table, orders, [join_keys[name]])
                if name in join_keys
                else table
            )

        staged = LazyTables({name: partial(filter_table, name) for name in self.staged})
        return LiveWarehouse(
            self.spark, override_tables(staged, orders=orders), self.calendar
        )

    def prejoined(
        self,
        scratch_dir: str,
        period: Period,
        order_attributes: Collection[str],
        line_attributes: Collection[str],
    ) -> Warehouse:
        """Materialise orders and customers once, then join the lines to the materialised orders.

        Unless requested as attributes, order and customer ids are hashed and product ids are
        dropped.
        """
        attributes = [*order_attributes, *line_attributes]
        source, items = self._with_orders_written(scratch_dir, attributes)
        with JobPool(self.spark) as pool:
            bundles_future = pool.submit(
                materialise, source.review_bundles(period), scratch_dir
            )
            orders = source.orders(period, *attributes, *AMOUNTS, *REVIEW_TOTALS)
            orders = materialise(orders, scratch_dir)
            # Join products and sellers first, while the lines still have few columns.
            enriched_lines = source.describe(_with_amounts(items), line_attributes)
            lines = salted_join(
                enriched_lines, orders.drop(*AMOUNTS), "order_id", counted=items
            )
            lines = materialise(
                _select_order_columns(lines, [*line_attributes, "seller_id", *AMOUNTS]),
                scratch_dir,
            )
        warehouse = _PrejoinedWarehouse(
            source, period, orders, lines, bundles_future.result()
        )
        warehouse.calendar = self.calendar
        return warehouse

    def orders(self, period: Period | None = None, *attributes: str) -> DataFrame:
        """Join on order, customer, then unique customer id, so each key can be pruned after use."""
        period_orders = _filter_by_purchase_period(self.staged["orders"], period)
        orders = self._with_totals(period_orders, period, attributes)
        orders = star.with_customers(
            orders, self.staged["customers"], counted=period_orders
        )
        if customer_attributes := [
            name for name in CUSTOMER.attributes if name in attributes
        ]:
            orders = self._with_person(orders, customer_attributes)
        return _select_order_columns(self.describe(orders, attributes), attributes)

    def lines(self, period: Period | None = None, *attributes: str) -> DataFrame:
        """Join staged lines to orders, pre-aggregating if no line columns are requested."""
        if set(attributes).isdisjoint(LINE_COLUMNS):
            return self.baskets(period, *attributes)
        orders = self.orders(period, *attributes)
        lines = salted_join(self.described_lines(period), orders, "order_id")
        return _select_order_columns(
            self.describe(lines, attributes), [*attributes, *AMOUNTS]
        )

    def persons(
        self, period: Period | None, totals: Mapping[str, str], *attributes: str
    ) -> DataFrame:
        """Compute each unique customer's attributes and totals in a single aggregation."""
        orders = self._with_totals(
            self.staged["orders"], period, attributes
        ).withColumns(
            {
                "month": month_index("purchase_date"),
                "counted": is_delivered() & in_period(period),
            }
        )
        aggregates = [
            f"{agg_expr} FILTER (WHERE counted) AS {name}"
            for name, agg_expr in totals.items()
        ]
        aggregates.append("any(counted) AS counted")
        customer_attributes = [
            name for name in attributes if name in CUSTOMER.attributes
        ]
        customers = self._per_person(orders, *aggregates)
        return customers.filter("counted").select(
            CUSTOMER.key, *totals, *customer_attributes
        )

    def described_lines(self, period: Period | None, *attributes: str) -> DataFrame:
        """Return all staged lines with their attributes. They have no date column to filter on."""
        return self.describe(_with_amounts(self.staged["order_items"]), attributes)

    def to_baskets(
        self,
        lines: DataFrame,
        group_columns: Sequence[str],
        period: Period | None,
        *attributes: str,
    ) -> DataFrame:
        """Aggregate the lines, then join them to their orders."""
        baskets = lines.groupBy("order_id", *group_columns).agg(*sum_columns(*AMOUNTS))
        return lookup_join(
            baskets, self.orders(period, *attributes), "order_id", "inner"
        )

    def _sums_by_order(self, period: Period | None) -> bool:
        return True

    def _with_orders_written(
        self, scratch_dir: str, output_columns: Collection[str]
    ) -> tuple[Warehouse, DataFrame]:
        """Materialise orders and customers; return a warehouse and staged lines with hashed ids."""
        customer_orders = star.with_customers(
            self.staged["orders"], self.staged["customers"]
        )
        customer_orders = materialise(
            _select_order_columns(
                customer_orders, [*CUSTOMER.attributes, *output_columns]
            ),
            scratch_dir,
        )
        base_tables = override_tables(
            self.tables,
            fact_orders=customer_orders.drop(*CUSTOMER.attributes),
            fact_order_items=self.staged["order_items"],
            dim_customer=materialise(
                star.build_customer_dimension(customer_orders), scratch_dir
            ),
        )
        base_tables = with_short_keys(base_tables, output_columns, star.FACTS)
        orders = base_tables["fact_orders"]
        items = base_tables["fact_order_items"]
        amounts = _with_amounts(items).groupBy("order_id").agg(*sum_columns(*AMOUNTS))
        tables = override_tables(
            base_tables,
            fact_orders=orders.join(amounts, "order_id", "left"),
            fact_order_items=star.fact_order_items(items, orders),
        )
        return Warehouse(self.spark, tables), items

    def _per_person(self, orders: DataFrame, *aggregates: str) -> DataFrame:
        customers = star.dim_customer(
            orders, self.staged["customers"], *map(F.expr, aggregates)
        )
        return customers.withColumnsRenamed(dict(CUSTOMER.renamed))

    def _with_person(self, orders: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Look up attributes for the few repeat customers; derive the rest from their one order."""
        repeat_customers = (
            self._per_person(self.staged["orders"], "count(*) > 1 AS is_regular")
            .filter("is_regular")
            .select(CUSTOMER.key, F.struct(*attributes).alias("regular"))
        )
        return lookup_join(orders, repeat_customers, CUSTOMER.key).withColumns(
            {
                name: F.expr(
                    f"if(regular IS NULL, {star.SINGLE_ORDER_CUSTOMER_EXPRS[name]}, regular.{name})"
                )
                for name in attributes
            }
        )


def open_warehouse(
    spark: SparkSession, data_dir: str, covering: Period = rules.CALENDAR
) -> Warehouse:
    """Open the warehouse stored in ``data_dir``, or else a virtual one over its raw tables.

    A stored warehouse keeps the calendar it was built with; a virtual one's includes ``covering``.
    """
    stored_tables = TableArea(spark, data_dir).tables()
    missing = [name for name in star.TABLES if name not in stored_tables]
    if not missing:
        return Warehouse(spark, stored_tables)
    if len(missing) < len(star.TABLES):
        raise FileNotFoundError(
            f"the warehouse in {data_dir} lacks {', '.join(missing)}"
        )
    return LiveWarehouse(
        spark,
        build_staging_tables(read_raw(spark, data_dir)),
        rules.get_covering_calendar(covering),
    )


def _filter_by_purchase_period(df: DataFrame, period: Period | None) -> DataFrame:
    """Filter to rows purchased in the period and add a ``month`` index column."""
    return df.filter(in_period(period)).withColumn(
        "month", month_index("purchase_date")
    )


def _with_amounts(lines: DataFrame) -> DataFrame:
    """Rename price and freight to their ``AMOUNTS`` names and set ``units`` to 1 for each line."""
    renamed = lines.withColumnsRenamed({"price": "revenue", "freight_value": "freight"})
    return renamed.withColumn("units", F.expr("1L"))


def _select_order_columns(df: DataFrame, attributes: Collection[str]) -> DataFrame:
    """Select the order columns and requested attributes that exist in ``df``."""
    selected_columns = {*ORDER_COLUMNS, *attributes}
    return df.selectExpr(*(name for name in df.columns if name in selected_columns))
