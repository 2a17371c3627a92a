"""Replace string ids with numeric hashes for jobs that only use them to join and count.

The ids are long strings that would dominate shuffle size. An id column is replaced with its 64-bit
hash only after verifying that none of its values collide, so results cannot change.
"""

from collections.abc import Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.sieve import (
    key_hash,
    find_candidate_duplicates,
    find_duplicate_hashes,
)
from tallyhouse.sources.lazy import LazyTables, Tables
from tallyhouse.warehouse.dimensions import CUSTOMER, PRODUCT


def with_short_keys(
    tables: Tables,
    output_columns: Collection[str] = (),
    order_id_tables: Iterable[str] = ("fact_orders", "fact_reviews"),
) -> Tables:
    """Hash the order and customer ids in the warehouse tables, except those in ``output_columns``.

    Together, the tables named in ``order_id_tables`` must contain every order id.
    """
    ids = {
        "order_id": union_all(
            tables[name].select("order_id") for name in order_id_tables
        ).distinct(),
        CUSTOMER.key: tables[CUSTOMER.table].select(CUSTOMER.key),
    }
    return _hash_keys(
        tables,
        {key: values for key, values in ids.items() if key not in output_columns},
    )


def with_hashed_keys(staged: Tables) -> Tables:
    """Hash the staged unique customer ids and product ids, for a build that outputs neither.

    Order ids are not hashed, as their sort order breaks ties between a customer's same-day orders.
    """
    customer_ids = staged["customers"].select(CUSTOMER.key)
    product_ids = union_all(
        staged[name].select(PRODUCT.key) for name in ("products", "order_items")
    )
    # A hash that occurs on only one row cannot be a collision.
    candidates = find_candidate_duplicates(customer_ids, [CUSTOMER.key])
    return _hash_keys(
        staged,
        {CUSTOMER.key: candidates.distinct(), PRODUCT.key: product_ids.distinct()},
    )


def _hash_keys(tables: Tables, ids: Mapping[str, DataFrame]) -> Tables:
    """Replace each string key with its hash, unless any of its distinct ``ids`` collide."""
    hashes = {
        key: F.when(F.isnotnull(key), key_hash([key]))
        for key, values in ids.items()
        if values.dtypes == [(key, "string")]
        if find_duplicate_hashes(values, [key]).isEmpty()
    }

    def hash_table_keys(name: str) -> DataFrame:
        table = tables[name]
        return table.withColumns(
            {key: hashes[key] for key in table.columns if key in hashes}
        )

    return LazyTables({name: partial(hash_table_keys, name) for name in tables})
