"""Lazy mappings of table names to DataFrames, passed between jobs."""

from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """Mapping that builds each DataFrame on first access, so unused tables need not exist."""

    def __init__(self, builders: Mapping[str, Callable[[], DataFrame]]):
        self._builders = {name: cache(builder) for name, builder in builders.items()}

    def __getitem__(self, name: str) -> DataFrame:
        return self._builders[name]()

    def __contains__(self, name: object) -> bool:
        return name in self._builders

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def override_tables(tables: Tables, **overrides: DataFrame) -> Tables:
    """Return a lazy copy of ``tables`` with the given overrides applied."""
    builders = {name: partial(tables.get, name) for name in tables}
    return LazyTables(
        builders | {name: partial(overrides.get, name) for name in overrides}
    )
