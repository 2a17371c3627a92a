"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse import build_session
from tallyhouse.plans.build import WAREHOUSE, build_warehouse
from tests.marketplace import Marketplace
from tests.messy import populate_messy_data


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session that retries a failed task once and uses a time zone far from UTC."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyhouse-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_settings = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable automatic broadcast joins so that small tables exercise shuffle and salted joins."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def shop(spark: SparkSession, tmp_path: Path) -> Marketplace:
    """Return an empty marketplace for the test to populate."""
    return Marketplace(spark, tmp_path / "input")


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path of the realistic sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def messy(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write inputs with nulls, duplicates, ties, orphaned keys and hot keys wherever possible."""
    return populate_messy_data(
        Marketplace(spark, tmp_path_factory.mktemp("messy"))
    ).save()


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write input tables that are empty except for one report selection."""
    marketplace = Marketplace(spark, tmp_path_factory.mktemp("empty"))
    marketplace.add("report_selections", 1, "2017-01-01", "2017-12-31", "lamps")
    return marketplace.save()


@pytest.fixture(scope="session")
def messy_warehouse(
    spark: SparkSession, messy: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Build a warehouse from the messy dataset and copy the report selections into it."""
    output_dir = tmp_path_factory.mktemp("built")
    build_warehouse(spark, messy, str(output_dir))
    selections_file = "report_selections.parquet"
    (output_dir / WAREHOUSE / selections_file).write_bytes(
        Path(messy, selections_file).read_bytes()
    )
    return str(output_dir / WAREHOUSE)
