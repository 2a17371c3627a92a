"""Write-audit-publish storage for Parquet tables, with atomic multi-table commits.

Overwriting a table in place destroys the old version before the new one is complete or validated,
and cannot be done while reading from it. Each write therefore goes to a new directory and becomes
visible only when the area's next manifest references it::

    <area>/<table>/_writes/<id>/part-*.parquet
    <area>/_manifests/00000007.json

Parquet readers ignore directories that start with an underscore, so reading a table's root
directory finds no data instead of mixing all its versions.

An interrupted job or failed audit leaves the published tables unchanged. Files are never deleted:
:meth:`TableArea.unused_folders` lists what a retention policy may expire.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.concurrency import JobPool
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.lazy import LazyTables, Tables

Audit = Callable[[DataFrame], None]

WRITES_DIR = "_writes"

# Tables consist largely of IDs, which the default Parquet codec does not compress.
CODEC = "zstd"


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: schema, partition column and data directories, one per write or partition."""

    schema: dict
    partition_column: str | None
    folders: list[str]

    @property
    def is_in_pieces(self) -> bool:
        """Whether any partition, or the table if unpartitioned, spans multiple directories."""
        return len({folder.partition("=")[2] for folder in self.folders}) < len(
            self.folders
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table's data directories under ``path`` in a single scan."""
        schema = StructType.fromJson(self.schema)
        # A table's partitions can be spread across different write directories.
        reader = spark.read.schema(schema).options(
            basePath=path, ignoreInvalidPartitionPaths=True
        )
        df = reader.parquet(*(f"{path}/{folder}" for folder in self.folders))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))


@dataclass(frozen=True)
class Manifest:
    """Snapshot of an area's tables at version ``number``, with the run that committed it."""

    number: int = 0
    run_id: str | None = None
    tables: dict[str, StoredTable] = field(default_factory=dict)

    def read(self, spark: SparkSession, root: str) -> Tables:
        """Lazily read this manifest's tables from the area at ``root``."""
        entries = self.tables.items()
        return LazyTables(
            {
                name: partial(table.read, spark, f"{root}/{name}")
                for name, table in entries
            }
        )


class TableArea:
    """A directory of named tables, created on the first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)

    def area(self, name: str) -> TableArea:
        """Return the area in the subdirectory ``name``."""
        return TableArea(self.spark, f"{self.root}/{name}")

    def tables(self) -> Tables:
        """Return a snapshot of the published tables, unaffected by later updates."""
        return self._manifest().read(self.spark, self.root)

    def published_by(self, run_id: str | None) -> bool:
        """Return whether ``run_id`` committed the latest update, so that a retry can skip it."""
        return run_id is not None and self._manifest().run_id == run_id

    def update(self, run_id: str | None = None) -> AbstractContextManager[Update]:
        """Open a transaction that commits atomically on exit, unless the block or a write fails.

        Raises:
            FileExistsError: A concurrent job committed first. Nothing was published.
        """
        return self._update_from(self._manifest(), run_id)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a single table with ``df`` and return the stored result."""
        with self.update() as update:
            update.replace(name, df)
        return update.read(name)

    def compact(self) -> list[str]:
        """Compact tables fragmented by appends and return their names.

        The latest run ID is preserved, so a stream does not reprocess its last batch.
        """
        manifest = self._manifest()
        fragmented_names = [
            name for name, table in manifest.tables.items() if table.is_in_pieces
        ]
        with self._update_from(manifest, manifest.run_id) as update:
            for name in fragmented_names:
                df = update.previous[name].hint("rebalance")
                update.replace(name, df, manifest.tables[name].partition_column)
        return fragmented_names

    def folders(self, name: str) -> list[str]:
        """List a table's current data directories, for use by external Parquet readers."""
        return [
            f"{self.root}/{name}/{folder}"
            for folder in self._manifest().tables[name].folders
        ]

    def unused_folders(self, name: str) -> list[str]:
        """List a table's superseded, uncommitted or in-progress write directories."""
        active_ids = {
            folder.split("/")[1] for folder in self._manifest().tables[name].folders
        }
        path = f"{self.root}/{name}/{WRITES_DIR}"
        return [
            f"{path}/{entry}"
            for entry in self.files.names_in(path)
            if entry not in active_ids
        ]

    @contextmanager
    def _update_from(
        self, base_manifest: Manifest, run_id: str | None
    ) -> Iterator[Update]:
        with JobPool(self.spark) as pool:
            update = Update(self, base_manifest, pool)
            yield update
        new_manifest = Manifest(base_manifest.number + 1, run_id, update.wait())
        if new_manifest.tables != base_manifest.tables:
            path = f"{self.root}/_manifests/{new_manifest.number:08d}.json"
            self.files.create_text(path, json.dumps(asdict(new_manifest)))

    def _manifest(self) -> Manifest:
        manifest_dir = f"{self.root}/_manifests"
        file_names = [
            name for name in self.files.names_in(manifest_dir) if name.endswith(".json")
        ]
        if not file_names:
            return Manifest()
        latest = json.loads(self.files.read_text(f"{manifest_dir}/{max(file_names)}"))
        tables = {
            name: StoredTable(**table) for name, table in latest["tables"].items()
        }
        return Manifest(latest["number"], latest["run_id"], tables)


class Update:
    """A transaction on an area's tables. Writes run concurrently, at most one per table.

    Attributes:
        previous: Snapshot of the tables at the start of the update. Changes derived from it can
            never silently overwrite those of a concurrent job.
    """

    def __init__(self, area: TableArea, base_manifest: Manifest, pool: JobPool):
        self.previous = base_manifest.read(area.spark, area.root)
        self._area = area
        self._before = dict(base_manifest.tables)
        self._pool = pool
        self._writes: dict[str, Future[StoredTable]] = {}

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        audit: Audit | None = None,
        rebalance: bool = True,
    ) -> None:
        """Create or replace a table with ``df``.

        ``partition_by`` must name a string column with no null or empty values. ``audit`` receives
        the written rows and can abort the whole update by raising. If ``rebalance`` is false, rows
        are not shuffled by partition, so each task writes a file per partition value it holds.
        """
        self._start(name, lambda: df, partition_by, audit, rebalance=rebalance)

    def replace_all(self, tables: Tables) -> None:
        """Replace multiple tables, planning and writing them concurrently."""
        for name in tables:
            self._start(name, partial(tables.__getitem__, name))

    def append(
        self,
        name: str,
        df: DataFrame,
        dropped: Collection[str] = (),
        rebalance: bool = True,
    ) -> None:
        """Append ``df`` to a table, replacing any ``dropped`` partitions.

        The table is created if it does not exist. Its other files are left unchanged.
        """
        if name not in self._before:
            self.replace(name, df)
            return
        table = self._before[name]
        kept = [
            path
            for path in table.folders
            if unquote(path.rpartition("=")[2]) not in dropped
        ]
        align_schema = partial(df.to, StructType.fromJson(table.schema))
        self._start(
            name, align_schema, table.partition_column, kept=kept, rebalance=rebalance
        )

    def withdraw(self, *names: str) -> None:
        """Drop any existing versions of these tables from the manifest without deleting files."""
        for name in names:
            self._before.pop(name, None)

    def read(self, name: str) -> DataFrame:
        """Read a table with this update's changes applied, waiting for any pending write to it."""
        table = (
            self._writes[name].result() if name in self._writes else self._before[name]
        )
        return table.read(self._area.spark, f"{self._area.root}/{name}")

    def tables(self) -> Tables:
        """Return all tables with this update's changes applied, for cross-table checks."""
        return LazyTables(
            {name: partial(self.read, name) for name in self._before | self._writes}
        )

    def wait(self) -> dict[str, StoredTable]:
        """Wait for all writes and return the table metadata to commit, or raise the first error."""
        return self._before | {
            name: future.result() for name, future in self._writes.items()
        }

    def _start(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        partition_by: str | None = None,
        audit: Audit | None = None,
        kept: Collection[str] = (),
        rebalance: bool = True,
    ) -> None:
        if name in self._writes:
            raise ValueError(f"{name} is written twice in one update")
        table_path = f"{self._area.root}/{name}"
        write_dir = f"{WRITES_DIR}/{uuid4()}"

        def write_table() -> StoredTable:
            df = build_df()
            if partition_by is None:
                df.write.parquet(f"{table_path}/{write_dir}", compression=CODEC)
                added = [write_dir]
            else:
                # Rebalance to write few files per partition while splitting large ones among tasks.
                output_df = df.hint("rebalance", partition_by) if rebalance else df
                writer = output_df.write.partitionBy(partition_by)
                writer.parquet(f"{table_path}/{write_dir}", compression=CODEC)
                entries = self._area.files.names_in(f"{table_path}/{write_dir}")
                added = [f"{write_dir}/{entry}" for entry in entries if "=" in entry]
            table = StoredTable(
                df.schema.toNullable().jsonValue(), partition_by, [*kept, *added]
            )
            if audit is not None:
                audit(table.read(self._area.spark, table_path))
            return table

        self._writes[name] = self._pool.submit(write_table)
