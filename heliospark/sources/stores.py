"""The two independent stores that every load writes to: the warehouse and the fallback."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from heliospark.folders import Location, new_folder_path
from heliospark.operators.shares import DaySizes
from heliospark.operators.snapshots import filter_new_snapshots
from heliospark.operators.spans import Span
from heliospark.session import run_concurrently
from heliospark.sources.parquet_store import ParquetStore
from heliospark.tables import FALLBACK, WAREHOUSE, Table


class Store(Protocol):
    """The storage interface used by loads; see ``ParquetStore`` and ``JdbcStore``."""

    def has(self, table: Table) -> bool: ...

    def read(self, table: Table, days: Span | None = None) -> DataFrame: ...

    def loaded_between(self, table: Table, stamps: Span) -> DataFrame: ...

    def replace(
        self, table: Table, rows: DataFrame, sizes: DaySizes | None = None
    ) -> None: ...

    def append(
        self,
        table: Table,
        rows: DataFrame,
        batch: str | None = None,
        stamps: Span | None = None,
        sizes: DaySizes | None = None,
    ) -> None: ...

    def upsert(self, table: Table, rows: DataFrame) -> None: ...


@dataclass(frozen=True)
class Stores:
    """The warehouse, which reports and models read, and a fallback that survives its failure.

    The warehouse holds the production log, both forecast histories, the combined weather and the
    quarantine. The fallback holds the two current-state tables and copies of the forecasts.
    """

    warehouse: ParquetStore
    fallback: Store

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        fallback: Store | None = None,
        warehouse: ParquetStore | None = None,
    ) -> Stores:
        """Use the given stores, defaulting to ``<root>/warehouse`` and ``<root>/fallback``."""
        warehouse = warehouse or ParquetStore(spark, f"{root}/{WAREHOUSE}")
        return cls(warehouse, fallback or ParquetStore(spark, f"{root}/{FALLBACK}"))

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def by_name(self) -> dict[str, Store]:
        return {WAREHOUSE: self.warehouse, FALLBACK: self.fallback}

    def home_of(self, table: Table) -> Store:
        return self.by_name()[table.home]

    def read(self, table: Table) -> DataFrame:
        return self.home_of(table).read(table)

    def import_tables(self, folder: str, *tables: Table) -> Stores:
        """Initialize each of ``tables`` by copying the table of the same name from ``folder``."""

        def copy_table(table: Table) -> None:
            rows = table.read(self.spark, folder)
            sizes = DaySizes.of(rows, table) if table.dated_by else None
            self.home_of(table).replace(table, rows, sizes)

        run_concurrently(self.spark, [partial(copy_table, table) for table in tables])
        return self


@dataclass(frozen=True)
class StoredTables:
    """Reads a report's input tables from ``store``, or from ``folder`` if they are missing there."""

    spark: SparkSession
    store: Store
    folder: str | None = None

    def read(self, table: Table, days: Span | None = None) -> DataFrame:
        if self.store.has(table):
            return self.store.read(table, days)
        if self.folder is None:
            raise FileNotFoundError(f"the store has no table {table.name}")
        return table.read(self.spark, self.folder, days)


def append_unseen(
    store: Store,
    table: Table,
    rows: DataFrame,
    batch: str | None = None,
    stamps: Span | None = None,
    sizes: DaySizes | None = None,
) -> None:
    """Append only the rows whose load key is not already in the table.

    ``stamps`` must cover the load timestamps in ``rows``. If omitted, ``rows`` is evaluated twice.
    """
    if store.has(table):
        stamps = stamps or Span.of(rows, table.stamp)
        rows = filter_new_snapshots(
            rows, store.loaded_between(table, stamps), table.load_key
        )
    store.append(table, rows, batch, stamps, sizes)


def create_scratch_stores(spark: SparkSession) -> Stores:
    """Create empty stores in the shared scratch folder, for jobs that must not modify their input."""
    return Stores.under(spark, new_folder_path(spark, "stores"))


def open_fallback_store(
    spark: SparkSession, folder: str, required_tables: Iterable[Table]
) -> ParquetStore:
    """Open a run's fallback store read-only, building one from the tables in ``folder`` if absent."""
    root = Location(spark, folder) / FALLBACK
    if not root.exists():
        root = (
            create_scratch_stores(spark)
            .import_tables(folder, *required_tables)
            .fallback.root
        )
    return ParquetStore(spark, root.path, read_only=True)


def publish(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` (a new folder by default) and read it back."""
    spark = rows.sparkSession
    store = ParquetStore(spark, folder or new_folder_path(spark, "published"))
    table = Table(name, dict(rows.dtypes))
    store.rewrite(table, rows)
    return store.read(table)
