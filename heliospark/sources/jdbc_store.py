"""Fallback store backed by a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from heliospark.folders import ScratchSpace
from heliospark.functions.times import DAY, day_of
from heliospark.operators.merge import get_latest_per_key
from heliospark.operators.shares import DaySizes
from heliospark.operators.spans import Span
from heliospark.tables import Table

_MAX_STAGING_ATTEMPTS = 3


class JdbcStore:
    """Table store for databases that support standard ``MERGE`` and double-quoted identifiers.

    Executors write to a new staging table in parallel, over at most ``connections`` connections.
    One statement then loads its rows into the target, so each write is a single transaction.

    Args:
        properties: Connection properties, such as ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return self._exists(table.name)

    def read(self, table: Table, date_range: Span | None = None) -> DataFrame:
        """Read the table in parallel, partitioned by ``site_id``. A missing table reads as empty."""
        if not self.has(table):
            return table.empty(self.spark)
        bounds_query = f'SELECT MIN("site_id") AS "low", MAX("site_id") AS "high" FROM "{table.name}"'
        lower_bound, upper_bound = self._reader().load(query=bounds_query).first()
        if lower_bound is None:
            return table.empty(self.spark)
        stored_df = self._reader().load(
            dbtable=_build_recent_rows_query(table, date_range),
            pushDownPredicate=False,
            partitionColumn="site_id",
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self._connections,
        )
        rows = table.conform(stored_df)
        return (
            rows
            if date_range is None
            else rows.where(date_range.holds(day_of(table.dated_by)))
        )

    def loaded_between(self, table: Table, stamps: Span) -> DataFrame:
        """Read the rows of an append-only table whose load timestamp is within ``stamps``."""
        date_range = stamps.days() if table.dated_by == table.stamp else None
        return self.read(table, date_range).where(stamps.holds(table.stamp))

    def replace(
        self, table: Table, rows: DataFrame, sizes: DaySizes | None = None
    ) -> None:
        """Drop the table, recreate it with its declared schema and load ``rows``."""
        self._fill(table.name, table.conform(rows))
        if table.key or table.stamp:
            index_type, index_cols = (
                ("UNIQUE INDEX", table.key) if table.key else ("INDEX", [table.stamp])
            )
            columns = ", ".join(f'"{name}"' for name in index_cols)
            self._execute(
                f'CREATE {index_type} "{table.name}_index" ON "{table.name}" ({columns})'
            )

    def append(
        self,
        table: Table,
        rows: DataFrame,
        batch: str | None = None,
        stamps: Span | None = None,
        sizes: DaySizes | None = None,
    ) -> None:
        """Append ``rows`` atomically. The optional arguments are not needed for a database."""
        columns = ", ".join(f'"{name}"' for name in table.columns)
        insert_sql = f'INSERT INTO "{table.name}" ({columns}) SELECT {columns}'
        self._deliver(table, rows, lambda work: f'{insert_sql} FROM "{work}"')

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Merge ``rows`` into a keyed table."""
        self._deliver(
            table,
            get_latest_per_key(rows, table),
            partial(_build_merge_statement, table),
        )

    def _deliver(
        self, table: Table, rows: DataFrame, build_statement: Callable[[str], str]
    ) -> None:
        if not self.has(table):
            self.replace(table, table.empty(self.spark))
        staging_table = f"incoming_{uuid.uuid4().hex}"
        try:
            self._fill(staging_table, table.conform(rows))
            self._execute(build_statement(staging_table))
        finally:
            if self._exists(staging_table):
                self._execute(f'DROP TABLE "{staging_table}"')

    def _fill(self, table_name: str, rows: DataFrame) -> None:
        """Overwrite ``table_name`` with ``rows`` and verify the row count.

        If an executor is lost after a task commits, the task is retried and writes duplicate
        rows, so the table is rewritten if the counts do not match.
        """
        with ScratchSpace(self.spark) as scratch:
            # Materialize first so the connection limit does not cap the computation's parallelism.
            materialized_df = scratch.save(rows)
            writer = materialized_df.write.options(
                numPartitions=self._connections, batchsize=10_000
            )
            for _ in range(_MAX_STAGING_ATTEMPTS):
                writer.jdbc(self._url, f'"{table_name}"', "overwrite", self._properties)
                (written_count,) = (
                    self._reader()
                    .load(query=f'SELECT COUNT(*) "n" FROM "{table_name}"')
                    .first()
                )
                if written_count == materialized_df.count():
                    return
        raise OSError(f"{table_name} does not hold the rows that were written to it")

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(
            url=self._url, **self._properties
        )
        return reader.options(preferTimestampNTZ=True, fetchsize=10_000)

    def _exists(self, table_name: str) -> bool:
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), table_name, None
            )
            with closing(result_set):
                return result_set.next()

    def _execute(self, sql: str) -> None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            yield connection


def _build_recent_rows_query(table: Table, date_range: Span | None) -> str:
    """Build a ``dbtable`` expression for rows from the day before ``date_range`` onward.

    Exact filtering is left to Spark. With some databases, Spark shifts written timestamps by the
    JVM time zone but does not shift those in pushed-down predicates.
    """
    if date_range is None or date_range.first in (None, date.min):
        return f'"{table.name}"'
    lower_bound = f"'{date_range.first - DAY} 00:00:00'"
    return f'(SELECT * FROM "{table.name}" WHERE "{table.dated_by}" >= {lower_bound}) recent'


def _build_merge_statement(table: Table, work: str) -> str:
    merge_condition = " AND ".join(f't."{name}" = s."{name}"' for name in table.key)
    is_not_older = "1 = 1"
    for name in reversed(table.version):
        target_col = f't."{name}"'
        source_col = f's."{name}"'
        is_not_older = (
            f"({target_col} IS NULL OR {source_col} > {target_col} "
            f"OR {source_col} = {target_col} AND {is_not_older})"
        )
    updates = ", ".join(f'"{name}" = s."{name}"' for name in table.values)
    columns = ", ".join(f'"{name}"' for name in table.columns)
    values = ", ".join(f's."{name}"' for name in table.columns)
    return (
        f'MERGE INTO "{table.name}" t USING "{work}" s ON {merge_condition} '
        f"WHEN MATCHED AND {is_not_older} THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({columns}) VALUES ({values})"
    )
