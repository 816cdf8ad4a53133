"""Definitions of the tables that the loads read and write: schemas, keys and partitioning.

All timestamps are wall-clock values without a time zone. Load timestamps are in UTC; reading
times, sunrise and sunset times, and dates are in the site's local time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from heliospark.folders import Location
from heliospark.operators.spans import Span
from heliospark.overwrites import PARTITION_DAY, require_complete_table

# The three subdirectories of a run's output.
LANDING = "landing"
WAREHOUSE = "warehouse"
FALLBACK = "fallback"


class TableSource(Protocol):
    """A table reader, such as a store, that can be used in place of a directory of tables."""

    def read(self, table: Table, date_range: Span | None = None) -> DataFrame: ...


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, keys and storage layout.

    Attributes:
        columns: Ordered mapping of column names to Spark types.
        key: The primary key columns used for upserts.
        version: The columns that order rows with the same key; the greatest row is kept.
        stamp: The load timestamp column of an append-only table.
        kind: The column that distinguishes append-only loads with the same site and timestamp.
        dated_by: The date or timestamp column used to partition the files by calendar day.
        measure: The main numeric column, summed for control totals.
        home: The subdirectory of a run's output that contains the table.
        exported_as: An alternative name the table may have in a directory of tables.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    stamp: str | None = None
    kind: str | None = None
    dated_by: str | None = None
    measure: str | None = None
    home: str = WAREHOUSE
    exported_as: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def load_key(self) -> list[str]:
        """The columns that identify a single load of an append-only table."""
        return [name for name in ("site_id", self.stamp, self.kind) if name]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order, cast to their declared types."""
        if df.dtypes == list(self.columns.items()):
            return df
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def find(self, spark: SparkSession, base_dir: str) -> Location:
        """Locate ``<name>.parquet`` in a directory of tables or in a run's output directory."""
        root = Location(spark, base_dir)
        name = f"{self.name}.parquet"
        if (root / name).exists():
            return root / name
        if self.exported_as and (root / f"{self.exported_as}.parquet").exists():
            return root / f"{self.exported_as}.parquet"
        return root / self.home / name if (root / self.home).exists() else root / name

    def read(
        self,
        spark: SparkSession,
        source: str | TableSource,
        date_range: Span | None = None,
    ) -> DataFrame:
        """Read the table from a directory or store, pruning partitions outside ``date_range``.

        Raises ``IncompleteTableError`` if the table is only partially overwritten.
        """
        if not isinstance(source, str):
            return source.read(self, date_range)
        location = self.find(spark, source)
        require_complete_table(location)
        df = spark.read.schema(self.ddl).parquet(location.path)
        if date_range is not None and PARTITION_DAY in df.columns:
            df = df.where(date_range.holds(PARTITION_DAY))
        return self.conform(df)


# A pull is one feed's data for one site at one timestamp; a response is the pull before decoding.
PULL_KEY = ["site_id", "as_of"]
RESPONSE_KEY = ["site_id", "feed", "as_of"]

_PULL_COLUMNS = {"site_id": "bigint", "as_of": "timestamp_ntz"}
_SNAPSHOT_COLUMNS = {"site_id": "bigint", "time_recorded": "timestamp_ntz"}
_TIMEZONE_COLUMNS = {"timezone": "string", "timezone_offset": "int"}
_SUN_TIME_COLUMNS = {"sunrise": "timestamp_ntz", "sunset": "timestamp_ntz"}

READING_LINE_COLUMNS = {"date": "string", "value": "double"}
FIVE_DAY_VALUE_COLUMNS = {
    "min_temp": "double",
    "max_temp": "double",
    "day_phrase": "string",
    "day_precip": "boolean",
    "day_precip_type": "string",
    "day_precip_intensity": "string",
}
_DAILY_VALUE_COLUMNS = {
    "weather_main": "string",
    "weather_description": "string",
    "min_temp": "double",
    "max_temp": "double",
    "cloud_pct": "int",
    "rain": "double",
    "snow": "double",
}

SITES = Table(
    "sites",
    {
        "site_id": "bigint",
        "site_name": "string",
        "timezone": "string",
        "latitude": "double",
        "longitude": "double",
        "peak_kw": "double",
        "installed_on": "date",
    },
)
SITE_LOCATIONS = Table(
    "site_locations", {"site_id": "bigint", "location_key": "string"}
)
SUBSCRIPTIONS = Table(
    "subscriptions",
    {
        "subscription_id": "bigint",
        "site_id": "bigint",
        "recipient": "string",
        "frequency": "string",
        "starts_on": "date",
        "ends_on": "date",
    },
)
PAYLOADS = Table(
    "payloads",
    {
        "site_id": "bigint",
        "feed": "string",
        "load_id": "string",
        "as_of": "timestamp_ntz",
        "status": "int",
        "body": "string",
    },
    home=LANDING,
)
# Payloads as returned by a source and stored in the archive, including the request path.
RESPONSES = Table(
    "payloads", {**PAYLOADS.columns, "request_path": "string"}, home=LANDING
)

# Staging tables: transient, with dates and times still unparsed strings.
RAW_SOLAR_ENERGY = Table(
    "raw_solar_energy", _PULL_COLUMNS | READING_LINE_COLUMNS, measure="value"
)
RAW_SOLAR_POWER = Table(
    "raw_solar_power", _PULL_COLUMNS | READING_LINE_COLUMNS, measure="value"
)
RAW_FIVE_DAY = Table(
    "raw_five_day",
    _PULL_COLUMNS | {"the_date": "string"} | FIVE_DAY_VALUE_COLUMNS,
    measure="max_temp",
)
RAW_DAILY = Table(
    "raw_daily",
    _PULL_COLUMNS
    | _TIMEZONE_COLUMNS
    | {"forecast_date": "string", "sunrise": "string", "sunset": "string"}
    | _DAILY_VALUE_COLUMNS,
    measure="max_temp",
)

# Warehouse targets.
SOLAR_PRODUCTION = Table(
    "solar_production",
    {
        "site_id": "bigint",
        "production_time": "timestamp_ntz",
        "production": "double",
        "time_inserted": "timestamp_ntz",
    },
    stamp="time_inserted",
    dated_by="production_time",
    measure="production",
)
FIVE_DAY_HISTORY = Table(
    "five_day_history",
    _SNAPSHOT_COLUMNS | {"the_date": "date"} | FIVE_DAY_VALUE_COLUMNS,
    stamp="time_recorded",
    dated_by="the_date",
    measure="max_temp",
)
DAILY_HISTORY = Table(
    "daily_history",
    _SNAPSHOT_COLUMNS
    | _TIMEZONE_COLUMNS
    | {"forecast_date": "date"}
    | _SUN_TIME_COLUMNS
    | _DAILY_VALUE_COLUMNS,
    stamp="time_recorded",
    dated_by="forecast_date",
    measure="max_temp",
)
COMBINED_WEATHER = Table(
    "combined_weather",
    {
        **FIVE_DAY_HISTORY.columns,
        "min_temp": "bigint",
        "max_temp": "bigint",
        **_SUN_TIME_COLUMNS,
        "daylight": "double",
    },
    stamp="time_recorded",
    dated_by="the_date",
    measure="max_temp",
)

# Fallback targets. Each current-state row stores the as_of of the pull that wrote it, so a
# late-arriving pull cannot overwrite a newer one. Rows imported from elsewhere have a null as_of.
SOLAR_VALUES = Table(
    "solar_values",
    {
        "site_id": "bigint",
        "date": "timestamp_ntz",
        "value": "double",
        "as_of": "timestamp_ntz",
    },
    key=("site_id", "date"),
    version=("as_of",),
    dated_by="date",
    measure="value",
    home=FALLBACK,
)
SOLAR_POWER_VALUES = Table(
    "solar_power_values",
    _SNAPSHOT_COLUMNS | {"watts": "double", "as_of": "timestamp_ntz"},
    key=("site_id", "time_recorded"),
    version=("as_of",),
    dated_by="time_recorded",
    measure="watts",
    home=FALLBACK,
)
FIVE_DAY_FALLBACK = Table(
    "five_day_fallback",
    FIVE_DAY_HISTORY.columns,
    key=("site_id", "time_recorded", "the_date"),
    dated_by="time_recorded",
    measure="max_temp",
    home=FALLBACK,
    exported_as="fallback_five_day",
)
DAILY_FALLBACK = Table(
    "daily_fallback",
    DAILY_HISTORY.columns,
    stamp="time_recorded",
    dated_by="time_recorded",
    measure="max_temp",
    home=FALLBACK,
    exported_as="fallback_daily",
)

# Quarantine table for rejected responses. Rejected staged pulls go to ``Feed.quarantine``.
REJECTED_PAYLOADS = Table(
    "refused_payloads",
    {**PAYLOADS.columns, "verdict": "string", "reason": "string"},
    stamp="as_of",
    kind="feed",
    dated_by="as_of",
)
