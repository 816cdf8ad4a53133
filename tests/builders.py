"""Test data builders for rows, response bodies and table directories. All data is synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from heliospark.tables import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp. For a bare ``HH:MM``, the date defaults to 2024-01-01."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-01 {text}")


def january_date(day: int) -> date:
    return date(2024, 1, day)


def make_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows``, filling omitted trailing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(
    base_dir: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> str:
    """Write each table's rows to a new Parquet file in that table's directory."""
    for table, rows in rows_by_table.items():
        table_dir = base_dir / f"{table.exported_as or table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(base_dir)


def make_payload(
    site_id: int, feed: str, as_of: datetime, body: str | None, status: int | None = 200
):
    return site_id, feed, f"run_{as_of:%Y%m%d_%H}", as_of, status, body


def make_readings_body(
    readings: Iterable[tuple[object, float | None]], line_end: str = "\n"
) -> str:
    lines = (
        f"{timestamp},{'' if value is None else value}" for timestamp, value in readings
    )
    return line_end.join(["date,value", *lines]) + line_end


def five_day_element(
    day: object, low: object = 30.0, high: object = 40.0, **conditions
) -> dict:
    return {
        "Date": f"{day}T07:00:00-05:00" if isinstance(day, date) else day,
        "Temperature": {"Minimum": {"Value": low}, "Maximum": {"Value": high}},
        "Day": {"IconPhrase": "Sunny", "HasPrecipitation": False} | conditions,
    }


def make_five_day_body(*elements: dict | None) -> str:
    return json.dumps({"DailyForecasts": elements})


def daily_element(day: date, sunrise_late_by: int = 0, **fields) -> dict:
    """Build a daily forecast entry, by default with sunrise at 12:00 and sunset at 22:00 UTC."""
    midnight = int(datetime.combine(day, time(), UTC).timestamp())
    return {
        "dt": midnight + 17 * 3600,
        "sunrise": midnight + 12 * 3600 + sunrise_late_by,
        "sunset": midnight + 22 * 3600,
        "temp": {"min": 273.15, "max": 283.15},
        "weather": [{"main": "Clear", "description": "clear sky"}],
        "clouds": 10,
    } | fields


def make_daily_body(*elements: dict | None, **fields) -> str:
    timezone_fields = {"timezone": "America/New_York", "timezone_offset": -18000}
    return json.dumps(timezone_fields | {"daily": elements} | fields)


def make_quarter_hours(start: datetime, count: int) -> list[datetime]:
    return [start + timedelta(minutes=15 * step) for step in range(count)]
