"""Data quality queries that run on a directory of tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from heliospark.feeds import FEEDS
from heliospark.operators.pulls import audit_pulls
from heliospark.operators.unions import union_with_label
from heliospark.quality import (
    freshness,
    outages,
    payloads,
    readings,
    reconciliation,
    sun_times,
)
from heliospark.sources.stores import create_scratch_stores
from heliospark.tables import (
    DAILY_HISTORY,
    FIVE_DAY_HISTORY,
    PAYLOADS,
    RAW_SOLAR_ENERGY,
    SITES,
    SOLAR_POWER_VALUES,
    SOLAR_PRODUCTION,
    SOLAR_VALUES,
)


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each response and write rejected ones to a quarantine table."""
    return payloads.validate_payloads(
        PAYLOADS.read(spark, data_dir), create_scratch_stores(spark).warehouse
    )


def staged_pull_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each staged pull for invalid timestamps, null keys and duplicates that would fail a load."""
    audits = {
        feed.name: audit_pulls(feed.staging.read(spark, data_dir), feed)
        for feed in FEEDS
    }
    return union_with_label("feed", audits).drop("first_filled", "last_filled")


def csv_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the value type of each readings CSV file and flag changes between loads."""
    return payloads.detect_csv_type_drift(PAYLOADS.read(spark, data_dir))


def feed_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = datetime(2024, 11, 10)
) -> DataFrame:
    """Return the last load time per site and append-only table, and flag stale feeds."""
    log_tables = (SOLAR_PRODUCTION, FIVE_DAY_HISTORY, DAILY_HISTORY)
    dfs_by_table = {table: table.read(spark, data_dir) for table in log_tables}
    return freshness.check_feed_freshness(
        SITES.read(spark, data_dir), dfs_by_table, checked_at
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile energy between the fallback store and the warehouse per site and day."""
    energy = SOLAR_VALUES.read(spark, data_dir)
    production_log = SOLAR_PRODUCTION.read(spark, data_dir)
    return reconciliation.reconcile_stores(energy, production_log)


def power_energy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile power readings with metered energy per site and day."""
    energy = SOLAR_VALUES.read(spark, data_dir)
    power = SOLAR_POWER_VALUES.read(spark, data_dir)
    return reconciliation.reconcile_power_and_energy(energy, power)


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of the readings that later pulls filled, revised or withdrew."""
    return readings.detect_reading_revisions(RAW_SOLAR_ENERGY.read(spark, data_dir))


def reading_gaps(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 11, 10)
) -> DataFrame:
    """Find gaps in the current-state energy table and flag those that can still be backfilled."""
    return readings.detect_reading_gaps(SOLAR_VALUES.read(spark, data_dir), run_date)


def reading_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate energy readings for gaps of up to two hours."""
    return readings.interpolate_short_gaps(SOLAR_VALUES.read(spark, data_dir))


def production_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier readings far above the site's median for that hour of the day."""
    return readings.detect_production_anomalies(SOLAR_VALUES.read(spark, data_dir))


def daylight_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daylight periods with no output, excluding times near sunrise and sunset."""
    energy = SOLAR_VALUES.read(spark, data_dir)
    daily_forecasts = DAILY_HISTORY.read(spark, data_dir)
    return outages.daylight_outages(energy, daily_forecasts)


def outage_energy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the energy each site lost to daylight outages, to prioritise repairs."""
    energy = SOLAR_VALUES.read(spark, data_dir)
    return outages.estimate_outage_losses(daylight_outages(spark, data_dir), energy)


def site_clock_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's clock offset from sunrise and sunset, to find misconfigured loggers."""
    energy = SOLAR_VALUES.read(spark, data_dir)
    daily_forecasts = DAILY_HISTORY.read(spark, data_dir)
    return sun_times.estimate_clock_offsets(energy, daily_forecasts)


def sun_envelope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each day's sunrise and sunset across snapshots for daylight inflated by a DST change."""
    return sun_times.audit_sun_envelope(DAILY_HISTORY.read(spark, data_dir))
