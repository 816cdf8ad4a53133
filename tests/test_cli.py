"""End-to-end CLI tests. Synthetic responses in local files replace the external services."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from heliospark import tables
from heliospark.cli import main
from heliospark.plans.feed_run import open_archive
from heliospark.sources.stores import Stores
from heliospark.streaming.monitors import FEED_HEALTH
from tests.builders import (
    parse_timestamp,
    make_daily_body,
    daily_element,
    make_five_day_body,
    five_day_element,
    january_date,
    make_readings_body,
    write_tables,
)
from tests.comparison import collect_sorted_rows

AS_OF = parse_timestamp("2024-01-01 18:25")
BODIES = {
    "energy": make_readings_body(
        [
            (parse_timestamp("12:00"), 100.0),
            (parse_timestamp("12:15"), 50.0),
            (parse_timestamp("23:00"), None),
        ]
    ),
    "power": make_readings_body([(parse_timestamp("12:00"), 400.0)]),
    "five_day": make_five_day_body(
        five_day_element(january_date(1), 28.5), five_day_element(january_date(3))
    ),
    "daily": make_daily_body(
        daily_element(january_date(1)), daily_element(january_date(2))
    ),
}
EXPECTED_COMBINED_ROW = (
    1,
    AS_OF,
    january_date(1),
    29,
    40,
    "Sunny",
    False,
    "",
    "",
    parse_timestamp("07:00"),
    parse_timestamp("17:00"),
    10.0,
)


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to ``tmp_path``. Site 2 never gets a response."""
    write_tables(tmp_path / "out", {tables.SITES: [(1,), (2,)]})
    for feed, body in BODIES.items():
        (tmp_path / f"{feed}-1").write_text(body)
    endpoint = {"url": tmp_path.as_uri() + "/{feed}-{site_id}"}
    (tmp_path / "endpoints.json").write_text(
        json.dumps(dict.fromkeys(BODIES, endpoint))
    )
    return lambda line: main([arg.replace("@", str(tmp_path)) for arg in line.split()])


FETCH_ARGS = "--input @/out --endpoints @/endpoints.json --as-of 2024-01-01T13:25-05:00"


def test_fetch_run_and_report(spark, command, tmp_path):
    command(f"fetch {FETCH_ARGS} --output @/out")
    command("run --output @/out --merge-power")
    command("query daily_peak_power --input @/out --save-in @/reports")
    command(
        "stream feed-health --input @/out --output @/health --checkpoint @/health/progress"
    )

    assert collect_sorted_rows(
        tables.COMBINED_WEATHER.read(spark, f"{tmp_path}/out")
    ) == [EXPECTED_COMBINED_ROW]
    peaks_df = spark.read.parquet(f"{tmp_path}/reports/daily_peak_power.parquet")
    assert collect_sorted_rows(peaks_df) == [
        (1, january_date(1), 400.0, parse_timestamp("12:00"), 1, 400.0, None)
    ]
    health_df = Stores.under(spark, f"{tmp_path}/health").read(FEED_HEALTH)
    assert (
        collect_sorted_rows(health_df.select("succeeded", "other_failures"))
        == [(1, 1)] * 4
    )


def test_extract_to_csv_and_load(spark, command, tmp_path):
    command(f"extract {FETCH_ARGS} --output @/csv")
    command("load-csv --input @/csv --output @/out")
    stores = Stores.under(spark, f"{tmp_path}/out")
    assert [
        row[2] for row in collect_sorted_rows(stores.read(tables.SOLAR_VALUES))
    ] == [100.0, 50.0, None]
    assert collect_sorted_rows(stores.read(tables.COMBINED_WEATHER)) == [
        EXPECTED_COMBINED_ROW
    ]
    command("rebuild-combined --output @/out")
    assert collect_sorted_rows(stores.read(tables.COMBINED_WEATHER)) == [
        EXPECTED_COMBINED_ROW
    ]


def test_import_and_maintenance_commands(spark, command, tmp_path):
    log_rows = [
        (1, parse_timestamp("12:00"), 1.0, parse_timestamp(load_time))
        for load_time in ("13:25", "14:25")
    ]
    legacy_tables = {
        tables.SOLAR_PRODUCTION: log_rows,
        tables.SOLAR_VALUES: [(1, parse_timestamp("06:00"), 2.0)],
    }
    write_tables(tmp_path / "old", legacy_tables)
    command("import-tables solar_production solar_values --input @/old --output @/out")
    command("salvage --output @/out --since 2024-01-01")
    command("backfill-log --output @/out")
    command("merge-batches --output @/out")
    warehouse = Stores.under(spark, f"{tmp_path}/out").warehouse
    assert len(warehouse.batches(tables.SOLAR_PRODUCTION)) == 1
    assert warehouse.read(tables.SOLAR_PRODUCTION).count() == 3
    command("compact-log --output @/out")
    stored_df = tables.SOLAR_PRODUCTION.read(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(stored_df) == [
        (1, parse_timestamp("06:00"), 2.0, parse_timestamp("14:25:01")),
        log_rows[0],
    ]


def test_query_accepts_parameters_as_cli_options(command, capsys):
    command(
        "query request_table --input @/out --first-run 2024-01-31 --last-run 2024-01-31"
    )
    assert "/site/2/power?endTime=2024-02-01 11:59:59" in capsys.readouterr().out


def test_url_templates_can_reference_any_site_column(spark, tmp_path):
    sites_table = replace(
        tables.SITES, columns={**tables.SITES.columns, "region": "string"}
    )
    locations = [(1, "a/b c"), (2, "")]
    sites = [(site, *[None] * 6, "north") for site in (1, 2)]
    data_dir = write_tables(
        tmp_path / "out", {sites_table: sites, tables.SITE_LOCATIONS: locations}
    )
    (tmp_path / "north" / "a").mkdir(parents=True)
    (tmp_path / "north" / "a" / "b c").write_text("found")
    endpoints = dict.fromkeys(
        BODIES, {"url": tmp_path.as_uri() + "/{region}/{location_key}"}
    )
    path_endpoint = {
        "url": tmp_path.as_uri() + "{request_path}",
        "path": "/{region}/{location_key}",
    }
    (tmp_path / "endpoints.json").write_text(
        json.dumps(endpoints | {"five_day": path_endpoint})
    )
    main(
        f"fetch --input {data_dir} --output {data_dir} --endpoints {tmp_path}/endpoints.json".split()
    )

    archived_df = open_archive(spark, data_dir).read(
        feeds=["five_day", "daily"], with_paths=True
    )
    assert collect_sorted_rows(
        archived_df.select("site_id", "feed", "request_path", "body")
    ) == [
        (1, "daily", None, "found"),
        (1, "five_day", "/north/a%2Fb%20c", "found"),
        (2, "daily", None, None),
        (2, "five_day", None, None),
    ]
