"""Offline tests for request building and the HTTP source. All hosts and API keys are fake."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from heliospark.feeds import ENERGY, FEEDS, POWER
from heliospark.plans.extracts import extract_readings, fetch_feeds
from heliospark.sources.archive import Archive
from heliospark.sources.http_client import NO_RESPONSE, Endpoint, HttpClient
from heliospark.sources.requests import WINDOWS, build_reading_requests
from heliospark.sources.services import HttpSource, RecordedSource
from heliospark.tables import PAYLOADS, SITES, SOLAR_VALUES
from tests.builders import (
    parse_timestamp,
    make_df,
    january_date,
    make_payload,
    make_readings_body,
)
from tests.comparison import collect_sorted_rows

API_KEY = "made/up key"
ENDPOINTS = {
    "energy": Endpoint("https://readings.invalid{request_path}&key={key}", "TEST_KEY")
}
REQUEST = {"feed": "energy", "request_path": "/site/1?end=2024-01-01 11:59:59"}


class StubService:
    def __init__(self, *responses):
        self.answers, self.urls = list(responses), []

    def __call__(self, url: str, timeout: float) -> tuple[int, bytes]:
        self.urls.append(url)
        response = self.answers.pop(0)
        if isinstance(response, Exception):
            raise response
        return response


@pytest.fixture(autouse=True)
def access_key(monkeypatch):
    monkeypatch.setenv("TEST_KEY", API_KEY)


def ask(service: StubService, request: dict = REQUEST):
    return HttpClient(ENDPOINTS, service, first_wait_seconds=0).ask(request)


def test_request_paths_include_rolling_windows(spark):
    requests_df = build_reading_requests(
        make_df(spark, SITES, [(7,)]), january_date(31), january_date(31)
    )
    assert [row[-1] for row in collect_sorted_rows(requests_df)] == [
        "/site/7/energy?timeUnit=QUARTER_OF_AN_HOUR&endDate=2024-01-31&startDate=2024-01-01"
        "&format=csv",
        "/site/7/power?endTime=2024-02-01 11:59:59&startTime=2024-01-05 00:00:00&format=csv",
    ]


def test_run_dates_must_be_in_order(spark):
    with pytest.raises(ValueError, match="before the first"):
        build_reading_requests(SITES.empty(spark), january_date(2), january_date(1))


@pytest.mark.parametrize(
    "feed, first, last",
    [
        (
            ENERGY,
            parse_timestamp("2024-01-01 00:00"),
            parse_timestamp("2024-01-31 23:59:59.999999"),
        ),
        (
            POWER,
            parse_timestamp("2024-01-05 00:00"),
            parse_timestamp("2024-02-01 11:59:59"),
        ),
    ],
)
def test_window_bounds_are_inclusive(spark, feed, first, last):
    timestamps = [first - first.resolution, first, last, last + last.resolution]
    df = make_df(spark, SOLAR_VALUES, [(1, ts) for ts in timestamps])
    in_window_df = df.where(WINDOWS[feed].holds(col("date"), date(2024, 1, 31)))
    assert collect_sorted_rows(in_window_df.select("date")) == [(first,), (last,)]


def test_api_key_is_added_to_url_and_redacted_from_response():
    service = StubService((403, f"bad {API_KEY}, or made%2Fup%20key".encode()))
    assert ask(service) == (403, "bad <key>, or <key>")
    assert service.urls == [
        "https://readings.invalid/site/1?end=2024-01-01%2011:59:59&key=made%2Fup%20key"
    ]


def test_transient_failures_are_retried():
    assert ask(StubService(TimeoutError(), (429, b""), (200, "Ü".encode()))) == (
        200,
        "Ü",
    )


def test_unreachable_service_returns_no_response():
    assert ask(StubService(*[OSError(API_KEY)] * 3)) == NO_RESPONSE


def test_request_with_null_url_field_is_not_sent():
    assert ask(StubService(), REQUEST | {"request_path": None}) == NO_RESPONSE


def test_each_site_and_feed_is_fetched_once_across_reruns(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def transport(url: str, timeout: float) -> tuple[int, bytes]:
        with Path(call_log_path).open("a") as log:
            log.write(url + "\n")
        if url.endswith("power/2"):
            raise TimeoutError
        return 200, url.encode()

    endpoints = {
        feed.name: Endpoint("https://all.invalid/{feed}/{site_id}") for feed in FEEDS
    }
    source = HttpSource(HttpClient(endpoints, transport, attempts=1), tasks=2)
    sites_df = make_df(spark, SITES, [(1,), (2,)])
    archive = Archive(spark, str(tmp_path))
    for _ in range(2):
        archived_df = fetch_feeds(sites_df, source, archive, parse_timestamp("00:25"))

    responses = {
        (site, feed): (status, body)
        for site, feed, _, _, status, body in collect_sorted_rows(archived_df)
    }
    assert (
        len(responses)
        == archived_df.count()
        == len(call_log_path.read_text().splitlines())
        == 8
    )
    assert responses[1, "daily"] == (200, "https://all.invalid/daily/1")
    assert responses[2, "power"] == NO_RESPONSE


def test_failed_request_is_archived_and_does_not_block_others(spark, tmp_path):
    body = make_readings_body([(parse_timestamp("12:00"), 1.0)])
    rows = [
        make_payload(1, "energy", parse_timestamp("00:25"), body),
        make_payload(2, "energy", parse_timestamp("00:25"), body, 500),
    ]
    source = RecordedSource(make_df(spark, PAYLOADS, rows))
    archive = Archive(spark, str(tmp_path))
    readings_df = extract_readings(source.requests(ENERGY), source, archive)
    assert collect_sorted_rows(readings_df) == [
        (1, "energy", parse_timestamp("00:25"), 1, parse_timestamp("12:00"), 1.0)
    ]
    assert collect_sorted_rows(archive.read()) == rows
