"""Tests for response validation and decoding. All bodies, including corrupted ones, are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from heliospark.feeds import DAILY, ENERGY, FIVE_DAY
from heliospark.operators import responses
from heliospark.quality.payloads import detect_csv_type_drift, validate_payloads
from heliospark.tables import PAYLOADS, REJECTED_PAYLOADS
from tests.builders import (
    parse_timestamp,
    make_daily_body,
    daily_element,
    make_five_day_body,
    five_day_element,
    make_df,
    january_date,
    make_payload,
    make_quarter_hours,
    make_readings_body,
)
from tests.comparison import collect_sorted_rows

NOON = "2024-01-01 12:00:00"
DAY = january_date(1)

WELL_FORMED = {
    "header only": ("energy", "date,value"),
    "crlf": ("energy", f"date,value\r\n{NOON},1\r\n"),
    "quoted": ("power", f'"date","value"\n"{NOON}","-1.5"\n"{NOON}",""'),
    "further fields": ("energy", f"date,value,unit\r\n{NOON},,Wh\r\n{NOON},2,\r\n"),
    "empty lines": ("energy", f"\n\r\ndate,value\n\n{NOON},1\n\r\n\n"),
    "long": (
        "energy",
        make_readings_body(
            (ts, 1.0) for ts in make_quarter_hours(parse_timestamp(NOON), 50_000)
        ),
    ),
    "no days": ("five_day", make_five_day_body()),
    "outer space": (
        "five_day",
        f" \n{make_five_day_body(five_day_element(DAY, 1, 2))}\n",
    ),
    "null optional": (
        "five_day",
        make_five_day_body(five_day_element(DAY, PrecipitationType=None)),
    ),
    "no conditions": (
        "daily",
        make_daily_body(daily_element(DAY, weather=[], rain=None)),
    ),
    "other fields": (
        "daily",
        make_daily_body(daily_element(DAY, wind="calm"), alerts=[1, "two"]),
    ),
}
MALFORMED = {
    "null": ("energy", None),
    "empty": ("daily", ""),
    "feed in another case": ("Energy", "date,value"),
    "other header": ("energy", f"date,values\n{NOON},1"),
    "no header": ("energy", f"{NOON},1"),
    "word for number": ("energy", f"date,value\n{NOON},1\n{NOON},NaN"),
    "no value field": ("energy", f"date,value\n{NOON}"),
    "padded value": ("energy", f"date,value\n{NOON}, 1"),
    "unclosed quote": ("energy", f'date,value\n"{NOON}","1'),
    "blank line": ("energy", f"date,value\n \n{NOON},1"),
    "hour 24": ("energy", "date,value\n2024-01-01 24:00:00,1"),
    "error document": ("five_day", '{"Code": "Unavailable"}'),
    "cut off": ("five_day", make_five_day_body(five_day_element(DAY))[:-1]),
    "text after it": ("five_day", make_five_day_body() + " and more"),
    "two documents": ("five_day", f"{make_five_day_body()},{make_five_day_body()}"),
    "closes an array": ("five_day", '{"DailyForecasts":[]}],"x":['),
    "closes an envelope": (
        "five_day",
        '{"DailyForecasts":[]}],"is_closed":true} <html>',
    ),
    "closes an object": ("five_day", '{"DailyForecasts":[]}} <html>'),
    "adds a field": ("five_day", '{},"document":{"DailyForecasts":[]}'),
    "inside an array": ("five_day", f"[{make_five_day_body()}]"),
    "single quotes": ("five_day", "{'DailyForecasts': []}"),
    "null day": ("five_day", make_five_day_body(None)),
    "invalid day": (
        "five_day",
        make_five_day_body(five_day_element("2024-02-30T07:00:00Z")),
    ),
    "null required": ("five_day", make_five_day_body(five_day_element(DAY, None))),
    "quoted number": ("five_day", make_five_day_body(five_day_element(DAY, "30"))),
    "quoted infinity": (
        "five_day",
        make_five_day_body(five_day_element(DAY, "Infinity")),
    ),
    "quoted boolean": (
        "five_day",
        make_five_day_body(five_day_element(DAY, HasPrecipitation="true")),
    ),
    "word for optional": ("daily", make_daily_body(daily_element(DAY, rain="some"))),
    "empty for optional": ("daily", make_daily_body(daily_element(DAY, snow=""))),
    "text for array": ("daily", make_daily_body(daily_element(DAY, weather="fine"))),
    "half a condition": (
        "daily",
        make_daily_body(daily_element(DAY, weather=[{"main": "Rain"}])),
    ),
    "no offset": ("daily", make_daily_body(timezone_offset=None)),
    "off the calendar": ("daily", make_daily_body(daily_element(DAY, dt=2**63 - 1))),
}


def create_response_df(spark, feed: str, body: str):
    return make_df(
        spark, PAYLOADS, [make_payload(1, feed, parse_timestamp("00:25"), body)]
    )


def get_verdicts(spark, cases) -> list[str]:
    rows = [
        make_payload(site, feed, parse_timestamp("00:25"), body)
        for site, (feed, body) in enumerate(cases)
    ]
    validated_df = responses.validate_responses(make_df(spark, PAYLOADS, rows))
    return [
        verdict
        for _, verdict in collect_sorted_rows(validated_df.select("site_id", "verdict"))
    ]


@pytest.fixture(scope="module")
def verdicts(spark) -> dict[str, str]:
    cases = WELL_FORMED | MALFORMED
    return dict(zip(cases, get_verdicts(spark, cases.values()), strict=True))


@pytest.mark.parametrize("case", WELL_FORMED)
def test_accepts_well_formed_body(verdicts, case):
    assert verdicts[case] == "ok"


@pytest.mark.parametrize("case", MALFORMED)
def test_rejects_malformed_body(verdicts, case):
    assert verdicts[case] == "malformed"


def test_readings_require_valid_calendar_dates(spark):
    def is_valid_date(text: str) -> bool:
        try:
            return bool(date.fromisoformat(text))
        except ValueError:
            return False

    years = ["0000", "1900", "2000", "2023", "2024"]
    days = [
        f"{y}-{m:02}-{d:02}"
        for y in years
        for m in range(14)
        for d in [0, 1, *range(28, 33)]
    ]
    actual = get_verdicts(
        spark, [("energy", f"date,value\n{day} 00:00:00,1") for day in days]
    )
    assert [verdict == "ok" for verdict in actual] == [
        is_valid_date(day) for day in days
    ]


def test_reading_line_numbers_exclude_empty_lines(spark):
    body = f'\ndate,value,unit\r\n"{NOON}","1.5","Wh"\r\n\r\n{NOON},,Wh\n{NOON},-0.25'
    lines_df = responses.decode_accepted(
        create_response_df(spark, "energy", body), ENERGY
    )
    expected = [(1, NOON, 1.5), (2, NOON, None), (3, NOON, -0.25)]
    assert collect_sorted_rows(lines_df.select("line_no", "date", "value")) == expected


def test_precipitation_type_and_intensity_are_empty_if_either_is_missing(spark):
    body = make_five_day_body(
        five_day_element(
            january_date(1), PrecipitationType="Rain", PrecipitationIntensity="Light"
        ),
        five_day_element(january_date(2), PrecipitationType="Snow"),
        five_day_element(
            january_date(3), PrecipitationType=None, PrecipitationIntensity="Light"
        ),
    )
    days = collect_sorted_rows(
        responses.decode_accepted(create_response_df(spark, "five_day", body), FIVE_DAY)
    )
    assert [day[-2:] for day in days] == [("Rain", "Light"), ("", ""), ("", "")]


def test_daily_forecast_uses_local_time_fahrenheit_and_last_condition(spark):
    weather = [
        {"main": "Clouds", "description": "grey"},
        {"main": "Rain", "description": "wet"},
    ]
    body = make_daily_body(
        daily_element(DAY, weather=weather, rain=1.2),
        daily_element(january_date(2), weather=[], snow=3),
    )
    first, second = collect_sorted_rows(
        responses.decode_accepted(create_response_df(spark, "daily", body), DAILY)
    )
    assert first[2:] == (
        *(
            "America/New_York",
            -18000,
            NOON,
            "2024-01-01 07:00:00",
            "2024-01-01 17:00:00",
        ),
        *("Rain", "wet", 32.0, 50.0, 10, 1.2, 0.0),
    )
    assert second[7:] == (None, None, 32.0, 50.0, 10, 0.0, 3.0)


def test_rejected_responses_are_quarantined_once_with_body_and_reason(spark, stores):
    rows = [
        make_payload(
            1, "energy", parse_timestamp("00:25"), f"date,value\n{NOON},1\n{NOON},2"
        ),
        *[make_payload(2, "energy", parse_timestamp("00:25"), "slow down", 429)] * 2,
        make_payload(3, "daily", parse_timestamp("00:25"), None, None),
    ]
    for _ in range(2):
        findings_df = validate_payloads(
            make_df(spark, PAYLOADS, rows), stores.warehouse
        )
    expected = [
        (1, "ok", 2, 1),
        (2, "bad_status", None, None),
        (1, "no_response", None, None),
    ]
    assert [row[3:] for row in collect_sorted_rows(findings_df)] == expected
    assert collect_sorted_rows(
        stores.read(REJECTED_PAYLOADS).select("site_id", "body", "reason")
    ) == [
        (2, "slow down", "HTTP status 429"),
        (3, None, "the service did not answer"),
    ]


def test_detects_drift_in_inferred_csv_type(spark):
    fields = ['"7"', "-7", "7.5", "7.", '""']
    rows = [
        make_payload(
            1,
            "energy",
            parse_timestamp(f"0{hour}:25"),
            f"date,value\nno comma\nsoon,{field},x",
        )
        for hour, field in enumerate(fields)
    ]
    assert [
        row[3:]
        for row in collect_sorted_rows(
            detect_csv_type_drift(make_df(spark, PAYLOADS, rows))
        )
    ] == [
        (2, 1, "integer", False),
        (2, 1, "integer", False),
        (2, 1, "double", True),
        (2, 1, "string", True),
        (2, 2, "empty", True),
    ]
