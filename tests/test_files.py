"""Tests for the response archive and CSV I/O. The edge-case strings are synthetic."""

from __future__ import annotations

import hashlib
import shutil
from pathlib import Path

import pytest

from heliospark.sources.archive import Archive, build_manifest
from heliospark.sources.csv_folders import read_csv, write_csv
from heliospark.tables import PAYLOADS, RAW_FIVE_DAY, RAW_SOLAR_ENERGY
from tests.builders import parse_timestamp, make_df, make_payload
from tests.comparison import collect_sorted_rows

EDGE_CASE_TEXTS = [
    *(
        " outer ",
        " ",
        "\t",
        'Sun, then "storms"',
        '"',
        '""',
        '","',
        "ends in \\",
        '\\"',
        "# note",
    ),
    *(
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\n\n",
        "end\r\n",
        "Ü☃😀",
        "﻿mark",
        "null",
        "NaN",
    ),
]


def test_archive_preserves_body_bytes_and_deduplicates(spark, tmp_path):
    bodies = [None, "", *EDGE_CASE_TEXTS]
    rows = [
        make_payload(site, "energy", parse_timestamp("00:25"), body)
        for site, body in enumerate(bodies)
    ]
    archive = Archive(spark, str(tmp_path))
    archive.replace_loads(make_df(spark, PAYLOADS, rows + rows))
    encoded = [body.encode() for body in bodies[1:]]
    expected = [
        (None, None),
        *((len(raw), hashlib.sha256(raw).hexdigest()) for raw in encoded),
    ]
    assert [
        row[-2:] for row in collect_sorted_rows(build_manifest(archive.read()))
    ] == expected


def test_replace_loads_overwrites_only_matching_load(spark, tmp_path):
    old_row = make_payload(1, "energy", parse_timestamp("00:25"), "old")
    other_load_row = make_payload(1, "energy", parse_timestamp("01:25"), "kept")
    new_row = make_payload(2, "energy", parse_timestamp("00:26"), "new")
    archive = Archive(spark, str(tmp_path))
    archive.replace_loads(make_df(spark, PAYLOADS, [old_row, other_load_row]))
    archive.replace_loads(make_df(spark, PAYLOADS, [new_row]))
    assert collect_sorted_rows(archive.read()) == [other_load_row, new_row]


def test_add_preserves_existing_responses_and_skips_duplicates(spark, tmp_path):
    first_row, late_row = (
        make_payload(site, "daily", parse_timestamp("00:25"), "{}") for site in (1, 2)
    )
    archive = Archive(spark, str(tmp_path))
    archive.add(make_df(spark, PAYLOADS, [first_row]))
    archive.add(make_df(spark, PAYLOADS, [first_row, late_row, late_row]))
    assert collect_sorted_rows(archive.read()) == [first_row, late_row]


def test_uncommitted_files_do_not_duplicate_responses(spark, tmp_path):
    row = make_payload(1, "daily", parse_timestamp("00:25"), "{}")
    Archive(spark, str(tmp_path / "other")).add(make_df(spark, PAYLOADS, [row]))
    uncommitted_dir = tmp_path / "payloads.parquet" / "_temporary" / "0" / "task_0"
    shutil.copytree(tmp_path / "other" / "payloads.parquet", uncommitted_dir)
    archive = Archive(spark, str(tmp_path))
    archive.add(make_df(spark, PAYLOADS, [row]))
    assert collect_sorted_rows(archive.read()) == [row]


def test_late_arriving_response_goes_to_next_intake(spark, tmp_path):
    first_row, second_row, late_row = (
        make_payload(site, "daily", parse_timestamp("00:25"), "{}")
        for site in (1, 2, 3)
    )
    archive = Archive(spark, str(tmp_path))
    for row in (first_row, second_row):
        archive.add(make_df(spark, PAYLOADS, [row]))
    archive.close_intake()
    archive.add(make_df(spark, PAYLOADS, [first_row, late_row]))
    pending_intake, new_intake = archive.close_intake()
    assert collect_sorted_rows(archive.read_intake(pending_intake)) == [
        first_row,
        second_row,
    ]
    assert collect_sorted_rows(archive.read_intake(new_intake)) == [late_row]

    archive.finish_intake(pending_intake)
    archive.add(make_df(spark, PAYLOADS, [late_row]))
    assert archive.close_intake() == [new_intake]


def test_archive_filters_by_feed_and_load_with_edge_case_names(spark, tmp_path):
    rows = [
        (site, feed, load_id, parse_timestamp("00:25"), 200, "")
        for site, load_id in enumerate(["007", "../up=1", ""])
        for feed in ("energy", "_odd/feed")
    ]
    archive = Archive(spark, str(tmp_path))
    archive.add(make_df(spark, PAYLOADS, rows))
    assert collect_sorted_rows(archive.read()) == sorted(rows)
    assert collect_sorted_rows(archive.read(["007"], ["energy"])) == rows[:1]


def test_csv_round_trip_preserves_text(spark, tmp_path):
    as_of = parse_timestamp("2024-03-10 02:25:00.000123")
    rows = [
        (site, as_of, "2024-01-01", 0.1 + 0.2, None, text, True, None, text)
        for site, text in enumerate(EDGE_CASE_TEXTS)
    ]
    csv_dir = write_csv(make_df(spark, RAW_FIVE_DAY, rows), RAW_FIVE_DAY, str(tmp_path))
    assert collect_sorted_rows(read_csv(spark, csv_dir, RAW_FIVE_DAY)) == rows


def test_write_csv_adds_header_quotes_fields_and_overwrites(spark, tmp_path):
    for value in (1.0, 2.0):
        df = make_df(
            spark, RAW_SOLAR_ENERGY, [(1, parse_timestamp("00:25"), "", value)]
        ).coalesce(1)
        csv_dir = write_csv(df, RAW_SOLAR_ENERGY, str(tmp_path))
    (csv_file,) = Path(csv_dir).glob("*.csv")
    assert csv_file.read_text().splitlines() == [
        '"site_id","as_of","date","value"',
        '"1","2024-01-01 00:25:00.000000","","2.0"',
    ]
    assert collect_sorted_rows(read_csv(spark, csv_dir, RAW_SOLAR_ENERGY)) == [
        (1, parse_timestamp("00:25"), None, 2.0)
    ]
    assert dict(read_csv(spark, csv_dir).dtypes)["value"] == "double"


def test_gzipped_csv_is_smaller_and_preserves_rows(spark, tmp_path):
    rows = [
        (
            site,
            parse_timestamp("00:25"),
            "2024-01-01",
            0.5,
            None,
            text,
            True,
            None,
            text,
        )
        for site, text in enumerate(EDGE_CASE_TEXTS * 20)
    ]
    staged_df = make_df(spark, RAW_FIVE_DAY, rows).coalesce(1)
    write_csv(staged_df, RAW_FIVE_DAY, str(tmp_path / "plain"))
    csv_dir = write_csv(
        staged_df, RAW_FIVE_DAY, str(tmp_path / "gzipped"), gzipped=True
    )
    (plain_file,), (gzipped_file,) = tmp_path.rglob("*.csv"), tmp_path.rglob("*.csv.gz")
    assert gzipped_file.stat().st_size < plain_file.stat().st_size / 5
    assert collect_sorted_rows(read_csv(spark, csv_dir, RAW_FIVE_DAY)) == rows


def test_read_csv_infers_site_id_and_as_of_from_partition_path(spark, tmp_path):
    partition_dir = tmp_path / "site_id=7" / "as_of=2024-01-01"
    partition_dir.mkdir(parents=True)
    header = ",".join(list(RAW_FIVE_DAY.columns)[2:])
    (partition_dir / "forecast.csv").write_text(
        f'{header}\n"2024-01-02","1","2.5","Fog","True","",""\n'
    )
    df = RAW_FIVE_DAY.conform(read_csv(spark, str(tmp_path), RAW_FIVE_DAY))
    assert collect_sorted_rows(df) == [
        (7, parse_timestamp("00:00"), "2024-01-02", 1.0, 2.5, "Fog", True, None, None)
    ]


@pytest.mark.parametrize(
    "content",
    [
        "site_id,as_of,value,date\n1,2024-01-01,1,1",
        "site_id,as_of,date,value\n1,2024-01-01,x,some",
    ],
)
def test_read_csv_fails_on_header_or_type_mismatch(spark, tmp_path, content):
    (tmp_path / "energy.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), RAW_SOLAR_ENERGY).collect()
