"""Tests for the Parquet and JDBC stores. JDBC tests use Spark's bundled Derby, run in-process."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, udf, when

from heliospark.folders import Location, ScratchSpace, new_folder_path
from heliospark.operators.spans import Span
from heliospark.overwrites import IncompleteTableError, PendingOverwrite
from heliospark.plans.maintenance import compact_log
from heliospark.reports.queries import daily_production
from heliospark.sources import parquet_store
from heliospark.sources.jdbc_store import JdbcStore
from heliospark.sources.parquet_store import ParquetStore
from heliospark.sources.stores import append_unseen, publish
from heliospark.tables import (
    DAILY_FALLBACK,
    FIVE_DAY_FALLBACK,
    RAW_FIVE_DAY,
    SOLAR_PRODUCTION,
    SOLAR_VALUES,
)
from tests.builders import parse_timestamp, make_df, january_date
from tests.comparison import collect_sorted_rows

FIRST, SECOND, THIRD = (parse_timestamp(f"2024-01-0{day} 12:00") for day in (1, 2, 3))
EARLY = parse_timestamp("2024-03-10 02:25:00.000001")
LATE = parse_timestamp("2024-03-10 02:25:00.000002")


@pytest.fixture
def parquet(spark, tmp_path) -> ParquetStore:
    return ParquetStore(spark, str(tmp_path))


@pytest.fixture
def database(spark) -> JdbcStore:
    return JdbcStore(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
    )


@pytest.fixture(params=["parquet", "database"])
def store(request):
    return request.getfixturevalue(request.param)


def inject_executor_failure(df, column: str):
    """Return a DataFrame that raises on an executor when ``column`` is evaluated for site 2."""
    failing_expr = when(col("site_id") == 2, raise_error("disk full")).otherwise(
        col(column)
    )
    return df.repartition(2).withColumn(column, failing_expr)


def test_missing_table_reads_as_empty(store):
    assert not store.has(SOLAR_VALUES)
    assert collect_sorted_rows(store.read(SOLAR_VALUES)) == []


def test_replace_overwrites_all_rows_and_preserves_null_column_types(spark, store):
    store.replace(RAW_FIVE_DAY, make_df(spark, RAW_FIVE_DAY, [(1, EARLY, "x", 1.0)]))
    store.replace(RAW_FIVE_DAY, make_df(spark, RAW_FIVE_DAY, [(2, LATE)]))
    assert collect_sorted_rows(store.read(RAW_FIVE_DAY)) == [(2, LATE, *[None] * 7)]
    assert dict(store.read(RAW_FIVE_DAY).dtypes) == RAW_FIVE_DAY.columns


def test_upsert_inserts_and_updates_including_nulls_without_deleting(spark, store):
    existing_rows = [(1, FIRST, 1.0), (1, SECOND, 2.0), (2, SECOND, 3.0)]
    store.replace(SOLAR_VALUES, make_df(spark, SOLAR_VALUES, existing_rows))
    incoming_rows = [
        (1, SECOND, None, LATE),
        (1, SECOND, 9.0, EARLY),
        (1, THIRD, 7.0, EARLY),
    ]
    for _ in range(2):
        store.upsert(SOLAR_VALUES, make_df(spark, SOLAR_VALUES, incoming_rows))
    assert [row[2] for row in collect_sorted_rows(store.read(SOLAR_VALUES))] == [
        1.0,
        None,
        7.0,
        3.0,
    ]
    assert (
        collect_sorted_rows(store.read(SOLAR_VALUES, Span.since(january_date(3))))
        == incoming_rows[2:]
    )


def test_late_arriving_upsert_inserts_new_keys_without_overwriting_newer_rows(
    spark, store
):
    store.upsert(SOLAR_VALUES, make_df(spark, SOLAR_VALUES, [(1, FIRST, 1.0, LATE)]))
    late_rows = [(1, FIRST, 2.0, EARLY), (1, SECOND, 2.0, EARLY)]
    store.upsert(SOLAR_VALUES, make_df(spark, SOLAR_VALUES, late_rows))
    assert collect_sorted_rows(store.read(SOLAR_VALUES)) == [
        (1, FIRST, 1.0, LATE),
        late_rows[1],
    ]


def test_unversioned_upsert_overwrites_existing_row(spark, store):
    old_row = (1, EARLY, january_date(1), 1.0, 2.0, "Sunny", True, "Rain", "Light")
    new_row = (1, EARLY, january_date(1), None, 3.0, None, False, "", "")
    for row in (old_row, new_row):
        store.upsert(FIVE_DAY_FALLBACK, make_df(spark, FIVE_DAY_FALLBACK, [row]))
    assert collect_sorted_rows(store.read(FIVE_DAY_FALLBACK)) == [new_row]


def test_append_unseen_skips_existing_loads_and_keeps_duplicates_within_load(
    spark, store
):
    first_load = [(1, EARLY, "a")] * 2
    for rows in (first_load, [(1, EARLY, "b"), (2, EARLY, "c"), (1, LATE, "d")], []):
        append_unseen(store, DAILY_FALLBACK, make_df(spark, DAILY_FALLBACK, rows))
    assert [row[2] for row in collect_sorted_rows(store.read(DAILY_FALLBACK))] == [
        "a",
        "a",
        "d",
        "c",
    ]


def test_failed_upsert_leaves_table_unchanged(spark, store):
    existing_rows = [(1, FIRST, 1.0, EARLY), (2, FIRST, 2.0, EARLY)]
    store.upsert(SOLAR_VALUES, make_df(spark, SOLAR_VALUES, existing_rows))
    incoming_df = make_df(
        spark, SOLAR_VALUES, [(1, FIRST, 5.0, LATE), (2, FIRST, 6.0, LATE)]
    )
    with pytest.raises(Exception, match="disk full"):
        store.upsert(SOLAR_VALUES, inject_executor_failure(incoming_df, "value"))
    assert collect_sorted_rows(store.read(SOLAR_VALUES)) == existing_rows


def test_failed_append_writes_no_rows(spark, store):
    df = make_df(spark, DAILY_FALLBACK, [(site, EARLY, "a") for site in range(9)])
    with pytest.raises(Exception, match="disk full"):
        store.append(DAILY_FALLBACK, inject_executor_failure(df, "timezone"), "batch")
    assert collect_sorted_rows(store.read(DAILY_FALLBACK)) == []


def test_jdbc_append_deduplicates_rows_from_retried_tasks(spark, database, monkeypatch):
    database.replace(DAILY_FALLBACK, DAILY_FALLBACK.empty(spark))
    original_jdbc = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        for save_mode in (mode, "append"):
            original_jdbc(writer, url, table, save_mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database.append(DAILY_FALLBACK, make_df(spark, DAILY_FALLBACK, [(1, EARLY)]))
    assert database.read(DAILY_FALLBACK).count() == 1


def test_publish_keeps_previous_table_until_new_write_succeeds(spark, tmp_path):
    old_df, new_df = (
        make_df(spark, SOLAR_VALUES, [(2, FIRST, value, LATE)]) for value in (1.0, 2.0)
    )
    publish(old_df, "report", str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        publish(inject_executor_failure(new_df, "value"), "report", str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report.parquet")
    ) == collect_sorted_rows(old_df)
    assert collect_sorted_rows(
        publish(new_df, "report", str(tmp_path))
    ) == collect_sorted_rows(new_df)


def test_upsert_rewrites_only_affected_partitions(spark, parquet, tmp_path):
    def list_second_day_files() -> set[Path]:
        return set(tmp_path.glob("solar_values.parquet/*=2024-01-02/*"))

    parquet.upsert(
        SOLAR_VALUES, make_df(spark, SOLAR_VALUES, [(1, SECOND, 1.0, EARLY)])
    )
    files_before = list_second_day_files()
    adjacent_day_rows = [(1, FIRST, 1.0, LATE), (1, THIRD, 1.0, LATE)]
    parquet.upsert(SOLAR_VALUES, make_df(spark, SOLAR_VALUES, adjacent_day_rows))
    assert files_before and list_second_day_files() == files_before


@pytest.mark.parametrize("rows_written", [None, 0, 1, 2])
def test_interrupted_rewrite_fails_reports_until_store_recovers(
    spark, parquet, monkeypatch, rows_written
):
    rows = [(1, FIRST, 1.0, EARLY), (2, SECOND, 2.0, EARLY)]
    parquet.append(SOLAR_PRODUCTION, make_df(spark, SOLAR_PRODUCTION, rows + rows))
    original_overwrite = parquet_store._overwrite

    def interrupt_overwrite(table_dir, table, df, scope):
        if rows_written is not None:
            original_overwrite(table_dir, table, df.limit(rows_written), scope)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(parquet_store, "_overwrite", interrupt_overwrite)
        parquet.rewrite(SOLAR_PRODUCTION, parquet.read(SOLAR_PRODUCTION).distinct())
    with pytest.raises(IncompleteTableError):
        daily_production(spark, parquet.root.path)
    assert (
        collect_sorted_rows(
            ParquetStore(spark, parquet.root.path).read(SOLAR_PRODUCTION)
        )
        == rows
    )
    assert daily_production(spark, parquet.root.path).count() == 2


@pytest.mark.parametrize("dropped, swapped", [(0, 0), (1, 0), (1, 1), (2, 1), (2, 2)])
def test_upsert_interrupted_between_renames_fails_reads_until_recovered(
    spark, parquet, tmp_path, dropped, swapped
):
    """Simulate a crash after ``dropped`` partition deletes and ``swapped`` partition renames."""
    old_rows, new_rows = (
        [(1, day, value, EARLY) for day in (FIRST, SECOND)] for value in (1.0, 2.0)
    )
    table_dir = parquet.root / "solar_values.parquet"
    parquet.replace(SOLAR_VALUES, make_df(spark, SOLAR_VALUES, old_rows))
    PendingOverwrite.begin(table_dir)
    rows_by_location = {
        table_dir: new_rows[:swapped] + old_rows[dropped:],
        table_dir / ".spark-staging-1": new_rows[swapped:],
    }
    for location, rows in rows_by_location.items():
        parquet_store._overwrite(
            location, SOLAR_VALUES, make_df(spark, SOLAR_VALUES, rows), "static"
        )

    for source in (str(tmp_path), ParquetStore(spark, str(tmp_path), read_only=True)):
        with pytest.raises(IncompleteTableError):
            SOLAR_VALUES.read(spark, source)
    assert collect_sorted_rows(parquet.read(SOLAR_VALUES)) == new_rows
    assert collect_sorted_rows(SOLAR_VALUES.read(spark, str(tmp_path))) == new_rows


def test_upsert_writes_only_to_staging_directory_used_by_recovery(
    spark, parquet, tmp_path
):
    def count_active_staging_dirs(_):
        write_dirs = [path.parent for path in tmp_path.rglob("_temporary")]
        staging_dirs = set(tmp_path.glob("solar_values.parquet/.spark-staging-*"))
        return float(len(staging_dirs.intersection(write_dirs)))

    existing_df = make_df(spark, SOLAR_VALUES, [(1, FIRST, 0.0, EARLY)])
    parquet.replace(SOLAR_VALUES, existing_df)
    instrumented_df = existing_df.withColumn(
        "value", udf(count_active_staging_dirs, "double")("site_id")
    )
    table_dir = parquet.root / "solar_values.parquet"
    parquet_store._overwrite(table_dir, SOLAR_VALUES, instrumented_df, "dynamic")
    assert parquet.read(SOLAR_VALUES).first().value == 1
    parquet.upsert(SOLAR_VALUES, existing_df)
    assert (
        len(list(tmp_path.rglob("part-*"))) == 1
        and not (tmp_path / "_incoming").exists()
    )


def test_compaction_reduces_storage_size(spark, parquet, sample_dir, tmp_path):
    def get_store_size_bytes() -> int:
        return sum(
            path.stat().st_size for path in tmp_path.rglob("*") if path.is_file()
        )

    parquet.replace(SOLAR_PRODUCTION, SOLAR_PRODUCTION.read(spark, sample_dir))
    size_before = get_store_size_bytes()
    compact_log(parquet)
    assert get_store_size_bytes() < size_before


def test_committed_batch_is_not_appended_again(spark, parquet):
    for batch_id in ("one", "one", "two"):
        df = make_df(spark, SOLAR_PRODUCTION, [(1, FIRST, 1.0, EARLY)])
        parquet.append(SOLAR_PRODUCTION, df, batch_id)
    assert parquet.batches(SOLAR_PRODUCTION) == ["one", "two"]
    assert parquet.read(SOLAR_PRODUCTION).count() == 2


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    assert new_folder_path(spark, "any").startswith(checkpoint_dir)
    (tmp_path / "other").touch()
    with ScratchSpace(spark, inside=Location(spark, str(tmp_path))) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["other"]
