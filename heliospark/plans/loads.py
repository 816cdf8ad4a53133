"""Load responses into target tables: validate, stage, quarantine and write.

All batch and streaming jobs use ``Loader`` and differ only in the loads they configure.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from heliospark.feeds import DAILY, ENERGY, FEEDS, FIVE_DAY, POWER, Feed
from heliospark.folders import ScratchSpace
from heliospark.operators import conform, production_log, responses
from heliospark.operators.pulls import AuditedPulls, broadcast_if_small
from heliospark.operators.shares import DaySizes
from heliospark.operators.spans import Span
from heliospark.operators.unions import union_with_label
from heliospark.session import cached, run_concurrently
from heliospark.sources.stores import Store, Stores, append_unseen
from heliospark.tables import (
    DAILY_FALLBACK,
    DAILY_HISTORY,
    FALLBACK,
    FIVE_DAY_FALLBACK,
    FIVE_DAY_HISTORY,
    PULL_KEY,
    REJECTED_PAYLOADS,
    SOLAR_POWER_VALUES,
    SOLAR_PRODUCTION,
    SOLAR_VALUES,
    WAREHOUSE,
    Table,
)


@dataclass(frozen=True)
class Load:
    """A target table, its source feed, and the function that writes it."""

    feed: Feed
    target: Table
    write: Callable[[Store, AuditedPulls, str], None]


def _upsert_energy(store: Store, pulls: AuditedPulls, batch: str) -> None:
    accepted_df = pulls.accepted_rows(keyed=True)
    store.upsert(SOLAR_VALUES, conform.conform_readings(accepted_df, "date", "value"))


def _upsert_power(store: Store, pulls: AuditedPulls, batch: str) -> None:
    accepted_df = pulls.accepted_rows(keyed=True)
    store.upsert(
        SOLAR_POWER_VALUES,
        conform.conform_readings(accepted_df, "time_recorded", "watts"),
    )


def _append_production(store: Store, pulls: AuditedPulls, batch: str) -> None:
    # A high-water mark before the oldest pulled day filters nothing, so skip the earlier days.
    recent_df = store.read(SOLAR_PRODUCTION, Span.since(pulls.filled.days().first))
    loaded_df = store.loaded_between(SOLAR_PRODUCTION, pulls.stamps)
    cutoffs = production_log.compute_pull_cutoffs(
        pulls, production_log.get_high_water_marks(recent_df), loaded_df
    )
    with cached(production_log.apply_lookback_filter(pulls, cutoffs)) as readings_df:
        day_sizes = DaySizes.of(readings_df, SOLAR_PRODUCTION)
        store.append(SOLAR_PRODUCTION, readings_df, batch, pulls.stamps, day_sizes)


def _append_five_day(store: Store, pulls: AuditedPulls, batch: str) -> None:
    snapshots_df = conform.conform_five_day(pulls.accepted_rows(keyed=False))
    append_unseen(store, FIVE_DAY_HISTORY, snapshots_df, batch, pulls.stamps)


def _upsert_five_day(store: Store, pulls: AuditedPulls, batch: str) -> None:
    snapshots_df = conform.conform_five_day(pulls.accepted_rows(keyed=True))
    store.upsert(FIVE_DAY_FALLBACK, conform.fit_fallback_widths(snapshots_df))


def _append_daily(store: Store, pulls: AuditedPulls, batch: str) -> None:
    snapshots_df = conform.conform_daily(pulls.accepted_rows(keyed=False))
    append_unseen(store, DAILY_HISTORY, snapshots_df, batch, pulls.stamps)


def _append_daily_fallback(store: Store, pulls: AuditedPulls, batch: str) -> None:
    snapshots_df = conform.fit_fallback_widths(
        conform.conform_daily(pulls.accepted_rows(keyed=False))
    )
    append_unseen(store, DAILY_FALLBACK, snapshots_df, batch, pulls.stamps)


ENERGY_UPSERT = Load(ENERGY, SOLAR_VALUES, _upsert_energy)
POWER_UPSERT = Load(POWER, SOLAR_POWER_VALUES, _upsert_power)
PRODUCTION_APPEND = Load(ENERGY, SOLAR_PRODUCTION, _append_production)
FIVE_DAY_APPEND = Load(FIVE_DAY, FIVE_DAY_HISTORY, _append_five_day)
FIVE_DAY_UPSERT = Load(FIVE_DAY, FIVE_DAY_FALLBACK, _upsert_five_day)
DAILY_APPEND = Load(DAILY, DAILY_HISTORY, _append_daily)
DAILY_APPEND_FALLBACK = Load(DAILY, DAILY_FALLBACK, _append_daily_fallback)

READING_LOADS = (ENERGY_UPSERT, POWER_UPSERT, PRODUCTION_APPEND)
FORECAST_LOADS = (FIVE_DAY_APPEND, FIVE_DAY_UPSERT, DAILY_APPEND, DAILY_APPEND_FALLBACK)


class LoadStoppedError(Exception):
    """Raised when a job stops on request between target writes. Rerun the job to finish it."""


class StoreWriteError(OSError):
    """A batch failed in the stores named in ``errors``. All other stores received it."""

    def __init__(self, errors: dict[str, Exception]):
        super().__init__(
            "; ".join(f"the {name} failed: {error}" for name, error in errors.items())
        )
        self.errors = errors
        self.__cause__ = next(iter(errors.values()))


class Loader:
    """Loads one input batch into the stores. Use it as a context manager.

    Feeds and targets are independent of each other and are written concurrently. After a store
    fails, its remaining writes are skipped while the other is loaded in full; ``StoreWriteError``
    is raised on exit. Every write is idempotent.

    Args:
        batch: The name under which appended rows are stored. A retry after a failure
            should use the same name and the same input.
        should_stop: Checked before each target write; if true, ``LoadStoppedError`` is raised.
        keep_staged: Whether to stage in the stores' staging tables, or only in scratch space.
        homes: The names of the stores to write to.
    """

    def __init__(
        self,
        stores: Stores,
        loads: Sequence[Load] = (),
        batch: str | None = None,
        should_stop: Callable[[], bool] | None = None,
        keep_staged: bool = True,
        homes: Collection[str] = (WAREHOUSE, FALLBACK),
    ):
        self.stores = stores
        self.batch = batch or uuid.uuid4().hex
        self._loads = loads
        self._should_stop = should_stop
        self._keep_staged = keep_staged
        self._homes = homes
        self._errors: dict[str, Exception] = {}
        self._scratch = ScratchSpace(stores.spark)

    def __enter__(self) -> Loader:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        self._scratch.close()
        if self._errors and not exc_type:
            raise StoreWriteError(self._errors)

    def deliver(
        self, store_name: str, write: Callable[..., None], *args: object
    ) -> None:
        """Call ``write(store, *args)``, unless the store has failed or is not in ``homes``."""
        if store_name in self._homes and store_name not in self._errors:
            try:
                write(self.stores.by_name()[store_name], *args)
            except Exception as error:
                self._errors.setdefault(store_name, error)

    def load_payloads(self, payloads_df: DataFrame) -> DataFrame:
        """Validate, quarantine, stage and load the payloads of the configured feeds.

        Returns the responses with their verdicts, readable until the ``with`` block ends.
        """
        feeds = list(dict.fromkeys(load.feed for load in self._loads))
        deduplicated_df = responses.distinct_responses(
            responses.filter_by_feeds(payloads_df, *feeds)
        )
        validated_df = self.screen(deduplicated_df, feeds)
        self._together(
            partial(self.quarantine, validated_df),
            partial(self.load_feeds, validated_df, *feeds),
        )
        return validated_df

    def screen(
        self, deduplicated_df: DataFrame, feeds: Sequence[Feed] = FEEDS
    ) -> DataFrame:
        """Validate each response once; the result is readable until the ``with`` block ends."""
        return self._scratch.save(responses.validate_responses(deduplicated_df, feeds))

    def quarantine(self, validated_df: DataFrame) -> None:
        """Write rejected responses to the warehouse with their body and rejection reason."""
        rejected_df = responses.get_rejected_responses(validated_df)
        self.deliver(
            WAREHOUSE, append_unseen, REJECTED_PAYLOADS, rejected_df, self.batch
        )

    def load_feeds(self, validated_df: DataFrame, *feeds: Feed) -> None:
        """Decode, stage and load the accepted responses of ``feeds``."""

        def load_feed(feed: Feed) -> None:
            decoded_df = feed.decode(responses.accepted(validated_df, feed))
            self.stage_and_load(feed, conform.empty_text_as_null(decoded_df))

        self._together(*(partial(load_feed, feed) for feed in feeds))

    def stage_and_load(self, feed: Feed, df: DataFrame) -> None:
        """Overwrite the feed's staging table in each store, and load its targets from ``df``."""
        # Not cached: all readers but one would hold their cores idle while the cache is filled.
        staged_df = self._scratch.save(feed.staging.conform(df))

        def write_staging(store: Store) -> None:
            store.replace(feed.staging, staged_df)

        store_names = self._homes if self._keep_staged else ()
        staging_writes = (
            partial(self.deliver, name, write_staging) for name in store_names
        )
        self._together(*staging_writes, partial(self.load_staged, feed, staged_df))

    def load_staged(self, feed: Feed, staged_df: DataFrame) -> None:
        """Audit a feed's staged pulls and load them, if any target is loaded from that feed."""
        if any(load.feed is feed for load in self._loads):
            self.load_audited(feed, self.audit(feed, staged_df))

    def audit(self, feed: Feed, staged_df: DataFrame) -> AuditedPulls:
        return AuditedPulls.of(staged_df, feed, self._scratch.save)

    def load_audited(self, feed: Feed, pulls: AuditedPulls) -> None:
        """Write the feed's targets, and quarantine the pulls that they reject."""
        loads = [load for load in self._loads if load.feed is feed]
        writes = [partial(self._write, load, pulls) for load in loads if pulls.count]
        if pulls.flawed:
            writes.append(partial(self._quarantine_pulls, feed, loads, pulls))
        self._together(*writes)

    def stop_if_asked(self, next_target: Table) -> None:
        if self._should_stop and self._should_stop():
            raise LoadStoppedError(
                f"batch {self.batch} stopped before {next_target.name}"
            )

    def _write(self, load: Load, pulls: AuditedPulls) -> None:
        self.stop_if_asked(load.target)
        self.deliver(load.target.home, load.write, pulls, self.batch)

    def _quarantine_pulls(
        self, feed: Feed, loads: Sequence[Load], pulls: AuditedPulls
    ) -> None:
        targets = (load.target for load in loads)
        rejected_by_target = {
            target.name: pulls.rejected(keyed=bool(target.key)) for target in targets
        }
        rejected_df = broadcast_if_small(
            union_with_label("target", rejected_by_target), pulls.flawed * len(loads)
        )
        quarantine_df = pulls.rows.join(rejected_df, PULL_KEY)

        def write_quarantine(store: Store) -> None:
            day_sizes = DaySizes.of(
                pulls.audit.join(rejected_df, PULL_KEY), feed.quarantine, "row_count"
            )
            append_unseen(
                store,
                feed.quarantine,
                quarantine_df,
                self.batch,
                pulls.stamps,
                day_sizes,
            )

        self.deliver(WAREHOUSE, write_quarantine)

    def _together(self, *actions: Callable[[], None]) -> None:
        run_concurrently(self.stores.spark, actions)
