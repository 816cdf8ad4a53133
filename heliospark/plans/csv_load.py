"""Standalone job that loads the four extracted CSV folders into all eight target tables."""

from __future__ import annotations

from functools import partial

from heliospark.feeds import DAILY, ENERGY, FIVE_DAY, POWER, Feed
from heliospark.plans import combined
from heliospark.plans.loads import FORECAST_LOADS, READING_LOADS, Loader
from heliospark.session import run_concurrently
from heliospark.sources.csv_folders import read_csv
from heliospark.sources.stores import Stores
from heliospark.tables import COMBINED_WEATHER, PULL_KEY

ALL_LOADS = READING_LOADS + FORECAST_LOADS
ALL_TARGETS = (*(load.target for load in ALL_LOADS), COMBINED_WEATHER)


def load_csv_folders(
    stores: Stores, *, energy: str, power: str, five_day: str, daily: str
) -> None:
    """Stage each feed's folder in both stores, load the targets and refresh the combined table."""
    folders = {ENERGY: energy, POWER: power, FIVE_DAY: five_day, DAILY: daily}
    with Loader(stores, ALL_LOADS) as loader:

        def load_feed(feed: Feed) -> None:
            loader.stage_and_load(
                feed, read_csv(stores.spark, folders[feed], feed.staging)
            )

        run_concurrently(stores.spark, [partial(load_feed, feed) for feed in folders])
    pulls = stores.read(FIVE_DAY.staging)[PULL_KEY].union(
        stores.read(DAILY.staging)[PULL_KEY]
    )
    combined.refresh_after_load(stores.warehouse, pulls)
