"""Tests for the digest delivery queue. All email addresses are fictitious."""

from __future__ import annotations

from heliospark.operators.spans import Span
from heliospark.plans.subscriptions import (
    DELIVERY_QUEUE,
    UNUSABLE_SUBSCRIPTIONS,
    queue_deliveries,
)
from heliospark.tables import SITES, SUBSCRIPTIONS
from tests.builders import make_df, january_date
from tests.comparison import collect_sorted_rows

EMAIL_ADDRESS = "ö@mail.invalid"


def test_deliveries_are_deduplicated_across_overlapping_runs_and_subscriptions(
    spark, stores
):
    subscription_rows = [
        (1, 1, " Ö@mail.invalid", "Weekly ", january_date(2)),
        (2, 1, EMAIL_ADDRESS, "weekly"),
        (3, 1, EMAIL_ADDRESS, "daily", january_date(3), january_date(4)),
        (4, 1, EMAIL_ADDRESS, "monthly"),
        (5, 1, EMAIL_ADDRESS, "daily", january_date(7), january_date(6)),
        (6, 2, EMAIL_ADDRESS, "daily"),
        (7, 1, "  ", "daily"),
        (8, 1, EMAIL_ADDRESS, "daily\t"),
    ]
    subscriptions_df = make_df(spark, SUBSCRIPTIONS, subscription_rows)
    sites_df = make_df(spark, SITES, [(1,)])
    for start_day, end_day in ((1, 3), (3, 9), (1, 9)):
        run_dates = Span(january_date(start_day), january_date(end_day))
        queue_deliveries(stores.warehouse, subscriptions_df, sites_df, run_dates)

    assert collect_sorted_rows(stores.read(DELIVERY_QUEUE)) == [
        (1, EMAIL_ADDRESS, "daily", january_date(3), 3, 1),
        (1, EMAIL_ADDRESS, "daily", january_date(4), 3, 1),
        (1, EMAIL_ADDRESS, "monthly", january_date(1), 4, 1),
        (1, EMAIL_ADDRESS, "weekly", january_date(1), 2, 1),
        (1, EMAIL_ADDRESS, "weekly", january_date(8), 1, 2),
    ]
    invalid_df = stores.read(UNUSABLE_SUBSCRIPTIONS).select("subscription_id", "reason")
    assert collect_sorted_rows(invalid_df) == [
        (6, "unknown_site"),
        (7, "no_recipient"),
        (8, "unknown_frequency"),
    ]
