"""Response sources that call the live services or replay recorded payloads."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from heliospark.feeds import Feed
from heliospark.functions.times import day_of
from heliospark.operators.joins import join_without_broadcast
from heliospark.operators.responses import distinct_responses, filter_by_feeds
from heliospark.sources import http_client
from heliospark.sources.requests import with_windows
from heliospark.tables import RESPONSES, RESPONSE_KEY

# Pickle the client module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(http_client)

_REQUEST_COLUMNS = ["site_id", "feed", "load_id", "as_of"]


class Source(Protocol):
    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return one payload row per request, with its ``request_path``.

        The status is null if no response was received.
        """


@dataclass(frozen=True)
class HttpSource:
    """Fetches on the executors, with at most ``tasks * connections_per_task`` concurrent requests.

    The result is lazy, and every evaluation resends the requests. Write it out before reusing it.
    """

    client: http_client.HttpClient
    tasks: int = 8
    connections_per_task: int = 4

    def fetch(self, requests: DataFrame) -> DataFrame:
        url_columns = {
            name
            for endpoint in self.client.endpoints.values()
            for name in endpoint.columns
        }
        passthrough_columns = [*_REQUEST_COLUMNS, "request_path"]
        input_df = requests.select(*sorted(url_columns.union(passthrough_columns)))
        fetch_batches = self.client.batch_function(
            passthrough_columns, self.connections_per_task
        )
        schema = ", ".join(
            f"{name} {RESPONSES.columns[name]}"
            for name in (*passthrough_columns, "status", "body")
        )
        responses = input_df.repartition(self.tasks, *RESPONSE_KEY).mapInArrow(
            fetch_batches, schema
        )
        return RESPONSES.conform(responses)


@dataclass(frozen=True)
class RecordedSource:
    """Replays recorded payloads to rerun an extract without calling the services."""

    payloads: DataFrame

    def requests(self, *feeds: Feed) -> DataFrame:
        """Return the distinct recorded requests for ``feeds``, with their rolling windows."""
        recorded_requests = (
            filter_by_feeds(self.payloads, *feeds).select(*_REQUEST_COLUMNS).distinct()
        )
        return with_windows(recorded_requests, day_of("as_of"))

    def fetch(self, requests: DataFrame) -> DataFrame:
        responses = distinct_responses(self.payloads.drop("load_id"))
        return RESPONSES.conform(
            join_without_broadcast(requests, responses, RESPONSE_KEY, "left")
        )
