"""Extract jobs that fetch responses and write them to the archive or to CSV folders."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, when

from heliospark.feeds import ENERGY, POWER, Feed
from heliospark.folders import materialize
from heliospark.operators.responses import (
    HTTP_OK,
    accepted,
    decode_accepted,
    validate_responses,
)
from heliospark.sources import reading_bodies
from heliospark.sources.addresses import request_path
from heliospark.sources.archive import Archive
from heliospark.sources.csv_folders import write_csv
from heliospark.sources.requests import build_run_requests
from heliospark.sources.services import Source
from heliospark.tables import RESPONSE_KEY


def fetch_feeds(
    sites: DataFrame,
    source: Source,
    archive: Archive,
    as_of: datetime,
    path_templates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fetch all four feeds for every site, archive the responses and return the archived rows.

    A rerun with the same ``as_of`` only sends requests that have no archived response.
    """
    return archive.read(
        archive.add(build_run_requests(sites, as_of, path_templates), source.fetch)
    )


def fetch_from_site_paths(
    due_requests: DataFrame,
    site_registry: DataFrame,
    path_templates: Mapping[str, str],
    source: Source,
    archive: Archive,
) -> DataFrame:
    """Send ``due_requests`` to site-specific paths, archive the responses and return each outcome.

    ``due_requests`` has ``site_id``, ``feed``, ``load_id`` and ``as_of`` columns. A feed's path
    template may reference any column of ``site_registry``. The ``outcome`` is ``fetched``,
    ``failed``, or ``no_address`` if the site or a path parameter is missing, in which case no
    request is sent.
    """
    requests = due_requests.select(*RESPONSE_KEY, "load_id").join(
        site_registry, "site_id", "left"
    )
    requests = materialize(
        requests.withColumn("request_path", request_path(path_templates))
    )
    has_path = col("request_path").isNotNull()
    loads = archive.add(requests.where(has_path), source.fetch)
    responses = archive.read(loads, list(path_templates), with_paths=True).select(
        *RESPONSE_KEY, "request_path", "status", sha2("body", 256).alias("body_sha256")
    )
    outcome = when(~has_path, "no_address").when(col("status") == HTTP_OK, "fetched")
    return (
        requests.select(*RESPONSE_KEY)
        .join(responses, RESPONSE_KEY, "left")
        .withColumn("outcome", outcome.otherwise("failed"))
        .select(*RESPONSE_KEY, "request_path", "outcome", "status", "body_sha256")
    )


def extract_readings(
    requests: DataFrame, source: Source, archive: Archive
) -> DataFrame:
    """Fetch and archive energy and power responses, then parse their loads into typed rows."""
    responses = archive.read(
        archive.add(requests, source.fetch), [ENERGY.name, POWER.name]
    )
    readings = reading_bodies.decode(
        accepted(validate_responses(responses, [ENERGY, POWER]), ENERGY, POWER)
    )
    reading_time = col("date").cast("timestamp_ntz").alias("reading_time")
    return readings.select(*RESPONSE_KEY, "line_no", reading_time, "value")


def extract_to_csv(feed: Feed, requests: DataFrame, source: Source, root: str) -> str:
    """Flatten accepted responses into the feed's CSV folder under ``root`` and return its path."""
    return write_csv(decode_accepted(source.fetch(requests), feed), feed.staging, root)
