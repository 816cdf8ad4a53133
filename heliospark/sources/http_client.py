"""HTTP client that sends requests and captures responses on the executors."""

from __future__ import annotations

import os
import string
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa

Transport = Callable[[str, float], tuple[int, bytes]]
Response = tuple[int | None, str | None]

NO_RESPONSE: Response = (None, None)
_RETRYABLE_STATUSES = {None, 429, 500, 502, 503, 504}


@dataclass(frozen=True)
class Endpoint:
    """API endpoint configuration for a feed.

    Attributes:
        url: A URL template. ``{key}`` is replaced with the API key, and any other field with the
            request column of that name, as in ``https://host{request_path}&api_key={key}``.
        key_variable: The environment variable that holds the API key on the executors. The key
            is read there and never appears in a query plan, table or message.
    """

    url: str
    key_variable: str | None = None

    @property
    def columns(self) -> set[str]:
        return {
            field for _, field, _, _ in string.Formatter().parse(self.url) if field
        } - {"key"}


def urllib_transport(url: str, timeout: float) -> tuple[int, bytes]:
    """Send a GET request, failing if the response is stalled or incomplete after ``timeout``."""
    deadline = time.monotonic() + timeout
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        chunks = []
        while chunk := response.read1(65536):
            if time.monotonic() > deadline:
                raise TimeoutError
            chunks.append(chunk)
        # A file: URL, used to replay saved responses, has no status code.
        return response.status or 200, b"".join(chunks) + response.read()


@dataclass(frozen=True)
class HttpClient:
    """Calls endpoints by feed name, with a timeout and exponential backoff between retries."""

    endpoints: Mapping[str, Endpoint]
    transport: Transport = urllib_transport
    timeout_seconds: float = 30.0
    attempts: int = 3
    first_wait_seconds: float = 1.0

    def ask(self, request: Mapping[str, object]) -> Response:
        """Fetch the response status and body. Return ``NO_RESPONSE`` if a URL field has no value."""
        endpoint = self.endpoints[request["feed"]]
        if any(request[name] in (None, "") for name in endpoint.columns):
            return NO_RESPONSE
        api_key = os.environ[endpoint.key_variable] if endpoint.key_variable else ""
        fields = {name: _escape(name, request[name]) for name in endpoint.columns}
        url = endpoint.url.format(key=_escape("key", api_key), **fields)

        status, body = self._ask_once(url)
        for retry in range(self.attempts - 1):
            if status not in _RETRYABLE_STATUSES:
                break
            time.sleep(self.first_wait_seconds * 2**retry)
            status, body = self._ask_once(url)

        # Redact the API key, since error pages often echo the request URL.
        if api_key and body:
            body = body.replace(api_key, "<key>").replace(
                _escape("key", api_key), "<key>"
            )
        return status, body

    def batch_function(
        self, kept: Sequence[str], connections: int
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Build a ``mapInArrow`` function yielding the ``kept`` columns, ``status`` and ``body``."""

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Responses are much larger than requests, so slice each batch to limit memory use.
            slice_size = 32 * connections
            with ThreadPoolExecutor(connections) as pool:
                for batch in batches:
                    for start in range(0, batch.num_rows, slice_size):
                        requests = batch.slice(start, slice_size)
                        statuses, bodies = zip(
                            *pool.map(self.ask, requests.to_pylist())
                        )
                        yield (
                            requests.select(kept)
                            .append_column("status", pa.array(statuses, pa.int32()))
                            .append_column("body", pa.array(bodies, pa.string()))
                        )

        return fetch_batches

    def _ask_once(self, url: str) -> Response:
        try:
            status, content = self.transport(url, self.timeout_seconds)
        except Exception:
            # One failure must not abort other requests, and the error message may leak the API key.
            return NO_RESPONSE
        return status, content.decode("utf-8", errors="replace")


def _escape(field: str, value: object) -> str:
    return urllib.parse.quote(
        str(value), safe="/?&=:%" if field == "request_path" else ""
    )
