"""Fetch data from the live REST service on the executors.

A run's concurrency limit is enforced across the cluster without coordination: its ids are assigned
round-robin to as many *lanes* as the limit allows, and each lane sends requests sequentially. Every
attempt, even a failed one, becomes a log row, so Spark task retries never multiply request retries.
"""

import base64
import http.client
import math
import queue
import random
import re
import ssl
import sys
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import count, islice
from typing import NamedTuple, Protocol
from urllib.parse import SplitResult, unquote, urlsplit
from urllib.request import getproxies, proxy_bypass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tasktally.functions.answers import (
    FINAL_STATUS_CLASSES,
    INITIAL_BACKOFF_SECONDS,
    RETRYABLE_FAILURES,
)
from tasktally.schemas import TABLE_SCHEMAS

# Service endpoints and the default request timeout.
TODO_PATH = "/todos/{request_id}"
USERS_PATH = "/users"
TIMEOUT_SECONDS = 10.0

_CONNECTION_CLASSES = {
    "http": http.client.HTTPConnection,
    "https": http.client.HTTPSConnection,
}
_BASE_URL_PATTERN = re.compile(
    r"(?ia)https?://(\[[0-9a-f:]+\]|[\w{}.-]+)(:(\d|\{site_id\})+)?(/[!-~]*)?"
)
_MAX_CONCURRENT_LANES_PER_TASK = 128
_ROWS_PER_BATCH = 256


class Response(NamedTuple):
    """The result of one attempt: an HTTP status and body, or a failure reason."""

    status: int | None = None
    body: str | None = None
    failure: str | None = None

    def calls_for_retry(self) -> bool:
        """Return whether the request should be retried, provided it has attempts left."""
        if self.status is None:
            return self.failure in RETRYABLE_FAILURES
        return self.status // 100 not in FINAL_STATUS_CLASSES


class Connection(Protocol):
    """A connection to a site, used by a single lane."""

    def get(self, path: str) -> Response:
        """Send one GET request. Failures are returned in the response instead of raised."""

    def close(self) -> None:
        """Close the connection."""


class HttpConnection:
    """A keep-alive HTTP or HTTPS connection that does not follow redirects.

    Uses the proxy set in the executor's ``HTTP_PROXY``, ``HTTPS_PROXY`` or ``ALL_PROXY``, unless
    the host is listed in ``NO_PROXY``.
    """

    def __init__(self, base_url: str, timeout: float):
        url = urlsplit(base_url)
        self._prefix = url.path.rstrip("/")
        self._headers = {"Accept": "application/json"}
        proxy = _proxy_for(url)
        host_args = (proxy.hostname, proxy.port or 80) if proxy else (url.netloc,)
        self._http = _CONNECTION_CLASSES[url.scheme](*host_args, timeout=timeout)
        if proxy and url.scheme == "https":
            self._http.set_tunnel(url.netloc, headers=_proxy_auth_headers(proxy))
        elif proxy:
            self._prefix = f"http://{url.netloc}{self._prefix}"
            self._headers |= _proxy_auth_headers(proxy)

    def get(self, path: str) -> Response:
        """Send one GET request. After a failure, the next call reconnects."""
        try:
            response = self._ask(path)
            return Response(response.status, _decode_utf8(response.read()))
        except TimeoutError:
            failure = "timeout"
        except OSError:
            failure = "network"
        except http.client.HTTPException:
            failure = "protocol"
        self.close()
        return Response(failure=failure)

    def close(self) -> None:
        """Close the socket, if it is open."""
        self._http.close()

    def _ask(self, path: str) -> http.client.HTTPResponse:
        """Send the request, reconnecting if a reused socket is stale.

        A server may close an idle socket at any time, so this does not count as an extra attempt.
        """
        is_reused = self._http.sock is not None
        try:
            self._http.request("GET", self._prefix + path, headers=self._headers)
            return self._http.getresponse()
        except (ConnectionError, ssl.SSLEOFError):
            if not is_reused:
                raise
        self.close()
        return self._ask(path)


class InvalidUrlConnection:
    """A stub connection for a site with a missing or invalid URL. Failures are not retryable."""

    def get(self, path: str) -> Response:
        """Return a protocol failure immediately."""
        return Response(failure="protocol")

    def close(self) -> None:
        """Do nothing, as no socket was opened."""


@dataclass(frozen=True)
class Service:
    """REST client. ``base_url`` may contain ``{site_id}``; if unset, each site's URL is used."""

    base_url: str | None = None
    timeout: float = TIMEOUT_SECONDS
    first_wait: float = INITIAL_BACKOFF_SECONDS
    connect: Callable[[str, float], Connection] = HttpConnection
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if self.base_url is not None and not _is_valid_base_url(self.base_url):
            raise ValueError(f"{self.base_url!r} is not an http:// or https:// address")

    def work_lane(self, lane: dict, deadline: float = math.inf) -> Iterator[dict]:
        """Send a lane's requests for one run sequentially, yielding one log row per attempt.

        Once the monotonic clock passes ``deadline``, finish the current request and stop.
        """
        if lane["first_id"] is None:
            request_ids = [None]
        else:
            request_ids = range(lane["first_id"], lane["last_id"] + 1, lane["step"])
        run_fields = {"run_id": lane["run_id"], "site_id": lane["site_id"]}
        url = self.base_url.format(**run_fields) if self.base_url else lane["base_url"]
        client = (
            self.connect(url, self.timeout)
            if _is_valid_base_url(url)
            else InvalidUrlConnection()
        )
        with closing(client) as connection:
            for request_id in request_ids:
                path = (
                    USERS_PATH
                    if request_id is None
                    else TODO_PATH.format(request_id=request_id)
                )
                for attempt in self._attempts(connection, path, lane["max_retries"]):
                    yield {"request_id": request_id, **run_fields, **attempt}
                if time.monotonic() >= deadline:
                    return

    def _attempts(
        self, connection: Connection, path: str, max_attempts: int
    ) -> Iterator[dict]:
        for attempt_index in range(max_attempts):
            if attempt_index:
                self.sleep(self.first_wait * 2 ** (attempt_index - 1))
            sent_at = datetime.now(timezone.utc)
            start_time = time.monotonic()
            response = connection.get(path)
            yield {
                "attempt": attempt_index + 1,
                "sent_at": sent_at,
                "elapsed_ms": int((time.monotonic() - start_time) * 1000),
                "logged_at": datetime.now(timezone.utc),
                **response._asdict(),
            }
            if not response.calls_for_retry():
                return


def fetch_lanes(lanes: DataFrame, service: Service, budget_seconds: float) -> DataFrame:
    """Return the response log for all lanes. Every action resends the requests, so write it once.

    Each lane lists its request ranges in ``stints``. A range has a ``run_id``, ``site_id``,
    ``base_url`` and ``max_retries``, and fetches every ``step``-th todo from ``first_id`` to
    ``last_id``. If ``first_id`` is null, it fetches the users and logs a null ``request_id``.

    After ``budget_seconds``, a task starts no new requests except the first in each of its initial
    lanes. Lane order is randomized per call, so slow lanes cannot keep starving the same lanes.
    """
    schema = TABLE_SCHEMAS["todo_responses"]
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deadline = time.monotonic() + budget_seconds
        lane_indices = count()

        def fetch_ranges(request_ranges: list[dict], lane_index: int) -> Iterator[dict]:
            for i, request_range in enumerate(request_ranges):
                if time.monotonic() < deadline or (
                    i == 0 and lane_index < _MAX_CONCURRENT_LANES_PER_TASK
                ):
                    yield from service.work_lane(request_range, deadline)

        for batch in batches:
            with closing(
                _run_lanes_concurrently(
                    map(fetch_ranges, batch["stints"].tolist(), lane_indices)
                )
            ) as log:
                while rows := list(islice(log, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Pickle this module by value so the package need not be installed on the executors.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    num_partitions = int(lanes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    random_key = F.xxhash64(F.lit(random.getrandbits(31)), "stints")
    return (
        lanes.repartition(num_partitions, random_key)
        .sortWithinPartitions(random_key)
        .mapInArrow(fetch_partition, schema)
    )


def _run_lanes_concurrently(lanes: Iterable[Iterator[dict]]) -> Iterator[dict]:
    """Run the I/O-bound lanes in a thread pool and yield their rows as they arrive."""
    row_queue = queue.Queue(_ROWS_PER_BATCH)
    stop_event = threading.Event()

    def enqueue_rows(lane: Iterator[dict]) -> None:
        try:
            while not stop_event.is_set() and (row := next(lane, None)):
                row_queue.put(row)
        finally:
            row_queue.put(None)

    with ThreadPoolExecutor(_MAX_CONCURRENT_LANES_PER_TASK) as pool:
        futures = [pool.submit(enqueue_rows, lane) for lane in lanes]
        queued_rows = (row for _ in futures for row in iter(row_queue.get, None))
        try:
            for row in queued_rows:
                yield row
        finally:
            # If the task ends early, drain the queue to unblock threads waiting to write to it.
            stop_event.set()
            for _ in queued_rows:
                pass
    for future in futures:
        future.result()


def _is_valid_base_url(base_url: str | None) -> bool:
    return bool(base_url and _BASE_URL_PATTERN.fullmatch(base_url))


def _proxy_for(url: SplitResult) -> SplitResult | None:
    proxies = getproxies()
    proxy = proxies.get(url.scheme) or proxies.get("all")
    if not proxy or proxy_bypass(url.netloc):
        return None
    parts = urlsplit(proxy if "://" in proxy else f"http://{proxy}")
    if parts.scheme != "http":
        raise ValueError(f"only http:// proxies are supported, not {parts.scheme}://")
    return parts


def _proxy_auth_headers(proxy: SplitResult) -> dict[str, str]:
    if proxy.username is None:
        return {}
    credentials = unquote(f"{proxy.username}:{proxy.password or ''}")
    return {
        "Proxy-Authorization": f"Basic {base64.b64encode(credentials.encode()).decode()}"
    }


def _decode_utf8(content: bytes) -> str | None:
    """Decode a JSON body as UTF-8. Return None if invalid, to avoid storing corrupted text."""
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return None
