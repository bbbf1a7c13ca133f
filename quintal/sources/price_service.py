"""Client for a paginated HTTP price service. Requests run on the executors."""

import itertools
import json
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from quintal.rules import FETCH_ATTEMPTS, FETCH_PAUSE_SECONDS, FIRST_RETRY_SECONDS
from quintal.schema import API_RESPONSES, to_ddl

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HttpResponse = tuple[int | None, str | None]
_ATTEMPT_SCHEMA = to_ddl(
    {name: dtype for name, dtype in API_RESPONSES.items() if name != "response_id"}
)


def http_get(url: str, timeout_seconds: float) -> HttpResponse:
    """Send a GET request and return its status and body; both are None if there is no response."""
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class PriceService:
    """Price service client with rate limiting and retries. ``get`` can be any HTTP client."""

    url: str
    api_key: str = field(repr=False)
    page_limit: int = 1_000
    attempts: int = FETCH_ATTEMPTS
    timeout_seconds: float = 30.0
    pause_seconds: float = FETCH_PAUSE_SECONDS
    first_retry_seconds: float = FIRST_RETRY_SECONDS
    connections: int = 4
    get: Callable[[str, float], HttpResponse] = http_get

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch the planned requests, returning one row per page attempt for downstream validation.

        Each action on the result calls the service again, so materialize it immediately.
        """

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for request in batch.to_dict("records"):
                    for attempt in self._attempts(request):
                        yield pd.DataFrame([attempt])

        request_keys = requests.select("run_id", "request_date", "commodity")
        return request_keys.repartition(self.connections).mapInPandas(
            fetch_partition, _ATTEMPT_SCHEMA
        )

    def _attempts(self, request: dict) -> Iterator[dict]:
        """Yield each attempt, paginating until a page is not full or its retries are exhausted."""
        for offset in itertools.count(0, self.page_limit):
            for attempt in range(1, self.attempts + 1):
                backoff_seconds = self.first_retry_seconds * 2 ** (attempt - 2)
                time.sleep(self.pause_seconds if attempt == 1 else backoff_seconds)
                status, body = self.get(
                    self._page_url(request, offset), self.timeout_seconds
                )
                yield request | {
                    "page_offset": offset,
                    "attempt": attempt,
                    "fetched_at": pd.Timestamp.now("UTC").tz_localize(None),
                    "http_status": status,
                    "body": body,
                }
                record_count = _count_records(body) if status == 200 else None
                if record_count is not None:
                    break
            if record_count is None or record_count < self.page_limit:
                return

    def _page_url(self, request: dict, offset: int) -> str:
        # The service uses day-first dates.
        query_params = {
            "api-key": self.api_key,
            "format": "json",
            "limit": self.page_limit,
            "offset": offset,
            "filters[commodity]": request["commodity"],
            "filters[arrival_date]": f"{request['request_date']:%d/%m/%Y}",
        }
        return f"{self.url}?{urlencode(query_params)}"


def _count_records(body: str | None) -> int | None:
    """Return the number of records in a response body, or None if it is not a JSON object."""
    try:
        records = json.loads(body or "").get("records")
    except (ValueError, AttributeError):
        return None
    return len(records) if isinstance(records, list) else 0
