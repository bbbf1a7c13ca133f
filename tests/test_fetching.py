"""Tests for fetch planning, execution and landing. Responses and API keys are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from quintal import schema
from quintal.plans.fetch import FetchOptions, run_fetch
from quintal.queries import ingestion
from quintal.sources import tables
from quintal.sources.price_service import PriceService
from tests.support import day, make_df, collect_sorted_tuples


def runs(spark, *overrides):
    started_at = datetime(2024, 1, 11)
    defaults = {
        "feed_id": 1,
        "started_at": started_at,
        "full_refresh": False,
        "page_limit": 2,
    }
    rows = ({"run_id": n, **defaults, **row} for n, row in enumerate(overrides, 1))
    return make_df(spark, rows, schema.FETCH_RUNS)


def make_responses_df(spark, *overrides):
    defaults = {
        "run_id": 1,
        "request_date": day(0),
        "commodity": "Onion",
        "page_offset": 0,
    }
    indexed_overrides = enumerate(overrides, 1)
    rows = (
        {"response_id": n, "http_status": 200, **defaults, **row}
        for n, row in indexed_overrides
    )
    return make_df(spark, rows, schema.API_RESPONSES)


def page(record_count: int, **overrides) -> dict:
    return {
        "body": json.dumps({"records": [{"state": "Goa"}] * record_count}),
        **overrides,
    }


@pytest.fixture
def service():
    """Return a stub service with three Onion quotes per day and no Rice quotes.

    The first request for each page fails.
    """
    requested_urls = set()

    def stub_get(url, _timeout):
        query = {
            name: values[0] for name, values in parse_qs(urlsplit(url).query).items()
        }
        is_retry = url in requested_urls
        requested_urls.add(url)
        if not is_retry:
            return 200, '{"records": ['
        if (
            query["filters[commodity]"] == "Rice"
            and query["filters[arrival_date]"] == "02/01/2024"
        ):
            return None, None
        remaining = (
            3 - int(query["offset"]) if query["filters[commodity]"] == "Onion" else 0
        )
        return 200, json.dumps({"records": [{}] * min(remaining, int(query["limit"]))})

    return PriceService(
        "stub:", "made-up", 2, pause_seconds=0, first_retry_seconds=0, get=stub_get
    )


def test_fetch_paginates_retries_and_resumes_from_watermark(
    spark, tmp_path, output, service
):
    log_dir = str(tmp_path / "log")
    for options in (
        FetchOptions(single_date=day(0), started_at=datetime(2024, 1, 1)),
        FetchOptions(started_at=datetime(2024, 1, 2)),
    ):
        run_fetch(service, options, log_dir, output.child("watermarks"))
        records_df = ingestion.live_fetch_landing(spark, log_dir, output.root)

    assert records_df.count() == 6
    response_ids = collect_sorted_tuples(
        tables.api_responses(spark, log_dir), "response_id"
    )
    assert response_ids == [(n,) for n in range(1, 27)]
    backfill_ranges_df = ingestion.fetch_backfill_ranges(spark, log_dir)
    assert collect_sorted_tuples(backfill_ranges_df) == [(1, "Rice", day(1), day(1), 1)]
    assert output.child("watermarks").read("watermarks").first()[1] == date(2024, 1, 1)
    assert "made-up" not in repr(service)
