"""Tests for batch job outputs, input validation and restart behavior."""

import csv
import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from quintal import filesystem
from quintal.operators import enrichment
from quintal.plans import refresh, warehouse
from quintal.schema import QUOTE_COLUMNS
from tests.support import (
    assert_same_rows,
    day,
    price_overrides,
    quotes,
    stop_at,
    collect_sorted_tuples,
)


def read_csv_rows(output, table_name) -> list[dict]:
    """Read a CSV table as an external consumer would: one file at a time, sorted by name."""
    (table_dir,) = output.folders(table_name)
    file_contents = (
        path.read_text(encoding="utf-8")
        for path in sorted(Path(table_dir).glob("*.csv"))
    )
    return [row for text in file_contents for row in csv.DictReader(text.splitlines())]


def test_merge_inserts_new_quotes_exactly_once_after_crash(spark, output):
    existing_rows = [
        {"price_record_id": 7, "variety": None},
        {"market": "B", "min_price": None},
    ]
    incoming_rows = [
        {"variety": "Unknown"},
        {"market": "B"},
        {"market": "A", "arrival_date": day(90)},
    ]
    batch_df = quotes(spark, incoming_rows).select(*QUOTE_COLUMNS)
    warehouse.store_records(quotes(spark, existing_rows), output)
    with stop_at(filesystem, "write_text"):
        warehouse.merge_batch(batch_df, output)
    for _ in range(2):
        merged_df = warehouse.merge_batch(batch_df, output)
        assert collect_sorted_tuples(
            merged_df, "price_record_id", "market", "inserted"
        ) == [
            (2, "B", False),
            (7, "Mapusa", False),
            (8, "B", True),
            (9, "A", True),
        ]


def test_refresh_with_late_row_reads_only_affected_partitions(spark, output):
    existing_rows = [{"arrival_date": day(n)} for n in range(0, 360, 5)]
    refresh.store_levels(quotes(spark, existing_rows), output)
    # Corrupt these month partitions so that reading any of them fails the test.
    for month in (202401, 202405, 202406, 202407, 202408, 202409, 202410):
        (part_file,) = Path(output.root).glob(
            f"levels/*/arrival_month={month}/*.parquet"
        )
        part_file.write_bytes(b"not to be read")
    new_rows = [
        {"arrival_date": day(n), "loaded_at": datetime(2025, 1, 1)} for n in (76, 360)
    ]
    changes_df = refresh.refresh_levels(quotes(spark, existing_rows + new_rows), output)
    assert collect_sorted_tuples(changes_df, "arrival_date") == [
        (day(n),) for n in (76, *range(80, 106, 5), 360)
    ]


@pytest.fixture
def loads(spark):
    """Return quotes at five-day intervals, each loaded the next day, plus one late-arriving quote."""
    rows = [
        {
            "arrival_date": day(n),
            "modal_price": 100.0 + n % 7,
            "loaded_at": datetime(2024, 1, 2) + timedelta(days=n),
        }
        for n in range(0, 150, 5)
    ]
    rows[0]["modal_price"] = 200.0
    rows += price_overrides(
        [9_000], arrival_date=day(61), loaded_at=datetime(2025, 1, 1)
    )
    return quotes(spark, rows)


def test_rolling_average_refresh_matches_full_rebuild_and_is_idempotent(output, loads):
    refresh.store_levels(loads.filter("year(loaded_at) = 2024"), output)
    changes = collect_sorted_tuples(
        refresh.refresh_levels(loads, output), "arrival_date", "change_type"
    )
    assert changes == [
        (day(61), "insert"),
        *((day(n), "update") for n in range(65, 91, 5)),
    ]
    versions = output.versions()
    assert refresh.refresh_levels(loads, output).isEmpty()
    assert output.versions() == versions
    rebuilt_df = enrichment.compute_rolling_averages(
        enrichment.aggregate_market_days(loads)
    )
    assert_same_rows(output.read("levels").drop("total"), rebuilt_df)


def test_score_restatement_matches_full_rebuild_and_is_idempotent(output, loads):
    refresh.store_scores(loads.filter("year(loaded_at) = 2024"), output)
    changes_df = refresh.restate_scores(loads, output)
    assert collect_sorted_tuples(changes_df, "price_record_id", "change_type") == [
        (1, "cleared")
    ]
    assert refresh.restate_scores(loads, output).isEmpty()
    assert_same_rows(output.read("scores"), enrichment.with_anomaly_scores(loads))


def test_rolling_average_refresh_populates_empty_table(output, loads):
    refresh.store_levels(loads.limit(0), output)
    assert (
        collect_sorted_tuples(refresh.refresh_levels(loads, output), "change_type")
        == [("insert",)] * 31
    )
