"""Streaming job behaviour with late data, restarts and replayed batches."""

import os
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from quintal import cli, filesystem
from quintal.streaming.monthly_prices import maintain_monthly_prices
from quintal.streaming.quote_dedup import store_unseen_quotes
from quintal.streaming.volatility_alerts import raise_alerts
from tests.support import (
    day,
    price_overrides,
    quotes,
    make_raw_df,
    stop_at,
    collect_sorted_tuples,
)

CSV_HEADER = "state,district,market,commodity,variety,grade,date,min_price,max_price,modal_price\n"
CSV_LINE = "Goa,North,Mapusa,Onion,,,2024-01-01,1,3,2\n"
NEXT_YEAR = datetime(2025, 6, 1)


def run_with_interruptions(job, *args):
    """Fail a job just before it publishes, then just after, and finally run it to completion."""
    original_write_text = filesystem.write_text

    def write_then_fail(*write_args):
        original_write_text(*write_args)
        raise RuntimeError("simulated stop")

    with stop_at(filesystem, "write_text"):
        job(*args)
    with mock.patch.object(filesystem, "write_text", write_then_fail):
        with pytest.raises(Exception, match="simulated stop"):
            job(*args)
    job(*args)


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


def test_dedup_drops_duplicates_and_keeps_late_quotes(spark, inbox, output):
    make_raw_df(spark, [{}, {"commodity": "Tea"}]).write.parquet(inbox)
    store_unseen_quotes(inbox, output)
    late_rows = [{"market": "MAPUSA "}, {"arrival_date": "2001-01-01"}]
    late_df = make_raw_df(spark, [row | {"landed_at": NEXT_YEAR} for row in late_rows])
    late_df.write.parquet(inbox, "append")
    run_with_interruptions(store_unseen_quotes, inbox, output)
    assert collect_sorted_tuples(output.read("quotes"), "first_landed_date") == [
        (day(1),),
        (NEXT_YEAR.date(),),
    ]


def test_late_row_updates_monthly_aggregate_exactly_once(spark, inbox, output):
    quotes(
        spark, price_overrides([10]) + price_overrides([5], state="Odisha")
    ).write.parquet(inbox)
    assert cli.main(["stream", "monthly-prices", inbox, f"--output={output.root}"]) == 0
    quotes(spark, price_overrides([30], loaded_at=NEXT_YEAR)).write.parquet(
        inbox, "append"
    )
    run_with_interruptions(maintain_monthly_prices, inbox, output)
    assert collect_sorted_tuples(output.read("monthly_prices")) == [
        ("Onion", "Goa", "2024-01", 2, 20, 10, 30, 1),
        ("Onion", "Odisha", "2024-01", 1, 5, 5, 5, 0),
    ]
    assert len(list(Path(output.root).glob("_checkpoint/state/0/[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_quote_triggers_alert_without_changing_earlier_alerts(
    spark, inbox, output
):
    on_time_rows = price_overrides([100]) + price_overrides(
        [300], arrival_date=day(29), loaded_at=datetime(2024, 1, 31)
    )
    quotes(spark, on_time_rows).write.parquet(inbox)
    raise_alerts(inbox, output)
    late_rows = price_overrides(
        [500], arrival_date=day(10), loaded_at=NEXT_YEAR, price_record_id=3
    )
    quotes(spark, late_rows).write.parquet(inbox, "append")
    run_with_interruptions(raise_alerts, inbox, output)
    assert collect_sorted_tuples(
        output.read("alerts"), "price_record_id", "known_30d_avg"
    ) == [(2, 200), (3, 300)]
    assert output.read("history").count() == 3
