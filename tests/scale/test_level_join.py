"""Tests for joining quotes to their rolling averages."""

import re

from quintal.operators import enrichment
from tests.support import day, get_physical_plan, quotes, collect_sorted_tuples


def test_rolling_averages_are_shuffled_by_month_and_matched_by_day(spark):
    prices = {
        day(0): 10.0,
        day(1): 30.0,
        day(30): 50.0,
        day(31): 70.0,
        day(366): 5.0,
        None: 7.0,
    }
    df = quotes(
        spark,
        [
            {"arrival_date": arrival_date, "modal_price": prices[arrival_date]}
            for arrival_date in prices
        ],
    )
    enriched_df = enrichment.with_volatility(df)
    assert re.search(
        r"\) Exchange\nInput \[3\].*month_levels", get_physical_plan(enriched_df)
    )
    expected = list(enumerate([10, 20, 40, 60, 5, 7], 1))
    assert (
        collect_sorted_tuples(enriched_df, "price_record_id", "rolling_30d_avg")
        == expected
    )
