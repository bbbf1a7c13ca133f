"""Tests for shuffle behavior when comparing quotes with point-in-time averages."""

from quintal.operators import known_levels
from tests.support import (
    get_physical_plan,
    price_overrides,
    quotes,
    collect_sorted_tuples,
)


def test_only_volatile_loads_are_joined_to_quotes(spark):
    prices = {"calm": [99, 101], "low": [40, 120, 120, 120], "high": [80, 80, 80, 160]}
    records_df = quotes(
        spark,
        [
            row
            for market in prices
            for row in price_overrides(prices[market], market=market)
        ],
    )
    averages_df = known_levels.compute_point_in_time_averages(
        known_levels.aggregate_loads(records_df)
    )
    assert "string" not in dict(averages_df.dtypes).values()
    alerts_df = known_levels.volatility_alerts(records_df, averages_df)
    assert "LeftSemi" in get_physical_plan(alerts_df)
    assert collect_sorted_tuples(alerts_df, "market", "modal_price") == [
        ("high", 160),
        ("low", 40),
    ]
