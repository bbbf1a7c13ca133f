"""Tests for ties, gaps and thresholds in analyses and metrics, using hand-calculated expected values."""

from datetime import date

import pytest

from quintal.operators import dashboards, trends
from quintal.operators.enrichment import enrich, with_anomaly_scores
from quintal.operators.rescreening import detect_anomalies_iteratively
from quintal.schema import STATE_SHAPES
from tests.support import day, make_df, price_overrides, quotes, collect_sorted_tuples


def dated(prices: dict[date, float]) -> list[dict]:
    return [
        {"arrival_date": arrival_date, "modal_price": float(price)}
        for arrival_date, price in prices.items()
    ]


@pytest.mark.parametrize(("last_day", "previous"), [(15, 100), (28, 200), (29, 300)])
def test_partial_month_is_compared_with_same_days_of_previous_month(
    spark, last_day, previous
):
    january_prices = {
        date(2024, 1, 15): 100,
        date(2024, 1, 16): 300,
        date(2024, 1, 31): 500,
    }
    df = quotes(spark, dated(january_prices | {date(2024, 2, last_day): 600}))
    changes = collect_sorted_tuples(
        trends.month_over_month(df), "year_month", "previous_price"
    )
    assert changes == [("2024-01", None), ("2024-02", previous)]


def test_rolling_metrics_average_quotes_or_daily_medians(spark):
    df = quotes(
        spark,
        price_overrides([10, 10, 40]) + price_overrides([100], arrival_date=day(2)),
    )
    assert collect_sorted_tuples(trends.weighted_rolling(df).drop("commodity")) == [
        (day(0), 20, 3, 20),
        (day(1), None, 3, 20),
        (day(2), 100, 4, 40),
    ]
    assert collect_sorted_tuples(trends.median_trend(df), "rolling_30d_median_avg") == [
        (10,),
        (55,),
    ]


def test_iterative_detection_finds_anomalies_masked_by_extreme_outlier(spark):
    df = quotes(spark, price_overrides([100.1] * 20 + [1e15, 5_000, 5_000, 130]))
    assert collect_sorted_tuples(
        detect_anomalies_iteratively(df), "screen_round", "modal_price"
    ) == [
        (1, 1e15),
        (2, 5_000),
        (2, 5_000),
        (3, 130),
    ]


def test_shade_is_zero_when_color_scale_has_zero_range(spark):
    shapes_df = make_df(
        spark, [{"feature_id": 1, "st_nm": "Goa"}, {"feature_id": 2}], STATE_SHAPES
    )
    map_df = dashboards.state_price_map(quotes(spark, [{}]), shapes_df)
    assert collect_sorted_tuples(map_df, "feature_id", "scale_low", "shade") == [
        (1, 100, 0),
        (2, 100, None),
    ]
