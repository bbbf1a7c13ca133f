"""Boundary tests for rolling averages, anomaly scores and flags."""

import pytest

from quintal import scratch
from quintal.operators import enrichment
from tests.support import (
    assert_same_rows,
    day,
    price_overrides,
    quotes,
    collect_sorted_tuples,
)


def test_rolling_average_spans_thirty_calendar_days_with_equal_weights(spark):
    df = quotes(
        spark,
        [
            *price_overrides([90, 100, 110], arrival_date=day(0)),
            *price_overrides([200], arrival_date=day(29)),
            *price_overrides([400], arrival_date=day(30)),
            *price_overrides([7], arrival_date=day(31), district="South"),
        ],
    )
    averages_df = enrichment.compute_rolling_averages(
        enrichment.aggregate_market_days(df)
    )
    assert collect_sorted_tuples(
        averages_df, "arrival_date", "entries", "window_days", "rolling_30d_avg"
    ) == [
        (day(0), 3, 1, 100),
        (day(29), 1, 2, 150),
        (day(30), 1, 2, 300),
        (day(31), 1, 1, 7),
    ]


def test_series_with_null_keys_are_preserved_and_grouped_separately(spark):
    rows = price_overrides([10, 20, 60], district=None, market="A") + price_overrides(
        [7], district="A", market=None
    )
    enriched_df = enrichment.with_volatility(
        quotes(spark, rows + price_overrides([4] * 26_000, state=None))
    )
    assert collect_sorted_tuples(enriched_df.groupBy("rolling_30d_avg").count()) == [
        (4, 26_000),
        (7, 1),
        (30, 3),
    ]


def test_extreme_price_produces_finite_z_scores(spark):
    scored_df = enrichment.with_anomaly_scores(
        quotes(spark, price_overrides([100, 101, 102, 1e307]))
    )
    scores, flags = zip(
        *collect_sorted_tuples(scored_df, "price_z_score", "anomaly_flag"), strict=True
    )
    assert scores == pytest.approx((-0.5, -0.5, -0.5, 1.5)) and not any(flags)


def test_exactly_thirty_percent_deviation_is_not_volatile(spark):
    df = quotes(
        spark,
        price_overrides([0.7, 1.3]) + price_overrides([69.99, 130.01], market="Other"),
    )
    assert collect_sorted_tuples(
        enrichment.with_volatility(df), "modal_price", "price_volatility_flag"
    ) == [
        (0.7, 0),
        (1.3, 0),
        (69.99, 1),
        (130.01, 1),
    ]


def test_price_bounds_are_inclusive_and_nullable(spark):
    bounds = [(100.0, 100.0), (None, None), (101.0, None), (None, 99.0)]
    df = quotes(spark, [{"min_price": low, "max_price": high} for low, high in bounds])
    features_df = enrichment.with_features(df)
    assert collect_sorted_tuples(
        features_df, "price_record_id", "price_consistency_flag", "price_range"
    ) == [
        (1, 0, 0),
        (2, 0, None),
        (3, 1, None),
        (4, 1, None),
    ]


def test_z_scores_use_sample_stddev_and_are_null_without_variance(spark):
    rows = price_overrides([10, 20, 30]) + price_overrides([0.1] * 3, commodity="Rice")
    rows += price_overrides([5], commodity="Wheat")
    scored_df = enrichment.with_anomaly_scores(quotes(spark, rows))
    assert collect_sorted_tuples(scored_df, "price_z_score", "anomaly_flag") == [
        (-1, 0),
        (0, 0),
        (1, 0),
        *[(None, 0)] * 4,
    ]


def test_z_scores_are_scale_invariant(spark):
    prices = [3, 5, 8, 13, 21, 340, 4, 6]
    df = quotes(
        spark,
        price_overrides(prices)
        + price_overrides([p / 7000 for p in prices], commodity="Rice"),
    )
    scored_rows = collect_sorted_tuples(
        enrichment.with_anomaly_scores(df), "price_record_id", "price_z_score"
    )
    scores = [score for _, score in scored_rows]
    assert scores[:8] == pytest.approx(scores[8:], rel=1e-12)


def test_z_scores_are_unchanged_when_statistics_exceed_broadcast_threshold(
    spark, monkeypatch
):
    df = quotes(
        spark, [{"commodity": str(n % 5), "modal_price": n**2.0} for n in range(1, 30)]
    )
    broadcast_result_df = enrichment.with_anomaly_scores(df)
    monkeypatch.setattr(scratch, "SMALL_ROWS", 2)
    assert_same_rows(enrichment.with_anomaly_scores(df), broadcast_result_df)
