"""Tests for the forecast model on series with known future values and on sample holdout data."""

from pathlib import Path

import numpy as np
import pytest
from quintal.queries import forecasts as queries
from quintal.schema import SERIES_KEY
from quintal.sources import tables
from tests.support import assert_same_rows, day, make_df

WEEKLY_SEASONALITY = np.array([1.1, 0.95, 1.0, 0.9, 1.05, 1.2, 0.8])
FORECAST_COLUMNS = ["forecast_lower_80", "forecast_modal_price", "forecast_upper_80"]


def make_series_df(spark, prices_by_day: dict[int, float]):
    rows = [
        {"commodity": "Onion", "arrival_date": day(offset), "price": price}
        for offset, price in prices_by_day.items()
    ]
    return make_df(spark, rows, "commodity string, arrival_date date, price double")


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_model_fit_decomposes_gap_filled_series(spark, data_dir):
    fit_df = queries.forecast_model_fit(spark, data_dir)
    gap_filled_df = queries.gap_filled_series(spark, data_dir).where(
        "commodity IN ('Onion', 'Tomato')"
    )
    assert_same_rows(
        fit_df.select("commodity", "calendar_date", "price"), gap_filled_df
    )
    for commodity, series_pdf in (
        to_pandas(fit_df).sort_values("calendar_date").groupby("commodity")
    ):
        weekly_effect = series_pdf.weekly_effect.to_numpy()
        assert np.allclose(
            series_pdf.fitted,
            series_pdf.trend * (1 + weekly_effect + series_pdf.yearly_effect),
        )
        assert np.sum(np.abs(np.diff(series_pdf.trend, 2)) > 1e-8) <= 25
        assert (
            np.allclose(weekly_effect[7:], weekly_effect[:-7])
            and abs(weekly_effect[:7].mean()) < 1e-9
        )
        assert series_pdf.yearly_effect.any() == (commodity == "Onion")
        assert (
            np.mean((series_pdf.fitted - series_pdf.price) ** 2)
            < 0.7 * series_pdf.price.var()
        )


def test_model_outperforms_mean_baseline_on_holdout(spark, data_dir):
    predictions_pdf = to_pandas(queries.holdout_predictions(spark, data_dir))
    splits = to_pandas(queries.holdout_split(spark, data_dir)).groupby(
        ["commodity", "split_role"]
    )
    accuracy_rows = queries.forecast_accuracy(spark, data_dir).collect()
    assert {metrics.commodity for metrics in accuracy_rows} == {"Onion", "Tomato"}
    for metrics in accuracy_rows:
        train, test = (
            splits.get_group((metrics.commodity, role)) for role in ("train", "test")
        )
        commodity_pdf = predictions_pdf[predictions_pdf.commodity == metrics.commodity]
        abs_error = (commodity_pdf.actual_price - commodity_pdf.predicted_price).abs()
        assert metrics.mae == pytest.approx(abs_error.mean())
        assert metrics.rmse == pytest.approx(np.sqrt((abs_error**2).mean()))
        assert metrics.mape == pytest.approx(
            100 * (abs_error / commodity_pdf.actual_price).mean()
        )
        assert metrics.flat_mae == pytest.approx(
            (test.price - train.price.mean()).abs().mean()
        )
        assert metrics.mae < metrics.flat_mae
        date_bounds = [
            agg_fn(split.arrival_date)
            for split in (train, test)
            for agg_fn in (min, max)
        ]
        assert list(metrics[-5:]) == [*date_bounds, len(test)]


def test_chart_appends_published_forecast_to_one_year_of_history(spark, data_dir):
    chart_df = queries.forecast_chart_series(spark, data_dir)
    forecast_df = chart_df.where("segment = 'forecast'").withColumnRenamed(
        "chart_date", "forecast_date"
    )
    assert_same_rows(queries.crop_forecast(spark, data_dir), forecast_df)
    for _, series_pdf in (
        to_pandas(chart_df).sort_values("chart_date").groupby("commodity")
    ):
        history = series_pdf[:-90]
        future = series_pdf[-90:]
        assert (history.chart_date.iloc[-1] - history.chart_date.iloc[0]).days <= 364
        assert (
            history[FORECAST_COLUMNS].isna().all(axis=None)
            and future.observed_price.isna().all()
        )
        assert (np.diff(future[FORECAST_COLUMNS]) > 0).all()
        recent_median = history.observed_price[-14:].median()
        assert future.forecast_modal_price[:7].mean() == pytest.approx(
            recent_median, rel=0.25
        )


def test_market_forecasts_start_near_recent_prices(spark, data_dir):
    keys = list(SERIES_KEY)
    records_pdf = to_pandas(tables.price_records(spark, data_dir))
    daily_medians = (
        records_pdf.groupby([*keys, "arrival_date"]).modal_price.median().groupby(keys)
    )
    series_lengths = daily_medians.size()[lambda day_count: day_count >= 120]
    recent_medians = daily_medians.apply(lambda prices: prices[-14:].median())[
        series_lengths.index
    ]

    forecast_pdf = to_pandas(queries.market_forecasts(spark, data_dir)).sort_values(
        "forecast_date"
    )
    assert (np.diff(forecast_pdf[FORECAST_COLUMNS], prepend=0) >= 0).all()
    forecasts_by_series = forecast_pdf.groupby(keys)
    assert (forecasts_by_series.size() == 90).all()
    assert forecasts_by_series.quoted_days.max().to_dict() == series_lengths.to_dict()
    first_week_means = forecasts_by_series.forecast_modal_price.apply(
        lambda prices: prices[:7].mean()
    )
    assert ((first_week_means / recent_medians - 1).abs() <= 0.3).mean() >= 0.9


def test_most_market_models_outperform_baseline_with_calibrated_intervals(
    spark, data_dir
):
    metrics_pdf = to_pandas(queries.market_forecast_accuracy(spark, data_dir))
    assert (metrics_pdf.mae < metrics_pdf.flat_mae).mean() > 0.7
    assert 0.65 < metrics_pdf.interval_coverage.mean() < 0.95
