"""Queries for price series, forecasts and forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quintal.operators import forecasting, series
from quintal.outputs import open_output
from quintal.plans import forecasts
from quintal.rules import ALL, FORECAST_COMMODITIES
from quintal.schema import MARKET_KEY, SERIES_KEY
from quintal.scratch import settle
from quintal.sources.tables import price_records


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's daily median price, interpolating missing calendar days."""
    return series.fill_gaps(series.national_series(price_records(spark, data_dir)))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each commodity's observed days into a training set and a trailing holdout set."""
    prices = series.national_series(price_records(spark, data_dir))
    return series.split_holdout(prices).drop("training_days")


def baseline_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout errors of a constant forecast, as a baseline for the fitted model."""
    return forecasting.baseline_accuracy(
        series.national_series(price_records(spark, data_dir))
    )


def forecast_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the Onion and Tomato prices into trend, weekly and yearly effects."""
    return forecasting.model_fit(_load_forecast_series(spark, data_dir))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict Onion and Tomato prices for the holdout period from the preceding training data."""
    return forecasting.holdout_predictions(_load_forecast_series(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's holdout errors and periods for Onion and Tomato."""
    return forecasting.accuracy(_load_forecast_series(spark, data_dir))


def crop_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish 90-day national forecasts for Onion and Tomato, with accuracy metrics."""
    quotes = price_records(spark, data_dir)
    return forecasts.publish_crop_forecasts(quotes, open_output(spark, output_dir))


def market_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a 90-day forecast for each commodity and market with at least 120 observed days."""
    quotes = price_records(spark, data_dir)
    return forecasts.publish_market_forecasts(quotes, open_output(spark, output_dir))


def market_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each market's model on its own holdout set to assess forecast reliability."""
    return forecasting.reliability(
        series.market_series(price_records(spark, data_dir)), SERIES_KEY
    )


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check 80% prediction interval coverage for each holdout day, nationally and per market."""
    market_series = series.market_series(price_records(spark, data_dir))
    market_intervals = forecasting.holdout_intervals(market_series, SERIES_KEY)
    national_intervals = forecasting.holdout_intervals(
        _load_forecast_series(spark, data_dir)
    )
    return market_intervals.select(lit("market").alias("scope"), "*").unionByName(
        national_intervals.withColumns(
            {"scope": lit("national")} | dict.fromkeys(MARKET_KEY, lit(ALL))
        )
    )


def forecast_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the last year of Onion and Tomato prices with their forecasts, for charting."""
    return forecasting.chart_series(settle(_load_forecast_series(spark, data_dir)))


def _load_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.national_series(price_records(spark, data_dir), FORECAST_COMMODITIES)
