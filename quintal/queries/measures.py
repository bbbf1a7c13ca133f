"""Queries for the reporting model and its exact and approximate measures."""

from pyspark.sql import DataFrame, SparkSession

from quintal.operators import measures, sketches, slicers, trends
from quintal.operators.enrichment import with_anomaly_scores
from quintal.outputs import open_output
from quintal.plans import star_model
from quintal.sources.tables import price_records, report_slicers


def star_model_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a validated date dimension and quote fact table, and return daily base measures."""
    quotes = price_records(spark, data_dir)
    return star_model.publish_star_model(quotes, open_output(spark, output_dir))


def base_measure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base measures for every combination of commodity, state, season and year."""
    return measures.base_measure_totals(price_records(spark, data_dir))


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base, volatility and anomaly measures for each saved filter selection."""
    scored = with_anomaly_scores(price_records(spark, data_dir))
    return slicers.sliced_measures(scored, report_slicers(spark, data_dir))


def sliced_trend_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and yearly changes and the 30-day average for each saved filter selection."""
    return slicers.sliced_trends(
        price_records(spark, data_dir), report_slicers(spark, data_dir)
    )


def sliced_market_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least expensive market per commodity and saved filter selection."""
    quotes = price_records(spark, data_dir)
    return slicers.sliced_market_extremes(quotes, report_slicers(spark, data_dir))


def sliced_month_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most and least expensive month per commodity and saved filter selection."""
    quotes = price_records(spark, data_dir)
    return slicers.sliced_month_extremes(quotes, report_slicers(spark, data_dir))


def sliced_state_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by average price for each saved filter selection."""
    quotes = price_records(spark, data_dir)
    return slicers.sliced_state_ranks(quotes, report_slicers(spark, data_dir))


def top_markets_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five markets by quote count, including ties, for each saved filter selection."""
    quotes = price_records(spark, data_dir)
    return slicers.top_markets_by_volume(quotes, report_slicers(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commodity's like-for-like month-over-month price change."""
    return trends.month_over_month(price_records(spark, data_dir))


def same_period_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commodity's monthly and yearly prices with the same dates a year earlier."""
    return trends.same_period_yoy(price_records(spark, data_dir))


def weighted_rolling_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quote-weighted 30-day rolling average price per commodity and calendar day."""
    return trends.weighted_rolling(price_records(spark, data_dir))


def market_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's most and least expensive market, with dashboard card text."""
    return measures.market_extremes(price_records(spark, data_dir))


def month_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's most and least expensive calendar month, with dashboard card text."""
    return measures.month_extremes(price_records(spark, data_dir))


def season_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot average price and quote count into a commodity-by-season matrix."""
    return measures.season_matrix(price_records(spark, data_dir))


def state_commodity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot average price and price rank into a matrix of states by target commodities."""
    return measures.state_commodity_matrix(price_records(spark, data_dir))


def busiest_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each commodity's top ten markets by quote count, with their average prices."""
    return measures.busiest_markets(price_records(spark, data_dir))


def approx_daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each commodity's daily median price with a rank error of at most 0.1%."""
    return sketches.approx_daily_median(price_records(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five price quantiles per commodity, by state and nationwide."""
    return sketches.approx_price_quantiles(price_records(spark, data_dir))


def approx_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting markets per commodity and month, with subtotals."""
    return sketches.approx_market_coverage(price_records(spark, data_dir))
