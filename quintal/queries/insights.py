"""Queries for the insight report and its individual findings."""

from pyspark.sql import DataFrame, SparkSession

from quintal.operators import findings, premiums
from quintal.operators.profile import QuoteProfile
from quintal.operators.validation import validate_quotes
from quintal.outputs import open_output
from quintal.plans import reports
from quintal.sources.tables import price_records


def insight_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a text report that summarizes data coverage and six findings in plain English.

    If a finding has too few supporting quotes, this is logged and the rows are returned
    without being published.
    """
    quotes = price_records(spark, data_dir)
    validate_quotes(quotes)
    return reports.publish_insight_report(
        QuoteProfile(quotes), open_output(spark, output_dir)
    ).rows


def monthly_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank month-over-month price changes per commodity and state, flagging likely unit changes."""
    quotes = price_records(spark, data_dir)
    return findings.monthly_price_spikes(quotes, findings.commodity_medians(quotes))


def unit_change_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a state quoted a commodity in another unit, such as per kilo."""
    return findings.unit_change_periods(price_records(spark, data_dir))


def commodity_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank commodities by the coefficient of variation of their prices."""
    return findings.commodity_volatility(price_records(spark, data_dir))


def cheapest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's cheapest state among those with at least 30 quotes."""
    return findings.cheapest_states(price_records(spark, data_dir))


def dearest_established_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most expensive market with at least 30 quotes, and the overall average price."""
    return findings.dearest_established_market(price_records(spark, data_dir))


def season_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each commodity's most and least expensive season and the price gap between them."""
    return findings.season_patterns(price_records(spark, data_dir))


def market_premium_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each market's gap to the overall price into product mix and market premium."""
    return premiums.premium_breakdown(price_records(spark, data_dir))
