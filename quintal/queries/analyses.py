"""The eight standard price analyses, run individually or exported together."""

from pyspark.sql import DataFrame, SparkSession

from quintal.functions.checks import is_flagged_anomaly
from quintal.operators import analyses, enrichment
from quintal.outputs import open_output
from quintal.plans import exports
from quintal.scratch import materialize
from quintal.sources.tables import price_records


def state_commodity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price per commodity and state."""
    return analyses.state_commodity_prices(price_records(spark, data_dir))


def dearest_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten markets with the highest average price."""
    return analyses.dearest_markets(price_records(spark, data_dir))


def cheapest_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten markets with the lowest average price."""
    return analyses.cheapest_markets(price_records(spark, data_dir))


def monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prices per commodity and month."""
    return analyses.monthly_prices(price_records(spark, data_dir))


def season_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price and price range per commodity and crop season."""
    return analyses.season_prices(price_records(spark, data_dir))


def anomaly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List anomalous quotes with their markets' 30-day rolling averages."""
    return analyses.anomaly_records(
        _get_anomalies_with_volatility(price_records(spark, data_dir))
    )


def state_price_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by descending price for each commodity."""
    return analyses.state_price_ranks(price_records(spark, data_dir))


def yearly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commodity's yearly average with its previous year that has quotes."""
    return analyses.yearly_price_change(price_records(spark, data_dir))


def analysis_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all eight analyses as sorted CSV, and return an inventory of the exports."""
    quotes = price_records(spark, data_dir)
    output = open_output(spark, output_dir)
    exports.export_analyses(
        quotes, materialize(_get_anomalies_with_volatility(quotes)), output
    )
    return exports.inventory(output)


def _get_anomalies_with_volatility(quotes: DataFrame) -> DataFrame:
    flagged_df = enrichment.with_anomaly_scores(quotes).filter(is_flagged_anomaly())
    return enrichment.with_volatility(flagged_df, history=quotes)
