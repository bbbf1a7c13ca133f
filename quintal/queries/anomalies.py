"""Queries for anomaly detection, anomaly clustering and market audit priorities."""

from pyspark.sql import DataFrame, SparkSession

from quintal.operators import anomalies, rescreening
from quintal.operators.enrichment import enrich, with_anomaly_scores
from quintal.operators.profile import QuoteProfile
from quintal.operators.summaries import summarize_flags
from quintal.operators.validation import validate_quotes
from quintal.outputs import open_output
from quintal.plans import reports
from quintal.sources.tables import price_records


def anomaly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every anomaly with its type and explanation, and publish the list with a summary.

    If a commodity cannot be scored, it is logged and the rows for the other commodities are
    returned without being published.
    """
    quotes = price_records(spark, data_dir)
    validate_quotes(quotes)
    return reports.publish_anomaly_report(
        QuoteProfile(quotes), open_output(spark, output_dir)
    ).rows


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the anomaly detection results in one row."""
    return anomalies.summary(_counts(spark, data_dir))


def anomaly_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top five commodities, states and months by anomaly count, with anomaly rates."""
    return anomalies.concentration(_counts(spark, data_dir))


def anomaly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest price spike and the lowest price drop."""
    return anomalies.extremes(_load_scored_quotes(spark, data_dir))


def severest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the six anomalies with the highest scores."""
    return anomalies.severest(_load_scored_quotes(spark, data_dir))


def anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report anomaly rate, coverage and price per state and commodity, with subtotals."""
    return anomalies.rates(summarize_flags(_load_scored_quotes(spark, data_dir)))


def anomaly_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group anomalies into clusters by district and consecutive trading days."""
    return anomalies.clusters(_load_scored_quotes(spark, data_dir))


def market_audit_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets by the number of quotes that fail multiple checks."""
    return anomalies.market_audit_priorities(enrich(price_records(spark, data_dir)))


def neighbour_price_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which a market's price diverges from the rest of its district."""
    return anomalies.neighbour_divergence(price_records(spark, data_dir))


def anomaly_rescreen_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run up to five rounds of anomaly detection, each excluding previously flagged quotes."""
    return rescreening.detect_anomalies_iteratively(price_records(spark, data_dir))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomalies.anomaly_counts(
        summarize_flags(_load_scored_quotes(spark, data_dir))
    )


def _load_scored_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_anomaly_scores(price_records(spark, data_dir))
