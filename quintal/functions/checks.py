"""Expressions for price range, volatility and anomaly checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from quintal.rules import ANOMALY_Z_THRESHOLD, VOLATILITY_PCT

# Prevents floating-point error from flagging a price that is exactly at the threshold.
_TOLERANCE_PCT = 1e-9


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_outside_price_range() -> Column:
    """Check whether the modal price is outside the min/max range. Null bounds are never violated."""
    price = col("modal_price")
    return (price < col("min_price")) | (price > col("max_price"))


def relative_change(value: Column, baseline: Column) -> Column:
    """Return the signed fractional change from ``baseline``, or null if ``baseline`` is 0."""
    return try_divide(value - baseline, baseline)


def deviation_pct(price: Column, baseline: Column) -> Column:
    """Return the absolute percentage deviation of a price from a baseline."""
    return F.abs(relative_change(price, baseline)) * 100


def is_volatile(deviation: Column, threshold_pct: float = VOLATILITY_PCT) -> Column:
    """Check whether a percentage deviation exceeds the threshold."""
    return deviation > threshold_pct + _TOLERANCE_PCT


def z_score(price: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of a price, or null if it is not finite."""
    score = try_divide(price - mean, stddev)
    return when(F.abs(score) < float("inf"), score)


def is_flagged_anomaly() -> Column:
    """Check whether a scored quote is flagged as an anomaly."""
    return col("anomaly_flag") == 1


def is_anomalous(score: Column, threshold: float = ANOMALY_Z_THRESHOLD) -> Column:
    """Check whether the absolute score exceeds the threshold; false for a null score."""
    return coalesce(F.abs(score) > threshold, lit(False))
