"""Iteratively detect and exclude anomalies, because one extreme outlier can mask smaller ones."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from quintal.functions.averages import weighted_sum_squared_deviations
from quintal.functions.checks import is_anomalous, z_score
from quintal.rules import ANOMALY_Z_THRESHOLD
from quintal.scratch import broadcast_if_small, materialize

MAX_SCREENING_PASSES = 5


def detect_anomalies_iteratively(
    quotes: DataFrame,
    num_passes: int = MAX_SCREENING_PASSES,
    z_threshold: float = ANOMALY_Z_THRESHOLD,
) -> DataFrame:
    """Return each anomalous quote with the statistics of the first pass that flagged it.

    The passes run on a price histogram, so the quotes are scanned twice regardless of the number
    of passes. Once a commodity converges, its statistics stay the same and no more quotes are flagged.
    """
    histogram = materialize(
        quotes.groupBy("commodity", "modal_price").agg(count("*").alias("copies"))
    )
    stats_by_pass, results_by_pass = [], []
    for pass_number in range(1, num_passes + 1):
        mean_col = f"mean_{pass_number}"
        std_col = f"std_{pass_number}"
        stats = broadcast_if_small(
            _compute_histogram_stats(histogram).toDF("commodity", mean_col, std_col)
        )
        score = z_score(col("modal_price"), col(mean_col), col(std_col))
        pass_result = struct(
            lit(pass_number).alias("screen_round"),
            col(mean_col).alias("round_mean"),
            col(std_col).alias("round_std"),
            score.alias("price_z_score"),
        )
        stats_by_pass.append(stats)
        results_by_pass.append(when(is_anomalous(score, z_threshold), pass_result))
        histogram = histogram.join(stats, "commodity").filter(
            ~is_anomalous(score, z_threshold)
        )
    quotes_with_stats = functools.reduce(
        lambda acc, stats: acc.join(stats, "commodity", "left"), stats_by_pass, quotes
    )
    return (
        quotes_with_stats.withColumn("verdict", coalesce(*results_by_pass))
        .filter(col("verdict").isNotNull())
        .select("price_record_id", "commodity", "modal_price", "verdict.*")
    )


def _compute_histogram_stats(histogram: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation per commodity."""
    price = col("modal_price")
    frequency = col("copies")
    mean = F.sum(price * frequency) / F.sum(frequency)
    variance = try_divide(
        weighted_sum_squared_deviations(price, frequency), F.sum(frequency) - 1
    )
    return histogram.groupBy("commodity").agg(mean, sqrt(variance))
