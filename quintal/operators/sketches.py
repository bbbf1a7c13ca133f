"""Single-pass estimates from mergeable sketches, with shuffle size independent of quote count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    percentile_approx,
)

from quintal.functions.calendar import month_start, year_month
from quintal.functions.labels import subtotal_labels

RANK_ERROR = 0.001
# A KLL sketch of this size has a rank error below 0.2% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 2_000
# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_REGISTER_BITS = 14


def approx_daily_median(quotes: DataFrame, rank_error: float = RANK_ERROR) -> DataFrame:
    """Estimate the median price per commodity and day, with rank error at most ``rank_error``."""
    return quotes.groupBy("commodity", "arrival_date").agg(
        count("*").alias("entries"),
        percentile_approx("modal_price", 0.5, round(1 / rank_error)).alias(
            "approx_median"
        ),
    )


def approx_price_quantiles(
    quotes: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate each commodity's price percentiles by state and, from merged sketches, nationwide."""
    state_sketches = quotes.groupBy("commodity", "state").agg(
        count("*").alias("entries"),
        kll_sketch_agg_double("modal_price", _QUANTILE_SKETCH_SIZE).alias("prices"),
    )
    merged = state_sketches.groupingSets(
        [["commodity", "state"], ["commodity"]], "commodity", "state"
    ).agg(
        F.sum("entries").alias("entries"),
        kll_merge_agg_double("prices", _QUANTILE_SKETCH_SIZE).alias("prices"),
    )
    prices = kll_sketch_get_quantile_double(
        "prices", lit([pct / 100 for pct in percentiles])
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), prices)
    return merged.select(
        "*", explode(percentile_map).alias("quantile_pct", "approx_price")
    ).select(
        *subtotal_labels("commodity", "state"),
        "quantile_pct",
        "entries",
        "approx_price",
    )


def approx_market_coverage(quotes: DataFrame) -> DataFrame:
    """Estimate distinct market names per commodity and month, with subtotals from merged sketches."""
    monthly_sketches = quotes.groupBy(
        "commodity", month_start("arrival_date").alias("month")
    ).agg(
        count("*").alias("entries"),
        hll_sketch_agg("market", _REGISTER_BITS).alias("markets"),
    )
    labelled = monthly_sketches.withColumn("year_month", year_month("month"))
    coverage = labelled.cube("commodity", "year_month").agg(
        F.sum("entries").alias("entries"),
        hll_sketch_estimate(hll_union_agg("markets")).alias("approx_markets"),
    )
    return coverage.select(
        *subtotal_labels("commodity", "year_month"), "entries", "approx_markets"
    )
