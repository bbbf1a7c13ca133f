"""Small, mergeable pre-aggregations of the quotes, reused by many results to avoid rescanning.

In monthly summaries, ``arrival_date`` is the first day of the month, so the season, month and year
expressions used on quotes also work on summaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from quintal.functions.averages import (
    mean_from_total,
    merge_totals,
    sum_squared_deviations,
    sum_prices,
    weighted_sum_squared_deviations,
)
from quintal.functions.calendar import month_start
from quintal.functions.checks import is_flagged_anomaly, is_outside_price_range

# Maps each total column of a price summary to the price expression it sums.
_TOTALS = {
    "total": "modal_price",
    "min_total": "min_price",
    "max_total": "max_price",
    "range_total": "max_price - min_price",
}


def summarize_prices(
    df: DataFrame, *keys: Column | str, detailed: bool = False
) -> DataFrame:
    """Aggregate quotes, or a finer-grained summary, into a ``total`` of modal prices per key.

    ``detailed`` adds totals of the min price, max price and range, plus the modal price extremes.
    """
    is_summary = "total" in df.columns
    total_columns = list(_TOTALS) if detailed else ["total"]
    agg_exprs = {
        name: merge_totals(name) if is_summary else sum_prices(F.expr(_TOTALS[name]))
        for name in total_columns
    }
    if detailed:
        agg_exprs["lowest"] = F.min("lowest" if is_summary else "modal_price")
        agg_exprs["highest"] = F.max("highest" if is_summary else "modal_price")
    return df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def state_month_keys() -> list[Column | str]:
    """Return the grouping keys for a summary by commodity, state and month."""
    return ["commodity", "state", month_start("arrival_date").alias("arrival_date")]


def summarize_flags(scored_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate price statistics and flag counts per key, defaulting to ``state_month_keys``.

    Includes a ``volatile`` count if the input has a ``price_volatility_flag`` column.
    """
    volatile_count = F.sum("price_volatility_flag").alias("volatile")
    return scored_df.groupBy(*(keys or state_month_keys())).agg(
        sum_prices().alias("total"),
        sum_squared_deviations().alias("squares"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.min("arrival_date").alias("first_date"),
        F.max("arrival_date").alias("last_date"),
        count_if(is_flagged_anomaly()).alias("anomalies"),
        count_if(is_flagged_anomaly() & (col("price_z_score") > 0)).alias(
            "high_spikes"
        ),
        count_if(is_outside_price_range()).alias("inconsistent"),
        *([volatile_count] if "price_volatility_flag" in scored_df.columns else []),
    )


def merged_sum_of_squares() -> Column:
    """Aggregate ``summarize_flags`` rows into the sum of squared deviations from the mean price."""
    return F.sum("squares") + weighted_sum_squared_deviations(
        mean_from_total(), col("total.entries")
    )


def merged_count(count_col: Column | str) -> Column:
    """Sum partial counts, returning 0 instead of null when there are none."""
    return zeroifnull(F.sum(count_col))
