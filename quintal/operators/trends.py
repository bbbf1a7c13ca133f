"""National price trends per commodity: period-over-period comparisons and rolling averages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    date_add,
    date_format,
    explode,
    least,
    lit,
)

from quintal.functions.averages import pooled_mean
from quintal.functions.calendar import (
    explode_date_range,
    trailing_30d_window,
    year_month,
)
from quintal.functions.checks import relative_change
from quintal.operators.quantiles import daily_medians
from quintal.operators.summaries import summarize_prices
from quintal.rules import ROLLING_DAYS
from quintal.scratch import settle


def month_over_month(quotes: DataFrame) -> DataFrame:
    """Compare each month's average with the prior month's, month-to-date if it is incomplete."""
    comparison_df = _compare_with_prior_period(quotes, 1, lambda day: [year_month(day)])
    return comparison_df.withColumnsRenamed(
        {"period_label": "year_month", "change": "mom_change"}
    )


def same_period_yoy(quotes: DataFrame) -> DataFrame:
    """Compare each monthly and yearly average with the same dates one year earlier."""
    comparison_df = _compare_with_prior_period(
        quotes, 12, lambda day: [year_month(day), date_format(day, "yyyy")]
    )
    return comparison_df.withColumnRenamed("change", "yoy_change")


def weighted_rolling(quotes: DataFrame) -> DataFrame:
    """Compute the quote-weighted trailing 30-day mean for each date with a non-empty window."""
    day = col("arrival_date")
    last_window_end = least(date_add(day, ROLLING_DAYS - 1), "last_date")
    return (
        _aggregate_daily_totals(quotes)
        .withColumn("calendar_date", explode_date_range(day, last_window_end))
        .groupBy("commodity", "calendar_date")
        .agg(
            pooled_mean(day == col("calendar_date")).alias("avg_modal_price"),
            F.sum("total.entries").alias("window_entries"),
            pooled_mean().alias("rolling_avg_price"),
        )
    )


def median_trend(quotes: DataFrame) -> DataFrame:
    """Compute the exact median for each day with quotes, and the medians' 30-day rolling mean."""
    medians = daily_medians(quotes, ["commodity"], "daily_median")
    rolling_avg = avg("daily_median").over(trailing_30d_window("commodity"))
    return medians.withColumn("rolling_30d_median_avg", rolling_avg)


def _aggregate_daily_totals(quotes: DataFrame) -> DataFrame:
    """Aggregate totals per commodity and day, adding the global max date as ``last_date``."""
    daily_df = settle(summarize_prices(quotes, "commodity", "arrival_date"))
    return daily_df.withColumn(
        "last_date", daily_df.select(F.max("arrival_date")).scalar()
    )


def _compare_with_prior_period(
    quotes: DataFrame,
    lag_months: int,
    get_period_labels: Callable[[Column], list[Column]],
) -> DataFrame:
    """Compare each period's average with the same days ``lag_months`` months earlier.

    Each day contributes to its own periods and, shifted forward, to the baseline of later ones.
    Days shifted past the latest quote date have no counterpart yet and are dropped, so an
    incomplete period is compared like for like.
    """
    current_avg = pooled_mean(col("moved_by") == 0)
    previous_avg = pooled_mean(col("moved_by") > 0)
    return (
        _aggregate_daily_totals(quotes)
        .withColumn("moved_by", explode(lit([0, lag_months])))
        .withColumn("day", add_months("arrival_date", "moved_by"))
        .filter(col("day") <= col("last_date"))
        .withColumn("period_label", explode(array(*get_period_labels(col("day")))))
        .groupBy("commodity", "period_label")
        .agg(current_avg.alias("avg_modal_price"), previous_avg.alias("previous_price"))
        .filter(col("avg_modal_price").isNotNull())
        .withColumn(
            "change", relative_change(col("avg_modal_price"), col("previous_price"))
        )
    )
