"""Decompose a market's average price into product mix, timing and a market-specific premium."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, count, try_divide

from quintal.functions.averages import (
    mean_from_total,
    mean_price,
    pooled_mean,
    merge_totals,
)
from quintal.functions.calendar import month_start
from quintal.operators.summaries import summarize_prices
from quintal.rules import UNKNOWN
from quintal.schema import MARKET_KEY
from quintal.scratch import broadcast_if_small, settle

_GRADE_KEY = ["commodity", "variety", "grade"]
_EXPECTED_PRICE_COLUMNS = ("crop_mix_price", "grade_mix_price", "like_for_like_price")


def premium_breakdown(quotes: DataFrame) -> DataFrame:
    """Compare each market's mean price with the means of increasingly specific peer groups.

    Peers are grouped by commodity, then also by variety and grade, then also by month. All peer
    means are derived from one table of totals, whose size is independent of the number of markets.
    """
    quotes = quotes.fillna(UNKNOWN, _GRADE_KEY[1:]).withColumn(
        "month", month_start("arrival_date")
    )
    totals = settle(summarize_prices(quotes, *_GRADE_KEY, "month"))
    commodity_prices = totals.groupBy("commodity").agg(
        pooled_mean().alias("crop_mix_price")
    )
    peer_prices = totals.join(commodity_prices, "commodity").withColumns(
        {
            "grade_mix_price": mean_from_total(
                merge_totals(over=Window.partitionBy(*_GRADE_KEY))
            ),
            "like_for_like_price": mean_from_total(),
        }
    )
    joined = quotes.join(
        broadcast_if_small(peer_prices.drop("total")), [*_GRADE_KEY, "month"]
    )
    market_stats = joined.groupBy(*MARKET_KEY).agg(
        count("*").alias("entries"),
        mean_price().alias("avg_modal_price"),
        *(avg(name).alias(name) for name in _EXPECTED_PRICE_COLUMNS),
    )
    return market_stats.withColumn(
        "overall_price", totals.select(pooled_mean()).scalar()
    ).select(
        *MARKET_KEY,
        "entries",
        "avg_modal_price",
        "overall_price",
        *_EXPECTED_PRICE_COLUMNS,
        try_divide("avg_modal_price", "overall_price").alias("raw_ratio"),
        try_divide("avg_modal_price", "like_for_like_price").alias("premium_ratio"),
    )
