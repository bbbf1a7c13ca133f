"""Enrich quotes with calendar features, rolling market averages and anomaly scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    dayofmonth,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from quintal.functions.averages import (
    mean_from_total,
    mean_price,
    sum_prices,
    sample_stddev,
)
from quintal.functions.calendar import (
    calendar_attributes,
    month_start,
    trailing_30d_window,
)
from quintal.functions.checks import (
    deviation_pct,
    to_flag,
    is_anomalous,
    is_volatile,
    is_outside_price_range,
    z_score,
)
from quintal.rules import ANOMALY_Z_THRESHOLD, VOLATILITY_PCT
from quintal.schema import QUOTE_COLUMNS
from quintal.scratch import broadcast_if_small

# The highest-cardinality column comes first because sorts compare the leading column fastest.
SERIES_KEY = ("market", "district", "state", "commodity")
SERIES_DAY_KEY = (*SERIES_KEY, "arrival_date")
FINGERPRINT_COLUMNS = ("series_high", "series_low")


def with_features(quotes: DataFrame) -> DataFrame:
    """Add the calendar columns, ``price_range`` and ``price_consistency_flag``."""
    return quotes.withColumns(
        {
            "price_consistency_flag": to_flag(is_outside_price_range()),
            **calendar_attributes("arrival_date"),
            "price_range": col("max_price") - col("min_price"),
        }
    )


def aggregate_market_days(quotes: DataFrame) -> DataFrame:
    """Aggregate modal prices into a ``total`` per commodity, market and day."""
    return quotes.groupBy(*SERIES_DAY_KEY).agg(sum_prices().alias("total"))


def compute_rolling_averages(
    daily_totals: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add the daily mean and its 30-day rolling average to ``aggregate_market_days`` output.

    The window runs over one row per day, so its cost does not depend on a market's quote volume.
    """
    window = trailing_30d_window(*series_key)
    return daily_totals.select(
        "*", "total.entries", mean_from_total().alias("daily_avg")
    ).withColumns(
        {
            "window_days": count("*").over(window).cast("int"),
            "rolling_30d_avg": avg("daily_avg").over(window),
        }
    )


def compute_market_averages(quotes: DataFrame) -> DataFrame:
    """Compute daily and rolling averages for every commodity, market and quoted day."""
    return compute_rolling_averages(aggregate_market_days(quotes))


def with_volatility(
    quotes: DataFrame,
    threshold_pct: float = VOLATILITY_PCT,
    history: DataFrame | None = None,
) -> DataFrame:
    """Add ``rolling_30d_avg``, ``price_deviation_pct`` and ``price_volatility_flag`` to every row.

    Rolling averages use the daily totals of ``history``, which defaults to ``quotes``. Series keys
    are matched null-safely. The averages are collected into one row per series and month, then
    joined to the quotes. Adaptive query execution splits skewed keys in that join, so the quotes
    of a high-volume market never end up in a single task.
    """
    join_keys = ["series_month", "series_low"]
    month = month_start("arrival_date")
    series_month = xxhash64("series_high", month).alias("series_month")
    day = zeroifnull(dayofmonth("arrival_date"))
    series_history = with_series_fingerprint(quotes if history is None else history)
    series_history = series_history.groupBy(*FINGERPRINT_COLUMNS, "arrival_date").agg(
        sum_prices().alias("total")
    )
    rolling_averages = (
        compute_rolling_averages(series_history, FINGERPRINT_COLUMNS)
        .withColumns({"level": struct(day, "rolling_30d_avg"), "arrival_date": month})
        .groupBy(*FINGERPRINT_COLUMNS, "arrival_date")
        .agg(map_from_entries(collect_list("level")).alias("month_levels"))
        .select(series_month, "series_low", "month_levels")
    )
    keyed_quotes = with_series_fingerprint(quotes.drop("rolling_30d_avg")).select(
        "*", series_month
    )
    joined = (
        keyed_quotes.join(rolling_averages.hint("merge"), join_keys, "left")
        .withColumn("rolling_30d_avg", try_element_at("month_levels", day))
        .drop("series_month", "month_levels", *FINGERPRINT_COLUMNS)
    )
    return _with_deviation(joined, threshold_pct)


def compute_commodity_statistics(quotes: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation and count of modal prices per commodity."""
    return quotes.groupBy("commodity").agg(
        mean_price().alias("commodity_mean"),
        sample_stddev().alias("commodity_std"),
        count("*").alias("commodity_observations"),
    )


def with_anomaly_scores(
    quotes: DataFrame,
    history: DataFrame | None = None,
    z_threshold: float = ANOMALY_Z_THRESHOLD,
) -> DataFrame:
    """Add the commodity's statistics, ``price_z_score`` and ``anomaly_flag``.

    The statistics are computed eagerly from ``history``, which defaults to ``quotes``. They are
    joined to the quotes, by broadcast if small, to avoid skew: a window partitioned by commodity
    would send a third of all rows to one task.
    """
    stats = compute_commodity_statistics(quotes if history is None else history)
    return score_with_statistics(quotes, broadcast_if_small(stats), z_threshold)


def score_with_statistics(
    quotes: DataFrame, stats: DataFrame, z_threshold: float = ANOMALY_Z_THRESHOLD
) -> DataFrame:
    """Like ``with_anomaly_scores``, but use precomputed ``compute_commodity_statistics`` output."""
    score = z_score(col("modal_price"), col("commodity_mean"), col("commodity_std"))
    return quotes.join(stats, "commodity", "left").withColumns(
        {
            "price_z_score": score,
            "anomaly_flag": to_flag(is_anomalous(score, z_threshold)),
        }
    )


def enrich(quotes: DataFrame) -> DataFrame:
    """Add all derived columns, starting with rolling averages so the others are not shuffled."""
    return with_features(with_anomaly_scores(with_volatility(quotes), history=quotes))


def sort_enriched(enriched: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the master columns of ``enrich`` output, sorted by quote columns or IDs.

    The eleven columns derivable from a quote, its rolling average and its z-score are recomputed
    after the shuffle.
    """
    shuffle_columns = dict.fromkeys(
        [*order_by, *QUOTE_COLUMNS, "rolling_30d_avg", "price_z_score"]
    )
    sorted_df = _with_deviation(
        enriched.select(*shuffle_columns).orderBy(*order_by), VOLATILITY_PCT
    )
    is_anomaly = is_anomalous(col("price_z_score"), ANOMALY_Z_THRESHOLD)
    return with_features(sorted_df).withColumn("anomaly_flag", to_flag(is_anomaly))


def with_series_fingerprint(quotes: DataFrame) -> DataFrame:
    """Add a 128-bit series hash, which shuffles and sorts far faster than the four key columns."""
    hash_inputs = [expr for name in SERIES_KEY for expr in (col(name), isnull(name))]
    return quotes.withColumns(
        {name: xxhash64(lit(name), *hash_inputs) for name in FINGERPRINT_COLUMNS}
    )


def _with_deviation(df: DataFrame, threshold_pct: float) -> DataFrame:
    deviation = deviation_pct(col("modal_price"), col("rolling_30d_avg"))
    return df.withColumns(
        {
            "price_deviation_pct": deviation,
            "price_volatility_flag": to_flag(is_volatile(deviation, threshold_pct)),
        }
    )
