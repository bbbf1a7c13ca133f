"""Point-in-time 30-day average market prices, as of each load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    get,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from quintal.functions.averages import mean_from_total, merge_totals, sum_prices
from quintal.functions.checks import deviation_pct, is_volatile
from quintal.operators.enrichment import (
    FINGERPRINT_COLUMNS,
    SERIES_DAY_KEY,
    with_series_fingerprint,
)
from quintal.operators.sieve import filter_possible_matches
from quintal.rules import ROLLING_DAYS, VOLATILITY_PCT
from quintal.schema import SERIES_DAY
from quintal.scratch import materialize

_LOAD_KEY = (*FINGERPRINT_COLUMNS, "arrival_date", "loaded_at")
_BLOCK_KEY = (*FINGERPRINT_COLUMNS, "block")
_MIN_MAX_COLUMNS = ("lowest", "highest")


def aggregate_loads(records: DataFrame) -> DataFrame:
    """Compute the ``total``, minimum and maximum of modal prices per series, day and load."""
    return records.groupBy(*SERIES_DAY_KEY, "loaded_at").agg(
        sum_prices().alias("total"),
        F.min("modal_price").alias("lowest"),
        F.max("modal_price").alias("highest"),
    )


def compute_point_in_time_averages(
    loads: DataFrame, earlier_loads: DataFrame | None = None
) -> DataFrame:
    """Compute ``known_30d_avg`` as of the load time of each ``aggregate_loads`` row.

    Days are bucketed into 30-day blocks. Each load is replicated to its own block and the next,
    which together cover every window it affects. Within a block, loads are replayed in time order
    as deltas to the daily mean, with one running sum for each of the 30 windows and a bitmask of
    quoted days. The cost is linear because loads are never self-joined. Series are identified by
    fingerprint, including in the result.
    """
    events = _replicate_to_blocks(loads).withColumn("asked", col("offset") >= 0)
    if earlier_loads is not None:
        target_blocks = events.filter("asked").select(*_BLOCK_KEY).distinct()
        history = _replicate_to_blocks(earlier_loads).join(
            target_blocks, list(_BLOCK_KEY), "left_semi"
        )
        events = events.unionByName(history.withColumn("asked", lit(False)))

    day_window = Window.partitionBy(*_BLOCK_KEY, "offset").orderBy("loaded_at")
    previous_mean, current_mean = (
        mean_from_total(
            merge_totals(over=day_window.rowsBetween(Window.unboundedPreceding, end))
        )
        for end in (-1, 0)
    )
    deltas = events.repartition(*_BLOCK_KEY).withColumn(
        "change", current_mean - zeroifnull(previous_mean)
    )

    running_window = Window.partitionBy(*_BLOCK_KEY).orderBy("loaded_at")
    lookback = ROLLING_DAYS - 1
    running_sums = [
        expr(
            f"sum(if(offset >= {end - lookback} AND offset <= {end}, change, 0))"
        ).over(running_window)
        for end in range(ROLLING_DAYS)
    ]
    quoted_mask = expr(f"bit_or(shiftleft(1L, offset + {lookback}))").over(
        running_window
    )
    day_count = expr(
        f"bit_count(shiftright(quoted, offset) & {(1 << ROLLING_DAYS) - 1})"
    )
    return (
        deltas.withColumns(
            {"window_sum": get(array(*running_sums), "offset"), "quoted": quoted_mask}
        )
        .filter("asked")
        .withColumn(
            "arrival_date",
            expr(f"date_from_unix_date(block * {ROLLING_DAYS} + offset)"),
        )
        .select(
            *_LOAD_KEY,
            *_MIN_MAX_COLUMNS,
            (col("window_sum") / day_count).alias("known_30d_avg"),
        )
    )


def volatility_alerts(
    records: DataFrame, averages: DataFrame, threshold_pct: float = VOLATILITY_PCT
) -> DataFrame:
    """Return quotes that deviate from their point-in-time average by more than the threshold.

    ``averages`` is the output of ``compute_point_in_time_averages``. A load contains a volatile
    price only if its minimum or maximum is volatile, so other loads are pruned before the shuffle.
    """
    average = col("known_30d_avg")
    min_volatile, max_volatile = (
        is_volatile(deviation_pct(col(name), average), threshold_pct)
        for name in _MIN_MAX_COLUMNS
    )
    volatile_loads = materialize(
        averages.filter(min_volatile | max_volatile).drop(*_MIN_MAX_COLUMNS)
    )
    keyed_records = with_series_fingerprint(records.dropna(subset=list(SERIES_DAY)))
    deviation = deviation_pct(col("modal_price"), average)
    return (
        filter_possible_matches(keyed_records, volatile_loads, struct(*_LOAD_KEY))
        .join(volatile_loads.hint("merge"), list(_LOAD_KEY))
        .filter(is_volatile(deviation, threshold_pct))
        .select(
            "price_record_id",
            *SERIES_DAY,
            "modal_price",
            "known_30d_avg",
            deviation.alias("price_deviation_pct"),
        )
    )


def _replicate_to_blocks(loads: DataFrame) -> DataFrame:
    """Replicate each load to its own block and the next; ``offset`` is days since block start."""
    epoch_day = unix_date("arrival_date")
    block_index = floor(epoch_day / ROLLING_DAYS).cast("int")
    min_max_exprs = (
        when(col("offset") >= 0, col(name)).alias(name) for name in _MIN_MAX_COLUMNS
    )
    return (
        with_series_fingerprint(loads)
        .withColumn("block", explode(array(block_index, block_index + 1)))
        .withColumn("offset", epoch_day - col("block") * ROLLING_DAYS)
        .filter(col("offset") > -ROLLING_DAYS)
        .select(*_BLOCK_KEY, "offset", "loaded_at", "total", *min_max_exprs)
    )
