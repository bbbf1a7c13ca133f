"""Exact price quantiles for groups of any size.

The quantile at p lies at zero-based position p * (n - 1) of the sorted prices, with linear
interpolation between adjacent values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    ln,
    when,
)

from quintal.scratch import settle

# Log-scale price bands per factor of e; each band is 0.05% wide.
_BANDS_PER_LOG_UNIT = 2_000


def count_prices(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Count each modal price per group as ``copies``, from quotes or finer-grained price counts."""
    frequency = F.sum("copies") if "copies" in df.columns else count("*")
    return df.groupBy(*keys, "modal_price").agg(frequency.alias("copies"))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``entries`` and a named modal price quantile for each probability, per group.

    Scans the input once and tolerates arbitrarily skewed groups. Keys must not be null.
    """
    return quantiles_from_counts(settle(count_prices(df, keys)), keys, probabilities)


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``exact_quantiles`` from materialized ``count_prices`` output.

    A coarser histogram finds the bands containing the target positions; only their prices are sorted.
    """
    band_keys = [*keys, "band"]
    group_window = Window.partitionBy(*keys)
    band = coalesce(floor(ln("modal_price") * _BANDS_PER_LOG_UNIT), lit(-(1 << 62)))
    prices = counts.withColumn("band", band)
    band_filters = [
        _covers_index(index)
        for p in probabilities.values()
        for index in _bounding_indices(p)
    ]
    target_bands = (
        prices.groupBy(*band_keys)
        .agg(F.sum("copies").alias("copies"))
        .withColumns(
            {
                "entries": F.sum("copies").over(group_window),
                "before": _count_preceding(keys, "band"),
            }
        )
        .filter(greatest(*band_filters))
        .drop("copies")
    )
    offset = col("before") + _count_preceding(band_keys, "modal_price")
    return _aggregate_quantiles(
        prices.join(target_bands, band_keys).withColumn("before", offset),
        keys,
        probabilities,
    )


def daily_medians(quotes: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return ``entries`` and the median modal price as ``output_col``, per group and ``arrival_date``.

    A single day has few distinct prices regardless of quote volume, so they are sorted directly.
    """
    keys = [*keys, "arrival_date"]
    entries = F.sum("copies").over(Window.partitionBy(*keys))
    counts = count_prices(quotes, keys).withColumn(
        "before", _count_preceding(keys, "modal_price")
    )
    return _aggregate_quantiles(
        counts.withColumn("entries", entries), keys, {output_col: 0.5}
    )


def _count_preceding(keys: Sequence[str], order_by: str) -> Column:
    return F.sum("copies").over(Window.partitionBy(*keys).orderBy(order_by)) - col(
        "copies"
    )


def _covers_index(index: Column) -> Column:
    """Check whether ``index`` falls in the row's position range, ``[before, before + copies)``."""
    return (index >= col("before")) & (index < col("before") + col("copies"))


def _aggregate_quantiles(
    indexed_counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    quantiles = []
    for name, probability in probabilities.items():
        lower, upper = (
            F.max(when(_covers_index(index), col("modal_price")))
            for index in _bounding_indices(probability)
        )
        quantiles.append(
            (lower + (upper - lower) * (_quantile_position(probability) % 1)).alias(
                name
            )
        )
    return indexed_counts.groupBy(*keys, "entries").agg(*quantiles)


def _quantile_position(probability: float) -> Column:
    return (col("entries") - 1) * float(probability)


def _bounding_indices(probability: float) -> tuple[Column, Column]:
    position = _quantile_position(probability)
    return floor(position), ceil(position)
