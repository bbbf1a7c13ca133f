"""Price means and deviations that are independent of partitioning.

Floating-point sums depend on summation order, so ties between equal means would be broken
nondeterministically. A *total* is a partial aggregate that avoids this by summing whole paise,
which is exact in doubles up to 2**53, and summing the sub-paisa remainders separately. Totals are
structs of ``paise``, ``rest`` (remainder) and ``entries`` (count), and roll up to coarser groups.
"""

from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    rint,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

_MAX_EXACT_PRICE = 2.0**53 / 100
# Squaring prices above _LARGEST_SQUARED risks overflow, so they are scaled down by _HUGE_UNIT.
_LARGEST_SQUARED, _HUGE_UNIT = 2.0**480, 2.0**600


def sum_prices(price: Column | str = "modal_price") -> Column:
    """Aggregate a price column into a total struct."""
    return _pack_total(*_price_aggregates(price))


def merge_totals(
    total: Column | str = "total", over: WindowSpec | None = None
) -> Column:
    """Merge total structs per group or over a window."""
    return _pack_total(*_apply_window(map(F.sum, _unpack_total(total)), over))


def subtract_from_total(total: Column | str, price: Column | str) -> Column:
    """Remove one price's contribution from a total struct."""
    paise, remainder, count = _unpack_total(total)
    price_paise, price_remainder = _split_paise(price)
    return _pack_total(paise - price_paise, remainder - price_remainder, count - 1)


def mean_from_total(total: Column | str = "total") -> Column:
    """Return the mean price from a total struct, or null if its count is zero."""
    return _mean_from_sums(*_unpack_total(total))


def mean_price(
    price: Column | str = "modal_price", over: WindowSpec | None = None
) -> Column:
    """Compute the mean price per group or over a window, ignoring nulls."""
    return _mean_from_sums(*_apply_window(_price_aggregates(price), over))


def pooled_mean(condition: Column | None = None) -> Column:
    """Aggregate the ``total`` column into a pooled mean, optionally filtered by ``condition``."""
    total = "total" if condition is None else when(condition, col("total"))
    return _mean_from_sums(*map(F.sum, _unpack_total(total)))


def sample_stddev(price: str = "modal_price") -> Column:
    """Compute a group's sample standard deviation: exactly 0 if constant, null for one price."""
    rescaled_stddev = stddev_samp(col(price) / _HUGE_UNIT) * _HUGE_UNIT
    stddev = when(F.max(price) > _LARGEST_SQUARED, rescaled_stddev)
    return stddev.otherwise(stddev_samp(price)) * _has_variance(price)


def volatility_index(price: str = "modal_price") -> Column:
    """Compute a group's coefficient of variation (population standard deviation / mean)."""
    return try_divide(stddev_pop(price) * _has_variance(price), mean_price(price))


def sum_squared_deviations(price: str = "modal_price") -> Column:
    """Compute a group's sum of squared deviations from the mean price."""
    return var_pop(price) * F.count(price) * _has_variance(price)


def weighted_sum_squared_deviations(value: Column, weight: Column) -> Column:
    """Compute a group's weighted sum of squared deviations from the weighted mean in one pass.

    Subtracting the squared mean from the mean square causes catastrophic cancellation when values
    are close together. This uses two covariances instead, which Spark computes in centred form.
    """
    mean = try_divide(F.sum(weight * value), F.sum(weight))
    mean_sq_deviation = covar_pop(weight * value, value) - mean * covar_pop(
        weight, value
    )
    return F.abs(mean_sq_deviation) * F.count(value) * _has_variance(value)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _split_paise(price: Column | str) -> tuple[Column, Column]:
    price = _to_column(price)
    paise = when(F.abs(price) >= _MAX_EXACT_PRICE, 0.0).otherwise(rint(price * 100))
    return paise, price - paise / 100


def _price_aggregates(price: Column | str) -> tuple[Column, Column, Column]:
    paise, remainder = _split_paise(price)
    return F.sum(paise), F.sum(remainder), F.count(price)


def _apply_window(
    aggregates: Iterable[Column], window: WindowSpec | None
) -> Iterable[Column]:
    return aggregates if window is None else (agg.over(window) for agg in aggregates)


def _pack_total(paise: Column, remainder: Column, count: Column) -> Column:
    return struct(paise.alias("paise"), remainder.alias("rest"), count.alias("entries"))


def _unpack_total(total: Column | str) -> tuple[Column, Column, Column]:
    total = _to_column(total)
    return total["paise"], total["rest"], total["entries"]


def _mean_from_sums(paise: Column, remainder: Column, count: Column) -> Column:
    return try_divide(paise, count * 100) + try_divide(remainder, count)


def _has_variance(price: Column | str) -> Column:
    # Merging partial variances can leave a small rounding error even when all prices are equal.
    return (F.max(price) > F.min(price)).cast("int")
