"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_totals(
    df: DataFrame, totals: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate on the same keys, preserving AQE skew join handling.

    Adaptive execution splits a skewed partition only if both sides come directly from a shuffle.
    The aggregate is already partitioned by the join keys, so a rebalance hint forces that shuffle.
    """
    return df.join(totals.hint("rebalance"), list(on), how)
