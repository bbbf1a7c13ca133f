"""Half-open ranges ``[start, end)`` of positions within a document."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if


def merge_spans(spans: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy(*partition_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.select(
            *partition_cols,
            "start",
            "end",
            (col("start") > prev_max_end).alias("after_gap")
        )
        .withColumn("gaps_before", count_if("after_gap").over(window))
        .groupBy(*partition_cols, "gaps_before")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("gaps_before")
    )
