"""Row numbering and ranking, for small summaries and for tables too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, regexp_extract

from quintal.scratch import broadcast_if_small, materialize


def position(
    order_by: Sequence[Column | str], partition_by: Sequence[str] = ()
) -> Column:
    """Return the 1-based row number. One task sorts each partition, so use it on summaries."""
    return F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))


def dense_rank_descending(
    column: Column | str, partition_by: Sequence[str] = ()
) -> Column:
    """Return the dense rank, 1 for the highest value. Like ``position``, use it on summaries."""
    return dense_rank().over(Window.partitionBy(*partition_by).orderBy(desc(column)))


def top_n_per_group(
    df: DataFrame, n: int, order_by: Sequence[Column | str], partition_by: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``list_position``.

    Spark applies the limit within each task before the shuffle, so groups may be of any size.
    """
    ranked = df.withColumn("list_position", position(order_by, partition_by))
    return ranked.filter(col("list_position") <= n)


def with_count_rank(
    df: DataFrame, count_col: str, output_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add the dense rank of a count column, 1 for the highest, to a DataFrame of any size.

    Only distinct counts are sorted. Counts that sum to n have at most sqrt(2n) + 1 distinct values.
    """
    join_keys = [*partition_by, count_col]
    ranks = (
        df.select(*join_keys)
        .distinct()
        .withColumn(output_col, dense_rank_descending(count_col, partition_by))
    )
    return df.join(ranks, join_keys).select(*df.columns, output_col)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers in the given order, starting at ``after + 1``.

    The sorted rows are materialized first, so numbering is deterministic across task retries.
    """
    materialized = materialize(df.orderBy(*order_by)).select(
        "*",
        col("_metadata.file_name").alias("part_file"),
        col("_metadata.row_index").alias("part_row"),
    )
    return add_row_numbers_from_part_files(materialized, output_col, after)


def add_row_numbers_from_part_files(
    df: DataFrame, output_col: str, after: int = 0
) -> DataFrame:
    """Number the rows of part files that Spark wrote in sorted order, without shuffling them.

    ``part_file`` is a row's file name and ``part_row`` is its consecutive index within that file.
    Each file's offset is the cumulative row count of the preceding files.
    """
    partition_id, file_index = (
        regexp_extract("part_file", pattern, 1).cast("bigint")
        for pattern in (r"^part-(\d+)", r"c(\d+)\.[^-]*$")
    )
    cumulative_rows = F.sum("part_rows").over(Window.orderBy(partition_id, file_index))
    file_offsets = (
        df.groupBy("part_file")
        .agg(count("*").alias("part_rows"), F.min("part_row").alias("first_row"))
        .select(
            "part_file",
            (cumulative_rows - col("part_rows") - col("first_row")).alias("shift"),
        )
    )
    row_number = col("part_row") + col("shift") + (after + 1)
    data_columns = [
        column for column in df.columns if column not in ("part_file", "part_row")
    ]
    return df.join(broadcast_if_small(file_offsets), "part_file").select(
        row_number.alias(output_col), *data_columns
    )
