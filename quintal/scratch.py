"""Materialize intermediate results so that they are computed once and survive executor loss."""

import functools
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from quintal import filesystem
from quintal.errors import QuintalError

# Size limits for broadcasting a DataFrame or coalescing it to a single partition.
SMALL_ROWS = 50_000
SMALL_BYTES = 8 << 20


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return filesystem.make_temporary_folder(
        spark, _get_shared_root(spark), f"quintal-{purpose}"
    )


def materialize(df: DataFrame, rows_per_group: int | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage.

    Spark decodes up to 4,096 rows of a row group at once; set ``rows_per_group`` for large rows.
    """
    return _write_and_reload(df, rows_per_group)[0]


def settle(summary: DataFrame) -> DataFrame:
    """Materialize a summary for reuse. If small, coalesce it to one partition to avoid shuffles."""
    materialized, path = _write_and_reload(summary)
    return (
        materialized.coalesce(1)
        if _is_small(materialized.sparkSession, path)
        else materialized
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small.

    Spark overestimates the size of an aggregate and would shuffle the large side before learning
    the actual size. Larger lookups use a shuffle join, where adaptive execution handles skew.
    """
    materialized, path = _write_and_reload(lookup)
    return (
        broadcast(materialized.coalesce(1))
        if _is_small(materialized.sparkSession, path)
        else materialized
    )


def _write_and_reload(
    df: DataFrame, rows_per_group: int | None = None
) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    write_options = (
        {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    )
    df.write.options(**write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def _is_small(spark: SparkSession, path: str) -> bool:
    total_rows = total_bytes = 0
    for group_rows, group_bytes in filesystem.parquet_row_groups(spark, path):
        total_rows = total_rows + group_rows
        total_bytes = total_bytes + group_bytes
        if total_rows > SMALL_ROWS or total_bytes > SMALL_BYTES:
            return False
    return True


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise QuintalError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_root()


@functools.cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="quintal-")
