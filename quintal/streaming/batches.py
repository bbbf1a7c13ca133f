"""Shared helpers for reading streams and processing micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quintal.outputs import Output
from quintal.schema import Schema, to_ddl
from quintal.session import tune_partitions_for_table


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: Schema
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream, regardless of file age."""
    tune_partitions_for_table(spark, input_dir)
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("maxFileAge", "36500d")
        .parquet(input_dir)
    )


def process_available_batches(
    stream: DataFrame,
    output: Output,
    write_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all data that has arrived since the last call with ``write_batch``, then stop.

    The checkpoint is stored in the output directory. After a crash, Spark replays the unfinished
    batch with the same batch ID, so ``write_batch`` must be idempotent.
    """
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{output.root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def is_batch_committed(output: Output, batch_id: int) -> bool:
    """Return whether an output version has been published for this or a later ``batch_id``."""
    return output.notes().get("batch_id", -1) >= batch_id
