"""Queries that run the streaming jobs by replaying a stored table in arrival order.

Each job is restarted for every batch and resumes from its checkpoint, as it would on a
daily schedule. To stream from a live folder, call the functions in ``quintal.streaming`` directly.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quintal.outputs import Output, open_output
from quintal.scratch import create_scratch_dir
from quintal.sources import archive, tables
from quintal.streaming.file_landing import ingest_new_files
from quintal.streaming.monthly_prices import maintain_monthly_prices
from quintal.streaming.quote_dedup import store_unseen_quotes
from quintal.streaming.volatility_alerts import raise_alerts


def stream_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file exactly once as it lands in a drop folder, and return the ledger."""
    folder = archive.new_drop_folder(spark)
    output = open_output(spark, None)
    for files in archive.in_arrival_order(
        tables.quote_files(spark, data_dir), "landed_at"
    ):
        archive.restore_files(files, folder)
        ingest_new_files(folder, output)
    return output.read("ledger").select(
        "file_name", "status", "rows_loaded", "rows_valid"
    )


def stream_quote_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw rows as they land, and return the deduplicated quotes table."""
    raw_quotes = tables.raw_quotes(spark, data_dir)
    return _replay_as_stream(raw_quotes, "landed_at", store_unseen_quotes).read(
        "quotes"
    )


def stream_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly prices per commodity and state, including late-arriving data."""
    records = tables.price_records(spark, data_dir)
    return _replay_as_stream(records, "loaded_at", maintain_monthly_prices).read(
        "monthly_prices"
    )


def stream_volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on quotes that deviate over 30% from their market's rolling average as of load time."""
    records = tables.price_records(spark, data_dir)
    return _replay_as_stream(records, "loaded_at", raise_alerts).read("alerts")


def _replay_as_stream(
    df: DataFrame, time_column: str, job: Callable[[str, Output], None]
) -> Output:
    spark = df.sparkSession
    input_dir = create_scratch_dir(spark, "inbox")
    output = open_output(spark, None)
    for batch_df in archive.in_arrival_order(df, time_column):
        batch_df.write.mode("append").parquet(input_dir)
        job(input_dir, output)
    return output
