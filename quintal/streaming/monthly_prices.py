"""Incrementally aggregate monthly prices per commodity and state from a stream of quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, to_date

from quintal.functions.averages import mean_price
from quintal.functions.calendar import month_start, year_month
from quintal.outputs import Output
from quintal.schema import PRICE_RECORDS
from quintal.session import clone_session
from quintal.streaming.batches import process_available_batches, read_parquet_stream

_KEY = ("commodity", "state", "year_month")
# Spark keeps one state store per shuffle partition. A cluster-wide setting of thousands of
# partitions would be excessive for such a small state.
_STATE_PARTITIONS = 4


def maintain_monthly_prices(inbox: str, output: Output) -> None:
    """Upsert the monthly aggregates changed by new records into the ``monthly_prices`` table.

    The state holds one small row per result row, so no watermark is needed and late data is never
    dropped. Spark emits full aggregates rather than deltas, so the upsert is idempotent.
    """
    spark = clone_session(
        output.spark, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    )
    is_late = datediff(to_date("loaded_at"), "arrival_date") > 1
    monthly_df = (
        read_parquet_stream(spark, inbox, PRICE_RECORDS)
        .groupBy("commodity", "state", month_start("arrival_date").alias("year_month"))
        .agg(
            count("*").alias("market_entries"),
            mean_price().alias("avg_modal_price"),
            F.min("modal_price").alias("lowest_modal_price"),
            F.max("modal_price").alias("highest_modal_price"),
            count_if(is_late).alias("late_entries"),
        )
        .withColumn("year_month", year_month("year_month"))
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        output.upsert("monthly_prices", batch_df, _KEY)

    process_available_batches(monthly_df, output, upsert_batch, mode="update")
