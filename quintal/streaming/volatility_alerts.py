"""Alert on quotes that deviate from their market's point-in-time average as of load time."""

from pyspark.sql import DataFrame

from quintal.operators import known_levels, merging
from quintal.outputs import Output
from quintal.rules import ROLLING_DAYS, VOLATILITY_PCT
from quintal.schema import PRICE_RECORDS
from quintal.streaming.batches import (
    process_available_batches,
    is_batch_committed,
    read_parquet_stream,
)


def raise_alerts(inbox: str, output: Output, limit_pct: float = VOLATILITY_PCT) -> None:
    """Append to the ``alerts`` and ``history`` tables, committing both in one version per batch.

    Records must arrive in ``loaded_at`` order, and a load must not span batches. The history holds
    price aggregates rather than quotes. It is stored in a table instead of per-market state because
    quotes can be arbitrarily late and a high-volume market must not bottleneck on a single task.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(output, batch_id):
            return
        with output.append() as draft:
            draft.write_by_month(
                "history", known_levels.aggregate_loads(batch_df), gather=False
            )
            loads_df, history_df = draft.read("history"), None
            if output.exists():
                date_filter = merging.near_dates(loads_df, days_before=ROLLING_DAYS - 1)
                history_df = output.read("history", months=date_filter.months).filter(
                    date_filter.admitted
                )
            averages_df = known_levels.compute_point_in_time_averages(
                loads_df, history_df
            )
            draft.write_table(
                "alerts",
                known_levels.volatility_alerts(batch_df, averages_df, limit_pct),
            )
            draft.notes["batch_id"] = batch_id

    process_available_batches(
        read_parquet_stream(output.spark, inbox, PRICE_RECORDS), output, write_batch
    )
