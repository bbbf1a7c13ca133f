"""Refresh stored rolling averages and anomaly scores from new loads.

Each table records its latest load as a watermark, so reapplying the same records is
idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from quintal.functions.averages import merge_totals
from quintal.functions.calendar import trailing_30d_window
from quintal.operators import enrichment, merging
from quintal.operators.enrichment import SERIES_DAY_KEY, SERIES_KEY
from quintal.operators.sieve import filter_possible_matches
from quintal.outputs import Output
from quintal.rules import ROLLING_DAYS
from quintal.schema import SERIES_DAY
from quintal.scratch import materialize

_LEVEL_COLUMNS = (
    *SERIES_DAY,
    "total",
    "entries",
    "daily_avg",
    "window_days",
    "rolling_30d_avg",
)
_SCORED_COLUMNS = ("price_record_id", "commodity", "arrival_date", "modal_price")


def store_levels(records: DataFrame, output: Output) -> None:
    """Replace the ``levels`` table with the records' 30-day rolling averages."""
    levels = enrichment.compute_market_averages(records).select(*_LEVEL_COLUMNS)
    with output.replace() as pending:
        pending.write_by_month("levels", levels, gather=False)
        pending.notes["loaded_through"] = merging.latest_load(records)


def refresh_levels(records: DataFrame, output: Output) -> DataFrame:
    """Upsert and return the days whose windows contain a record loaded since the last refresh.

    Stored daily totals already cover older records, so only new records are read.
    """
    new_df = materialize(_filter_new_records(records, output))
    new_totals = enrichment.aggregate_market_days(new_df)
    margin_days = ROLLING_DAYS - 1
    date_filter = merging.near_dates(new_df, margin_days, margin_days)
    existing_df = output.read("levels", months=date_filter.months).filter(
        date_filter.admitted
    )
    history = filter_possible_matches(existing_df, new_df, struct(*SERIES_KEY)).select(
        *SERIES_DAY_KEY, "total", col("rolling_30d_avg").alias("previous")
    )
    daily_df = (
        history.unionByName(new_totals, allowMissingColumns=True)
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            merge_totals().alias("total"),
            F.max("previous").alias("previous_rolling_30d_avg"),
            bool_or(col("previous").isNull()).alias("has_new"),
        )
    )
    affected = bool_or("has_new").over(trailing_30d_window(*SERIES_KEY))
    changes = materialize(
        enrichment.compute_rolling_averages(daily_df)
        .withColumn("affected", affected)
        .filter("affected")
    )
    if (watermark := merging.latest_load(new_df)) is not None:
        levels = changes.select(*_LEVEL_COLUMNS)
        output.upsert(
            "levels", levels, SERIES_DAY, by_month=True, loaded_through=watermark
        )
    change_type = when(col("previous_rolling_30d_avg").isNull(), "insert").otherwise(
        "update"
    )
    return changes.select(
        *SERIES_DAY,
        "previous_rolling_30d_avg",
        "rolling_30d_avg",
        change_type.alias("change_type"),
    )


def store_scores(records: DataFrame, output: Output) -> None:
    """Replace the ``scores`` table with the records' anomaly scores and flags."""
    _publish_scores(
        enrichment.with_anomaly_scores(records), merging.latest_load(records), output
    )


def restate_scores(records: DataFrame, output: Output) -> DataFrame:
    """Add newly loaded records, rescore all rows, and return existing quotes whose flag changed."""
    existing_df = output.read("scores").withColumnsRenamed(
        {"price_z_score": "old_z_score", "anomaly_flag": "old_flag"}
    )
    new_df = _filter_new_records(records, output)
    rescored_df = enrichment.with_anomaly_scores(
        existing_df.unionByName(
            new_df.select(*_SCORED_COLUMNS), allowMissingColumns=True
        )
    )
    if (watermark := merging.latest_load(new_df)) is not None:
        _publish_scores(rescored_df, watermark, output)
    return rescored_df.filter(col("anomaly_flag") != col("old_flag")).select(
        *_SCORED_COLUMNS,
        "old_z_score",
        col("price_z_score").alias("new_z_score"),
        when(col("anomaly_flag") == 1, "raised")
        .otherwise("cleared")
        .alias("change_type"),
    )


def _filter_new_records(records: DataFrame, output: Output) -> DataFrame:
    return records.filter(merging.loaded_after(output.notes()["loaded_through"]))


def _publish_scores(
    scored_df: DataFrame, watermark: str | None, output: Output
) -> None:
    scores = scored_df.select(*_SCORED_COLUMNS, "price_z_score", "anomaly_flag")
    output.publish("scores", scores, loaded_through=watermark)
