"""Publish the reporting star schema: a date dimension and the quote fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, when, zeroifnull

from quintal.errors import DataValidationError
from quintal.functions.averages import mean_from_total
from quintal.operators import analyses, measures
from quintal.operators.summaries import summarize_prices
from quintal.outputs import Output
from quintal.scratch import settle


def publish_star_model(quotes: DataFrame, output: Output) -> DataFrame:
    """Replace ``dates`` and ``quotes`` if they pass validation, and return daily measures."""
    with output.replace() as pending:
        pending.write_table("quotes", quotes)
        pending.write_table("dates", measures.date_dimension(quotes))
        if failures := find_failed_checks(
            pending.read("dates"), pending.read("quotes"), quotes
        ):
            raise DataValidationError(
                f"The reporting model is unsound: {'; '.join(failures)}."
            )
    return measures.measures_per_day(pending.read("dates"), pending.read("quotes"))


def find_failed_checks(
    date_dim: DataFrame, fact_df: DataFrame, source_df: DataFrame
) -> list[str]:
    """Validate the dimension and fact tables against the source quotes; return failure messages."""
    daily_df = settle(summarize_prices(fact_df, "commodity", "arrival_date"))
    joined_df = daily_df.join(date_dim, col("arrival_date") == col("calendar_date"))
    date_stats = date_dim.agg(
        count("*").alias("rows"),
        count_distinct("calendar_date").alias("days"),
        zeroifnull(datediff(F.max("calendar_date"), F.min("calendar_date")) + 1).alias(
            "span"
        ),
    ).first()
    matched_once_df = (
        joined_df.groupBy("commodity", "arrival_date", "total")
        .count()
        .select(zeroifnull(F.sum(when(col("count") == 1, col("total.entries")))))
    )
    keys = ["commodity", "year"]
    yearly_df = analyses.yearly_price_change(source_df).join(
        summarize_prices(joined_df, *keys), keys, "full"
    )
    # Allow for the analysis rounding to whole paise (two decimal places).
    within_tolerance = F.abs(mean_from_total() - col("avg_modal_price")) < 0.0051
    fact_count = fact_df.count()
    checks = {
        "a date occurs more than once": date_stats.rows == date_stats.days,
        "the dates have gaps": date_stats.days == date_stats.span,
        "the fact has lost or gained rows": fact_count == source_df.count(),
        "some quotes do not find exactly one date": matched_once_df.first()[0]
        == fact_count,
        "yearly means through the dates differ from the yearly analysis": (
            yearly_df.filter(~within_tolerance.eqNullSafe(True)).isEmpty()
        ),
    }
    return [message for message, passed in checks.items() if not passed]
