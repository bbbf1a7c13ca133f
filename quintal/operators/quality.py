"""Data quality checks for raw source files and the typed quote table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    datediff,
    struct,
    when,
    xxhash64,
)

from quintal.functions.calendar import month_index
from quintal.functions.parsing import is_decimal, parse_date
from quintal.operators import cleaning
from quintal.operators.series import holdout_days
from quintal.operators.staging import NOT_NULL_QUOTE_COLUMNS, staged_text
from quintal.operators.sieve import filter_possible_matches
from quintal.rules import (
    DEFAULT_RULES,
    LIVE_PREFIX,
    MIN_SUPPORT,
    MIN_TRAINING_DAYS,
    UNKNOWN,
    YEAR_DAYS,
    CleaningRules,
)
from quintal.schema import PRICE_COLUMNS, QUOTE_COLUMNS, TEXT_COLUMNS


def source_file_quality(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count each file's rejected rows, within-file and cross-file duplicates, and retained quotes.

    Each quote is retained from the first file that contains it, ordered by file name.
    """
    is_valid = col("valid")
    quote_exprs = [
        when(cleaning.is_valid(), col(name)).alias(name) for name in QUOTE_COLUMNS
    ]
    quote_counts = (
        cleaning.judge(raw, rules)
        .select("source_file", cleaning.is_valid().alias("valid"), *quote_exprs)
        .groupBy("source_file", "valid", *QUOTE_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    # After aggregation, a quote's window partition has one row per file, regardless of duplicates.
    first_file = F.min("source_file").over(Window.partitionBy(*reversed(QUOTE_COLUMNS)))
    is_first_file = col("source_file") == col("first_file")
    return (
        quote_counts.withColumn("first_file", first_file)
        .groupBy("source_file")
        .agg(
            F.sum("copies").alias("input_rows"),
            _sum_where(~is_valid, col("copies")).alias("rejected_rows"),
            _sum_where(is_valid, col("copies") - 1).alias("repeats_within_file"),
            count_if(is_valid & ~is_first_file).alias("seen_in_earlier_files"),
            count_if(is_valid & is_first_file).alias("kept_quotes"),
        )
    )


def state_name_variants(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """List each raw state spelling in quotes for target commodities, with its canonical name."""
    is_target = cleaning.target_commodity(rules).isNotNull()
    spellings = (
        raw.filter(col("state").isNotNull() & is_target)
        .groupBy("state")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("source_file").alias("source_files"),
        )
        .withColumn("raw_state", col("state"))
    )
    return cleaning.standardize_states(spellings, rules).select(
        "raw_state", "state", "state_renamed", "row_count", "source_files"
    )


def ambiguous_dates(raw: DataFrame, day_first_prefix: str = LIVE_PREFIX) -> DataFrame:
    """Find dates in day-first files that parse to a different valid date when read month-first."""
    raw_date = col("arrival_date")
    true_date = col("true_date")
    misread_date = col("misread_date")
    return (
        raw.filter(
            col("source_file").startswith(day_first_prefix) & raw_date.contains("/")
        )
        .groupBy("source_file", "arrival_date")
        .agg(F.count("*").alias("row_count"))
        .withColumn("true_date", parse_date(raw_date, day_first=True))
        .withColumn("misread_date", parse_date(raw_date))
        .groupBy("source_file", "true_date", "misread_date")
        .agg(_sum_where(true_date != misread_date, col("row_count")).alias("row_count"))
        .filter(col("row_count") > 0)
        .select(
            "source_file",
            "true_date",
            "misread_date",
            datediff(misread_date, true_date).alias("shift_days"),
            "row_count",
        )
    )


def constraint_violations(raw: DataFrame) -> DataFrame:
    """Count the raw rows that a typed load would reject, per file and constraint."""
    violations = {
        f"{name}_not_null": staged_text(name).isNull()
        for name in NOT_NULL_QUOTE_COLUMNS
    }
    violations |= {
        f"{name}_numeric": ~is_decimal(staged_text(name)) for name in PRICE_COLUMNS
    }
    counts = [count_if(condition).alias(rule) for rule, condition in violations.items()]
    return (
        raw.groupBy("source_file")
        .agg(F.count("*").alias("rows_checked"), *counts)
        .unpivot(
            ["source_file", "rows_checked"], list(violations), "rule_name", "violations"
        )
        .select("source_file", "rule_name", "rows_checked", "violations")
    )


def grain_conflicts(quotes: DataFrame) -> DataFrame:
    """Find groups with more than one quote per market, commodity, variety, grade and day.

    Most quotes are unique at this grain. Counting key hashes first prunes them before the
    full-width rows are shuffled.
    """
    grain = [*TEXT_COLUMNS, "arrival_date"]
    hashed = quotes.fillna(UNKNOWN, ["variety", "grade"]).withColumn(
        "grain", xxhash64(*grain)
    )
    duplicate_hashes = hashed.groupBy("grain").count().filter("count > 1")
    version_count = count_distinct(struct(*PRICE_COLUMNS))
    return (
        filter_possible_matches(hashed, duplicate_hashes, "grain")
        .groupBy(*grain)
        .agg(
            F.count("*").alias("entries"),
            version_count.alias("price_versions"),
            when(version_count == 1, "repeat")
            .otherwise("differing_prices")
            .alias("conflict_type"),
            F.min("modal_price").alias("lowest_modal_price"),
            F.max("modal_price").alias("highest_modal_price"),
            F.min("price_record_id").alias("first_record_id"),
        )
        .filter(col("entries") > 1)
    )


def analysis_readiness(quotes: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Report each commodity's coverage and whether it is enough for scores, findings and forecasts."""
    daily_stats = quotes.groupBy("commodity", "state", "arrival_date").agg(
        F.count("*").alias("entries"),
        F.min("modal_price").alias("lowest"),
        F.max("modal_price").alias("highest"),
    )
    state_window = Window.partitionBy("commodity", "state")
    month_window = state_window.orderBy("month")
    entries = F.sum("entries")
    support_flags = daily_stats.withColumn(
        "month", month_index("arrival_date")
    ).withColumns(
        {
            "state_supported": entries.over(state_window) >= min_support,
            "month_supported": entries.over(month_window.rangeBetween(0, 0))
            >= min_support,
            "previous_month_supported": entries.over(month_window.rangeBetween(-1, -1))
            >= min_support,
        }
    )
    day_count = count_distinct("arrival_date")
    both_months_supported = col("month_supported") & col("previous_month_supported")
    return (
        support_flags.groupBy("commodity")
        .agg(
            entries.alias("entries"),
            F.min("arrival_date").alias("first_date"),
            F.max("arrival_date").alias("last_date"),
            day_count.alias("quoted_days"),
            count_distinct("state").alias("states"),
            (F.max("highest") > F.min("lowest")).alias("can_score"),
            bool_or("state_supported").alias("has_supported_state"),
            (count_if(both_months_supported) > 0).alias("has_month_pair"),
            (day_count - holdout_days(day_count) >= MIN_TRAINING_DAYS).alias(
                "can_forecast"
            ),
        )
        .withColumn("has_full_year", datediff("last_date", "first_date") >= YEAR_DAYS)
    )


def _sum_where(condition: Column, count: Column) -> Column:
    return F.sum(when(condition, count).otherwise(0))
