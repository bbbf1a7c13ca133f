"""Queries for ingesting quotes from landed CSV files and the price service."""

from pyspark.sql import DataFrame, SparkSession

from quintal.operators import fetching, headers, responses
from quintal.outputs import open_output
from quintal.plans import fetch, ingest, landing
from quintal.sources import archive, tables


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file's header and report the columns that fail validation."""
    return headers.check_files(tables.quote_files(spark, data_dir))


def csv_files_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived drop folder and load each file as raw strings, using its own header."""
    folder = archive.restore_drop_folder(tables.quote_files(spark, data_dir))
    return ingest.load_drop_folder(folder, open_output(spark, output_dir))


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each fetch run's mode, dates and file label from its options and watermark."""
    return fetching.plan_runs(tables.fetch_runs(spark, data_dir)).select(
        "run_id",
        "feed_id",
        "fetch_mode",
        "start_date",
        "end_date",
        "request_count",
        "file_label",
    )


def fetch_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the pagination and retries of each planned request from the recorded responses."""
    return fetch.replay_fetches(
        *tables.fetch_log(spark, data_dir), open_output(spark, output_dir)
    )


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each planned request as complete, truncated, failed or not attempted."""
    _, requests = _load_plans_and_requests(spark, data_dir)
    return requests.drop("feed_id")


def fetch_backfill_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges that need a backfill, per feed and commodity."""
    _, requests = _load_plans_and_requests(spark, data_dir)
    return fetching.backfill_ranges(requests)


def feed_watermarks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each feed's watermark and return each run's outcome and resulting watermark."""
    progress = fetching.feed_progress(*_load_plans_and_requests(spark, data_dir))
    landing.store_watermarks(progress, open_output(spark, output_dir))
    return progress.drop("started_at")


def live_fetch_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's fetched records as raw CSV, advance the watermarks, return the records."""
    return landing.land_fetches(
        *tables.fetch_log(spark, data_dir), open_output(spark, output_dir)
    )


def _load_plans_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    plans = fetching.plan_runs(tables.fetch_runs(spark, data_dir))
    parsed_responses = responses.read_responses(
        tables.ensure_min_partitions(tables.api_responses(spark, data_dir))
    )
    return plans, fetching.completeness(plans, fetching.page_outcomes(parsed_responses))
