"""Plan fetch attempts by applying the pagination and retry policy to recorded responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    min_by,
    sequence,
    when,
    zeroifnull,
)

from quintal.operators.fetching import planned_requests
from quintal.operators.ranking import top_n_per_group
from quintal.operators.responses import PAGE, REQUEST, read_responses
from quintal.rules import FETCH_ATTEMPTS, FETCH_PAUSE_SECONDS, FIRST_RETRY_SECONDS
from quintal.scratch import materialize

_ATTEMPT_KEY = [*PAGE, "attempt"]


def plan_attempts(plans: DataFrame, response_log: DataFrame) -> DataFrame:
    """Return one row per attempt, with its response and the delay before the next attempt.

    ``plans`` is the output of ``plan_runs``. A page is retried until it succeeds or runs out of
    attempts, and a full page triggers a fetch of the next. An attempt with no recorded response is
    treated as a timeout. Pagination is resolved with a window function rather than page by page.
    """
    parsed = read_responses(
        response_log.filter(col("attempt").between(1, FETCH_ATTEMPTS)), "attempt"
    )
    is_success = col("problem").isNull()
    outcomes = parsed.select(
        *_ATTEMPT_KEY,
        "response_id",
        "http_status",
        is_success.alias("good"),
        when(is_success, col("record_count")).alias("record_count"),
    )
    responses = materialize(top_n_per_group(outcomes, 1, ["response_id"], _ATTEMPT_KEY))
    successful_pages = (
        responses.filter("good")
        .groupBy(*PAGE)
        .agg(
            F.min("attempt").alias("needed"),
            min_by("record_count", "attempt").alias("records"),
        )
    )
    attempt_numbers = sequence(lit(1), coalesce("needed", lit(FETCH_ATTEMPTS)))
    should_retry = ~col("good") & (col("attempt") < FETCH_ATTEMPTS)
    backoff = when(should_retry, FIRST_RETRY_SECONDS * F.pow(2, col("attempt") - 1))
    return (
        _plan_pages(plans, successful_pages)
        .join(successful_pages, list(PAGE), "left")
        .select(*PAGE, explode(attempt_numbers).alias("attempt"))
        .join(responses.drop("list_position"), _ATTEMPT_KEY, "left")
        .fillna(False, ["good"])
        .withColumn("wait_seconds", backoff.otherwise(FETCH_PAUSE_SECONDS))
    )


def exhausted_pages(attempts: DataFrame) -> DataFrame:
    """Return the pages in ``plan_attempts`` output whose last allowed attempt failed."""
    return attempts.filter(~col("good") & (col("attempt") == FETCH_ATTEMPTS)).select(
        *PAGE
    )


def _plan_pages(plans: DataFrame, successful_pages: DataFrame) -> DataFrame:
    """Return each request's contiguous full pages from offset 0, plus the next page."""
    offset = col("page_offset")
    limit = col("page_limit")
    row_number = F.row_number().over(Window.partitionBy(*REQUEST).orderBy(offset))
    full_page_counts = (
        successful_pages.join(plans.select("run_id", "page_limit"), "run_id")
        .filter((col("records") >= limit) & (offset >= 0) & (offset % limit == 0))
        .withColumn("in_row", offset / limit == row_number - 1)
        .groupBy(*REQUEST)
        .agg(count_if("in_row").cast("int").alias("full_pages"))
    )
    offsets = sequence(lit(0), zeroifnull("full_pages") * limit, limit)
    requests = planned_requests(plans).join(full_page_counts, list(REQUEST), "left")
    return requests.select(*REQUEST, explode(offsets).alias("page_offset"))
