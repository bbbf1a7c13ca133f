"""Fetch pages from the price service into a fetch log, or replay its recorded responses."""

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    zeroifnull,
)

from quintal import schema
from quintal.errors import InputError
from quintal.operators import fetching, paging
from quintal.operators.ranking import add_row_numbers, top_n_per_group
from quintal.operators.responses import PAGE
from quintal.outputs import Output
from quintal.scratch import materialize
from quintal.sources import tables
from quintal.sources.price_service import PriceService


@dataclass(frozen=True)
class FetchOptions:
    """Fetch run options. Defaults to an incremental fetch from the watermark. Times are UTC."""

    feed_id: int = 1
    single_date: date | None = None
    days_back: int | None = None
    full_refresh: bool = False
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


def run_fetch(
    service: PriceService, options: FetchOptions, log_dir: str, watermarks: Output
) -> int:
    """Append a run and its responses to the tables in ``log_dir``, and return the run ID.

    The run is logged last and landing ignores orphaned responses, so an interrupted fetch is
    safe. The watermark is only read here; it advances once the quotes are stored.
    """
    spark = watermarks.spark
    runs_path = f"{log_dir}/fetch_runs.parquet"
    responses_path = f"{log_dir}/api_responses.parquet"
    run_id = 1 + max(
        _get_max_id(spark, path, "run_id") for path in (runs_path, responses_path)
    )
    values = vars(options) | {
        "run_id": run_id,
        "started_at": f"{options.started_at:%Y-%m-%d %H:%M:%S}",
        "page_limit": service.page_limit,
        "watermark_file": _build_watermark_json(watermarks, options.feed_id),
    }
    run_df = spark.range(1).select(
        *(
            lit(values[name]).cast(dtype).alias(name)
            for name, dtype in schema.FETCH_RUNS.items()
        )
    )
    attempts = materialize(
        service.fetch(fetching.planned_requests(fetching.plan_runs(run_df)))
    )
    max_id = _get_max_id(spark, responses_path, "response_id")
    responses = add_row_numbers(
        attempts, [*PAGE, "attempt"], "response_id", after=max_id
    )
    responses.write.mode("append").parquet(responses_path)
    run_df.write.mode("append").parquet(runs_path)
    return run_id


def replay_fetches(runs: DataFrame, responses: DataFrame, output: Output) -> DataFrame:
    """Replay all runs under the pagination and retry policy, and return their attempts.

    Also publishes ``exhausted_pages``, and the attempts as an ``api_responses`` log ready for
    landing. In that log, timeouts with no recorded response get negative IDs.
    """
    with output.replace() as pending:
        pending.write_table(
            "attempts", paging.plan_attempts(fetching.plan_runs(runs), responses)
        )
        attempts = pending.read("attempts")
        bodies = responses.select("response_id", "fetched_at", "body")
        bodies = top_n_per_group(bodies, 1, ["response_id"], ["response_id"])
        matched_df = attempts.join(bodies, "response_id")
        timed_out_df = (
            attempts.filter(col("response_id").isNull())
            .join(
                runs.select("run_id", col("started_at").alias("fetched_at")), "run_id"
            )
            .withColumn("response_id", -1 - monotonically_increasing_id())
        )
        response_log = matched_df.unionByName(timed_out_df, allowMissingColumns=True)
        pending.write_table("api_responses", response_log.select(*schema.API_RESPONSES))
        pending.write_csv("exhausted_pages", paging.exhausted_pages(attempts))
    return attempts


def _build_watermark_json(watermarks: Output, feed_id: int) -> Column | None:
    if not watermarks.exists():
        return None
    watermark_df = watermarks.read("watermarks").filter(col("feed_id") == feed_id)
    return watermark_df.select(
        to_json(struct("last_ingested_date", "last_run_utc"))
    ).scalar()


def _get_max_id(spark: SparkSession, path: str, id_column: str) -> int:
    try:
        ids = tables.read_table(spark, path, {id_column: "bigint"})
    except InputError:
        return 0
    return ids.select(zeroifnull(F.max(id_column))).first()[0]
