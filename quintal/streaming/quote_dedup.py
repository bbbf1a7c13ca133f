"""Clean and deduplicate a stream of raw quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from quintal.operators import cleaning, merging
from quintal.outputs import Output
from quintal.rules import DEFAULT_RULES, CleaningRules
from quintal.schema import QUOTE_COLUMNS, RAW_QUOTES
from quintal.scratch import materialize
from quintal.sources.tables import ensure_min_partitions
from quintal.streaming.batches import process_available_batches, read_parquet_stream


def store_unseen_quotes(
    inbox: str, output: Output, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Append valid quotes not already in the ``quotes`` table, with their ``first_landed_date``.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound a state store. Instead, each
    batch is deduplicated against the target table, reading only the months present in the batch.
    """

    def write_batch(raw_df: DataFrame, _batch_id: int) -> None:
        valid_df = cleaning.judge(ensure_min_partitions(raw_df), rules).filter(
            cleaning.is_valid()
        )
        quotes_df = valid_df.groupBy(*QUOTE_COLUMNS).agg(
            to_date(F.min("landed_at")).alias("first_landed_date")
        )
        if output.exists():
            quotes_df = materialize(quotes_df)
            existing_df = output.read(
                "quotes", months=merging.near_dates(quotes_df).months
            )
            quotes_df = merging.unknown_quotes(quotes_df, existing_df)
        with output.append() as draft:
            draft.write_by_month("quotes", quotes_df)

    process_available_batches(
        read_parquet_stream(output.spark, inbox, RAW_QUOTES), output, write_batch
    )
