"""Ingest each file in a drop folder exactly once, and record its row counts in a ledger."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from quintal.operators import cleaning
from quintal.outputs import Output
from quintal.rules import DEFAULT_RULES, CleaningRules
from quintal.schema import QUOTE_COLUMNS
from quintal.sources.drop_folder import Delivery, DropFolder
from quintal.streaming.batches import process_available_batches, is_batch_committed

FILES_PER_BATCH = 5_000


def ingest_new_files(
    folder: DropFolder,
    output: Output,
    files_per_batch: int = FILES_PER_BATCH,
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Append the new files' rows to ``raw_quotes``, and one entry per file to ``ledger``.

    A file with an invalid header is skipped, and its ledger entry records the reason.
    """
    spark = output.spark

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(output, batch_id):
            _append_batch(folder.read_arrived(batch_df), batch_id, output, rules)

    process_available_batches(
        folder.arrivals(spark, files_per_batch), output, write_batch
    )

    skipped_files = folder.passed_over(spark)
    if output.exists():
        skipped_files = skipped_files.join(
            output.read("ledger"), "file_name", "left_anti"
        )
    if not output.exists() or not skipped_files.isEmpty():
        empty_df = spark.range(0).select(
            *(
                lit(None).cast("string").alias(name)
                for name in ("source_file", *QUOTE_COLUMNS)
            )
        )
        _append_batch(
            Delivery(skipped_files, empty_df),
            output.notes().get("batch_id", -1),
            output,
            rules,
        )


def _append_batch(
    delivery: Delivery, batch_id: int, output: Output, rules: CleaningRules
) -> None:
    with output.append() as transaction:
        transaction.write_table("raw_quotes", delivery.rows)
        counts = (
            cleaning.judge(transaction.read("raw_quotes"), rules)
            .groupBy(col("source_file").alias("file_name"))
            .agg(
                count("*").alias("rows_loaded"),
                count_if(cleaning.is_valid()).alias("rows_valid"),
            )
        )
        transaction.write_table(
            "ledger", delivery.files.join(counts, "file_name", "left").fillna(0)
        )
        transaction.notes["batch_id"] = batch_id
