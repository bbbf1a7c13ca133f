"""Load the typed, constrained quote table from the master export, or merge batches into it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    raise_error,
    when,
    zeroifnull,
)

from quintal.errors import DataValidationError, InputError
from quintal.operators import merging, staging
from quintal.operators.ranking import add_row_numbers_from_part_files, add_row_numbers
from quintal.outputs import CSV_READ_OPTIONS, Output
from quintal.schema import MASTER, QUOTE_ORDER, to_ddl
from quintal.scratch import materialize
from quintal.session import clone_session

TABLE = "price_records"

_LOAD_SETTINGS = {
    # One task per file keeps row positions deterministic across scans of an export.
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.openCostInBytes": "128m",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    # The JVM does not JIT-compile larger methods, so codegen must not fuse the casts into one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def load_warehouse(master: Output, output: Output) -> DataFrame:
    """Replace the typed table with the master's CSV ``export``, assigning IDs in export order.

    The export is staged as strings and then cast. Any constraint violation fails the load and
    leaves the previous table in place.
    """
    if "export" not in master.table_names():
        raise InputError(f"{master.root} has no CSV export; build the master first.")
    spark = clone_session(output.spark, _LOAD_SETTINGS)
    reader = spark.read.options(enforceSchema="false", **CSV_READ_OPTIONS)
    raw_df = reader.csv(
        master.folders("export"), to_ddl(dict.fromkeys(MASTER, "string"))
    )
    staged_df = raw_df.select(
        "*",
        col("_metadata.file_name").alias("part_file"),
        monotonically_increasing_id().alias("part_row"),
    )
    typed_df = staging.typed_rows(staged_df)
    violation = col("broken_rule")
    checked_id = when(violation.isNull(), col("price_record_id")).otherwise(
        raise_error(violation)
    )
    numbered_df = add_row_numbers_from_part_files(
        typed_df, "price_record_id"
    ).withColumn("price_record_id", checked_id)
    try:
        return output.publish(TABLE, numbered_df.drop("broken_rule"))
    except Exception:
        # The write fails on the first violation; only then is it worth counting them all.
        _validate_constraints(typed_df)
        raise


def store_records(records: DataFrame, output: Output) -> None:
    """Initialize the target table for ``merge_batch`` with a copy of ``records``."""
    with output.replace() as pending:
        pending.write_by_month(
            TABLE, records.withColumn("inserted", lit(False)), gather=False
        )


def merge_batch(batch_df: DataFrame, output: Output) -> DataFrame:
    """Insert clean quotes not yet in the table with the next IDs. Existing rows are unchanged."""
    existing_df = output.read(TABLE)
    batch_df = materialize(batch_df)
    pruned_df = output.read(TABLE, months=merging.near_dates(batch_df).months)
    new_df = merging.unknown_quotes(batch_df, pruned_df, in_ranges=True)
    max_id = existing_df.select(zeroifnull(F.max("price_record_id"))).first()[0]
    numbered_df = add_row_numbers(new_df, QUOTE_ORDER, "price_record_id", after=max_id)
    if not numbered_df.isEmpty():
        insert_df = numbered_df.withColumns(
            {"inserted": lit(True), "loaded_at": _utc_now()}
        )
        with output.append() as pending:
            pending.write_by_month(
                TABLE, insert_df.select(*existing_df.columns), gather=False
            )
    return output.read(TABLE)


def _validate_constraints(df: DataFrame) -> None:
    violations = (
        df.filter(col("broken_rule").isNotNull())
        .groupBy("broken_rule")
        .count()
        .collect()
    )
    if violations:
        summary = ", ".join(
            f"{rule} ({count:,} rows)" for rule, count in sorted(violations)
        )
        raise DataValidationError(f"The export breaks these constraints: {summary}.")


def _utc_now() -> Column:
    return convert_timezone(None, lit("UTC"), localtimestamp())
