"""Queries for cleaning raw quotes and auditing data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quintal.operators import cleaning, quality
from quintal.outputs import open_output
from quintal.plans import ingest, master
from quintal.schema import PRICE_COLUMNS, TEXT_COLUMNS
from quintal.sources import archive, tables


def standardize_quote_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the location, commodity, variety and grade columns of the raw quotes."""
    standardized = cleaning.standardize_text(_load_raw_quotes(spark, data_dir))
    return standardized.select("source_file", *TEXT_COLUMNS, "state_renamed")


def parse_quote_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw date and price strings alongside their parsed values."""
    raw_columns = {"date_text": "arrival_date"} | {
        f"{name}_text": name for name in PRICE_COLUMNS
    }
    quotes = _load_raw_quotes(spark, data_dir).withColumns(
        {alias: col(name) for alias, name in raw_columns.items()}
    )
    return cleaning.parse_values(quotes).select(
        "source_file", *raw_columns, *raw_columns.values()
    )


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, validated and deduplicated quotes for the target commodities."""
    return cleaning.clean_quotes(_load_raw_quotes(spark, data_dir))


def rejected_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rejected rows with their raw values and the first rule each one fails."""
    return ingest.quarantine(
        _load_raw_quotes(spark, data_dir), open_output(spark, output_dir)
    )


def cleaning_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the raw row counts in a single-row audit, also written as a JSON report."""
    return master.audit_cleaning(
        _load_raw_quotes(spark, data_dir), open_output(spark, output_dir)
    )


def clean_master_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the enriched master table, CSV export and audit from the archived drop folder."""
    folder = archive.restore_drop_folder(tables.quote_files(spark, data_dir))
    return master.build_from_folder(folder, open_output(spark, output_dir))


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, duplicate, previously seen and retained rows per source file."""
    return quality.source_file_quality(_load_raw_quotes(spark, data_dir))


def state_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw state spelling with its canonical name, for maintaining the alias mapping."""
    return quality.state_name_variants(tables.raw_quotes(spark, data_dir))


def ambiguous_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find day-first dates in fetched files that month-first parsing misreads."""
    return quality.ambiguous_dates(tables.raw_quotes(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that a typed load would reject, by file and constraint."""
    return quality.constraint_violations(tables.raw_quotes(spark, data_dir))


def _load_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.ensure_min_partitions(tables.raw_quotes(spark, data_dir))
