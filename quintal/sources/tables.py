"""Readers for typed Parquet tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit

from quintal import schema
from quintal.errors import InputError
from quintal.schema import Schema, require_columns
from quintal.session import tune_partitions_for_table

_MISSING_TABLE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_table(spark: SparkSession, path: str, expected_schema: Schema) -> DataFrame:
    """Read a Parquet table, selecting and casting its columns to match the expected schema.

    The stored schema is validated first, because Spark would fill a missing column with nulls.
    For large tables, this also tunes the session's partition settings.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in _MISSING_TABLE_ERRORS:
            raise InputError(f"There is no table at {path}.") from error
        raise
    actual_types = dict(df.dtypes)
    require_columns(actual_types, expected_schema, path)
    tune_partitions_for_table(spark, path)
    casts = {
        name: _cast_column(name, actual_types[name], dtype, path)
        for name, dtype in expected_schema.items()
        if actual_types[name] != dtype
    }
    return (df.withColumns(casts) if casts else df).select(*expected_schema)


def _cast_column(name: str, actual_type: str, expected_type: str, path: str) -> Column:
    if expected_type == "date":
        raise InputError(f"Column {name} of {path} must be a date, not {actual_type}.")
    if (actual_type, expected_type) == ("timestamp", "timestamp_ntz"):
        return convert_timezone(None, lit("UTC"), col(name).cast(expected_type))
    return col(name).cast(expected_type)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions so that expensive parsing uses every core.

    A large table already has more partitions than cores and is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def price_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed quotes, each with an ID and a load timestamp."""
    return read_table(spark, f"{data_dir}/price_records.parquet", schema.PRICE_RECORDS)


def raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of landed files, split into fields but not cleaned."""
    return read_table(spark, f"{data_dir}/raw_quotes.parquet", schema.RAW_QUOTES)


def quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the drop folder archive: the name, landing time and contents of each file."""
    return read_table(spark, f"{data_dir}/quote_files.parquet", schema.QUOTE_FILES)


def fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetch job runs, each with its options and the watermark file at startup."""
    return read_table(spark, f"{data_dir}/fetch_runs.parquet", schema.FETCH_RUNS)


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price service response log, with one row per page attempt."""
    return read_table(spark, f"{data_dir}/api_responses.parquet", schema.API_RESPONSES)


def fetch_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the fetch runs and responses, repartitioning the responses for parsing if needed."""
    return fetch_runs(spark, data_dir), ensure_min_partitions(
        api_responses(spark, data_dir)
    )


def state_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the state boundary features."""
    return read_table(spark, f"{data_dir}/state_shapes.parquet", schema.STATE_SHAPES)


def report_slicers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dashboard's saved filter selections."""
    return read_table(
        spark, f"{data_dir}/report_slicers.parquet", schema.REPORT_SLICERS
    )
