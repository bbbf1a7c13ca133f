"""Test data builders and assertion helpers. All quotes built here are synthetic."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quintal import schema
from quintal.queries.sql import load_sql

START_DATE = date(2024, 1, 1)

_QUOTE_DEFAULTS = {
    "state": "Goa",
    "district": "North",
    "market": "Mapusa",
    "commodity": "Onion",
    "variety": "Red",
    "grade": "Select",
}
_TYPED_DEFAULTS = {
    "arrival_date": START_DATE,
    "min_price": 1.0,
    "max_price": 1e6,
    "modal_price": 100.0,
    "loaded_at": datetime(2024, 1, 2),
}
_RAW_DEFAULTS = {
    "source_file": "a.csv",
    "landed_at": datetime(2024, 1, 2),
    "arrival_date": "2024-01-01",
    "min_price": "90",
    "max_price": "110",
    "modal_price": "100",
}


def day(offset: int) -> date:
    return START_DATE + timedelta(days=offset)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], df_schema: str | schema.Schema
) -> DataFrame:
    """Build a DataFrame from dictionaries, filling missing keys with null."""
    struct = StructType.fromDDL(
        df_schema if isinstance(df_schema, str) else schema.to_ddl(df_schema)
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def quotes(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Build typed quotes from defaults and per-row overrides, with IDs starting at 1."""
    rows = (
        {"price_record_id": n, **_QUOTE_DEFAULTS, **_TYPED_DEFAULTS, **row}
        for n, row in enumerate(overrides, 1)
    )
    return make_df(spark, rows, schema.PRICE_RECORDS)


def price_overrides(prices: Iterable[float], **common_fields: object) -> list[dict]:
    """Return one ``quotes`` override per modal price."""
    return [{"modal_price": float(price), **common_fields} for price in prices]


def make_raw_df(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Build raw quotes from valid defaults and per-row overrides."""
    return make_df(
        spark,
        ({**_QUOTE_DEFAULTS, **_RAW_DEFAULTS, **row} for row in overrides),
        schema.RAW_QUOTES,
    )


def evaluate(
    spark: SparkSession, expression: Callable, values: list, data_type: str = "string"
) -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    df = make_df(spark, ({"value": value} for value in values), f"value {data_type}")
    # Force a shuffle so Spark uses codegen instead of interpreting the expression.
    return [
        row[0] for row in df.repartition(1).select(expression(df["value"])).collect()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query run in the block, including eager ones.

    The yielded list is populated when the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    wait_for_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty

    def get_latest_execution_id() -> int:
        wait_for_listener_bus()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    plans, baseline_id = [], get_latest_execution_id()
    yield plans
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        plans.append(
            status_store.execution(execution_id).get().physicalPlanDescription()
        )


def list_files(directory: str) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


@contextmanager
def stop_at(owner: object, function: str) -> Iterator[None]:
    """Simulate a job crash by patching ``function`` to raise, and assert that the block triggers it."""
    failure_patch = mock.patch.object(
        owner, function, side_effect=RuntimeError("simulated stop")
    )
    with failure_patch, pytest.raises(Exception, match="simulated stop"):
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, name: str) -> None:
    expected = run_sql(data_dir, load_sql(name))
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    _assert_equal_rows(actual, expected)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    _assert_equal_rows(actual.toArrow(), expected.select(*actual.columns).toArrow())


def _assert_equal_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*table.to_pydict().values(), strict=True), key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [
        (cell is None, round(cell, 5) if isinstance(cell, float) else cell)
        for cell in row
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
