"""Physical plan properties that affect performance at scale."""

import re

import pytest

from quintal.operators import enrichment
from quintal.queries.catalog import discover_queries
from quintal.session import clone_session
from quintal.sources import tables
from tests.support import (
    day,
    executed_plans,
    get_physical_plan,
    price_overrides,
    quotes,
    setting,
)


@pytest.fixture
def plan(spark, data_root):
    """Yield a function returning a query's plan, with auto-broadcast off to mimic large tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield lambda name: get_physical_plan(
            discover_queries()[name](spark, str(data_root / "sf0.001"))
        )


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def quote_scans(plan: str) -> int:
    """Count executed scans of price_records, ignoring the initial plan that AQE also lists."""
    final_plan = plan.partition("== Initial Plan ==")[0]
    scan_ids = re.findall(
        r"^\((\d+)\) Scan parquet.*\n(?:.+\n)*?Location.*price_records", plan, re.M
    )
    return sum(f"Scan parquet  ({scan_id})" in final_plan for scan_id in scan_ids)


@pytest.mark.parametrize(
    ("name", "passes", "last_shuffles"),
    [
        ("anomaly_rescreen_rounds", 7, 0),
        ("severest_anomalies", 2, 0),
        ("dearest_markets", 1, 1),
        ("anomaly_records", 3, 4),
        ("top_markets_by_volume", 1, 2),
        ("insight_report", 5, 0),
    ],
)
def test_queries_limit_scans_and_shuffles_and_avoid_slow_operators(
    spark, data_root, name, passes, last_shuffles
):
    """Scan counts include eager jobs and a report's two checks for non-empty price data."""
    auto_broadcast_disabled = setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    )
    with auto_broadcast_disabled, executed_plans(spark) as plans:
        result_df = discover_queries()[name](spark, str(data_root / "sf0.001"))
        assert (
            extract_operators(get_physical_plan(result_df)).count("Exchange")
            == last_shuffles
        )
        result_df.collect()
    assert 1 <= sum(map(quote_scans, plans)) <= passes
    slow_operators = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}
    assert not slow_operators & set(extract_operators("\n".join(plans)))


def test_scans_prune_columns_and_push_down_filters(plan):
    assert "struct<state:string,commodity:string,modal_price:double>" in plan(
        "state_price_ranks"
    )
    assert "min_price" not in re.search("ReadSchema.*", plan("anomaly_rates"))[0]
    assert "In(commodity, [Onion,Tomato])" in plan("forecast_model_fit")


@pytest.mark.parametrize(
    "name", ["busiest_markets", "market_extremes", "top_markets_by_volume"]
)
def test_top_n_market_queries_use_window_group_limit(plan, name):
    assert extract_operators(plan(name)).count("WindowGroupLimit") == 2


def test_skewed_market_day_triggers_aqe_skew_join(spark):
    skew_session = clone_session(
        spark,
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        },
    )
    overrides = price_overrides(range(1, 5_000)) + [
        {"market": str(n)} for n in range(100)
    ]
    volatility_df = enrichment.with_volatility(
        quotes(skew_session, overrides).repartition(6)
    )
    assert len(volatility_df.collect()) == len(overrides)
    assert "skew=true" in get_physical_plan(volatility_df)


def test_cleaning_normalizes_each_name_column_once(plan):
    assert plan("clean_quotes").count("initcap(") == 3
