"""Tests for shuffle behavior when writing rolling averages."""

from quintal.plans import refresh
from tests.support import day, executed_plans, quotes, collect_sorted_tuples


def test_rolling_averages_are_partitioned_by_month_without_extra_shuffle(spark, output):
    with executed_plans(spark) as plans:
        refresh.store_levels(
            quotes(spark, [{"arrival_date": day(n)} for n in (0, 40)]), output
        )
    assert "REBALANCE" not in "".join(plans)
    assert collect_sorted_tuples(
        output.read("levels", months=[202402]), "arrival_date"
    ) == [(day(40),)]
