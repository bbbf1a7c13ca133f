"""Tests for shuffle behavior in grain conflict detection."""

from quintal.operators import quality
from tests.support import (
    get_physical_plan,
    price_overrides,
    quotes,
    collect_sorted_tuples,
)


def test_semi_join_filters_unique_keys_and_preserves_exact_conflicts(spark):
    unique_rows = [{"market": str(n)} for n in range(50)]
    duplicate_rows = [{"variety": None}, {"variety": "Unknown"}]
    conflicts_df = quality.grain_conflicts(
        quotes(spark, price_overrides([1, 1, 2]) + duplicate_rows + unique_rows)
    )
    assert "LeftSemi" in get_physical_plan(conflicts_df)
    assert collect_sorted_tuples(
        conflicts_df, "variety", "entries", "price_versions", "first_record_id"
    ) == [
        ("Red", 3, 2, 1),
        ("Unknown", 2, 1, 4),
    ]
