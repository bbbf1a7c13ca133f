"""Fixture that simulates a large table."""

import pytest

from quintal import session
from tests.support import price_overrides, quotes


@pytest.fixture
def large_table(spark, tmp_path, monkeypatch) -> str:
    """Return a quote table's path, lowering the partition size so it needs dozens of shuffle partitions."""
    path = tmp_path / "price_records.parquet"
    quotes(spark, price_overrides(range(1, 9))).coalesce(1).write.parquet(str(path))
    monkeypatch.setattr(session, "_STORED_BYTES_PER_PARTITION", 100)
    return str(path)
