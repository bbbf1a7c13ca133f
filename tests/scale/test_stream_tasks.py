"""Tests that micro-batch shuffle partitions scale with the size of the stream's source directory."""

import re

from quintal.outputs import Output
from quintal.schema import PRICE_RECORDS
from quintal.session import clone_session
from quintal.streaming.batches import process_available_batches, read_parquet_stream
from tests.support import get_physical_plan


def test_large_stream_source_uses_more_shuffle_partitions(spark, large_table, tmp_path):
    isolated_spark = clone_session(spark, {})
    plans = []
    process_available_batches(
        read_parquet_stream(isolated_spark, large_table, PRICE_RECORDS),
        Output(isolated_spark, str(tmp_path / "output")),
        lambda batch_df, _: plans.append(get_physical_plan(batch_df.distinct())),
    )
    assert int(re.search(r"hashpartitioning\(.*, (\d+)\)", plans[0])[1]) > 24
