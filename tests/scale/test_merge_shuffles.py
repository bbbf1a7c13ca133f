"""Tests for shuffle behavior when merging a batch."""

import re

from quintal.plans import warehouse
from quintal.schema import QUOTE_COLUMNS
from tests.support import executed_plans, price_overrides, quotes, collect_sorted_tuples


def test_merge_shuffles_full_rows_once(spark, output):
    batch_df = quotes(spark, price_overrides([4, 2, 3])).select(*QUOTE_COLUMNS)
    with executed_plans(spark) as plans:
        warehouse.store_records(quotes(spark, price_overrides([2, 2])), output)
        merged_df = warehouse.merge_batch(batch_df, output)
    assert collect_sorted_tuples(merged_df, "price_record_id", "modal_price") == [
        (1, 2),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    full_row_shuffles = re.findall(
        r"\) Exchange\nInput .*modal_price.*\n.*, ([A-Z_]+), \[plan", "".join(plans)
    )
    assert set(full_row_shuffles) == {"REPARTITION_BY_COL"}
