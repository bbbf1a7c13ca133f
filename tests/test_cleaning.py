"""Tests for cleaning rules and data quality auditing."""

import json
from dataclasses import replace
from datetime import date

import pytest

from quintal.operators import quality
from quintal.plans import ingest
from quintal.sources import tables
from tests.support import make_raw_df, collect_sorted_tuples


def test_quarantine_keeps_raw_rows_with_first_failed_rule(spark, output):
    raw_df = make_raw_df(
        spark,
        [
            {"market": " a", "commodity": "Spring Onion", "state": None},
            {"market": " b", "arrival_date": "soon", "min_price": "0"},
            {"market": " c", "max_price": "-1"},
            {"market": " d", "max_price": "80"},
            {"market": " d", "max_price": "80"},
            {"market": " e", "modal_price": "999", "variety": None},
        ],
    )
    assert collect_sorted_tuples(
        ingest.quarantine(raw_df, output), "market", "reject_reason"
    ) == [
        (" a", "non_target_commodity"),
        (" b", "missing_critical"),
        (" c", "non_positive_price"),
        (" d", "max_below_min"),
        (" d", "max_below_min"),
    ]


def test_deduplication_keeps_quote_from_first_file_by_name(spark):
    file_names = ["b.csv", "b.csv", "B.csv"]
    raw_df = make_raw_df(
        spark, [{"source_file": name} for name in file_names] + [{"commodity": None}]
    )
    assert collect_sorted_tuples(quality.source_file_quality(raw_df)) == [
        ("B.csv", 1, 0, 0, 0, 1),
        ("a.csv", 1, 1, 0, 0, 0),
        ("b.csv", 2, 0, 1, 1, 0),
    ]
