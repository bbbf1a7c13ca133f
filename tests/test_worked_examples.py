"""Tests against hand-calculated results, mostly for one table of fifteen synthetic quotes.

Onion costs 100 nine times and 1,100 once: mean 200, sample standard deviation 316.2, one anomaly.
Rice averages 40 in every market, state and month, so all its rankings are ties.
"""

import math
from datetime import date

import pytest

from quintal import schema
from quintal.operators import quality
from quintal.plans import fetch
from quintal.queries.catalog import discover_queries
from tests.support import (
    day,
    make_df,
    price_overrides,
    quotes,
    make_raw_df,
    collect_sorted_tuples,
)

ARA_MARKET = {"state": "Odisha", "district": "Puri", "market": "Ara"}
QUOTES = [
    *price_overrides([100] * 9),
    *price_overrides(
        [1100], arrival_date=date(2024, 7, 1), max_price=1000.0, **ARA_MARKET
    ),
    *price_overrides([30], commodity="Rice"),
    *price_overrides([50], commodity="Rice", arrival_date=day(1)),
    *price_overrides([40], commodity="Rice", market="Aldona"),
    *price_overrides(
        [10, 70], commodity="Rice", arrival_date=date(2025, 1, 1), **ARA_MARKET
    ),
]
SLICERS = [
    {"slicer_id": 1},
    {"slicer_id": 2, "commodities": ["Rice"], "date_to": day(0)},
    {"slicer_id": 3, "seasons": ["Kharif"]},
    {"slicer_id": 4, "states": ["goa"]},
    {"slicer_id": 5, "date_from": date(2025, 1, 1)},
    {"slicer_id": 6, "commodities": ["Rice", "Rice"]},
]
SHAPES = [
    {"feature_id": n, "st_nm": name}
    for n, name in enumerate(["Goa", "Orissa", "Kerala"])
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("examples")
    quotes(spark, QUOTES).write.parquet(f"{path}/price_records.parquet")
    make_df(spark, SLICERS, schema.REPORT_SLICERS).write.parquet(
        f"{path}/report_slicers.parquet"
    )
    make_df(spark, SHAPES, schema.STATE_SHAPES).write.parquet(
        f"{path}/state_shapes.parquet"
    )
    return str(path)


def test_quality_checks_report_violations_state_variants_and_ambiguous_dates(spark):
    raw_df = make_raw_df(
        spark,
        [
            {"source_file": "live_1.csv", **overrides}
            for overrides in [
                {"state": "Gao", "arrival_date": "05/06/2024", "min_price": "1,250"},
                {"state": " goa", "arrival_date": "06/06/2024", "market": " "},
                {"state": "Gao", "arrival_date": "13/06/2024", "min_price": None},
            ]
        ],
    )
    violations_df = quality.constraint_violations(raw_df).where("violations > 0")
    assert collect_sorted_tuples(
        violations_df, "rule_name", "rows_checked", "violations"
    ) == [
        ("market_not_null", 3, 1),
        ("min_price_numeric", 3, 1),
    ]
    assert collect_sorted_tuples(quality.state_name_variants(raw_df)) == [
        (" goa", "Goa", False, 1, 1),
        ("Gao", "Goa", True, 2, 1),
    ]
    assert collect_sorted_tuples(quality.ambiguous_dates(raw_df)) == [
        ("live_1.csv", date(2024, 6, 5), date(2024, 5, 6), -30, 1),
    ]


def test_prediction_intervals_cover_about_80_percent_of_holdout_prices(spark, data_dir):
    coverage_pdf = (
        discover_queries()["forecast_interval_coverage"](spark, data_dir)
        .toArrow()
        .to_pandas()
    )
    assert (coverage_pdf.lower_80 >= 0).all()
    assert coverage_pdf.predicted_price.between(
        coverage_pdf.lower_80, coverage_pdf.upper_80
    ).all()
    market_pdf = coverage_pdf[coverage_pdf.scope == "market"]
    national_pdf = coverage_pdf[coverage_pdf.scope == "national"]
    assert 0.7 <= market_pdf.inside.mean() <= 0.9 and national_pdf.inside.mean() >= 0.6
    assert (
        national_pdf.upper_80 - national_pdf.lower_80
    ).mean() < national_pdf.actual_price.mean()
    assert coverage_pdf.series_coverage.mean() == pytest.approx(
        coverage_pdf.inside.mean()
    )
