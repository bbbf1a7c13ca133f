"""Tests for exact quantiles, sketches, sampling and row numbering against brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from quintal.operators import dashboards, enrichment, quantiles, ranking, sketches
from quintal.sources import tables
from tests.support import (
    day,
    make_df,
    price_overrides,
    quotes,
    setting,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(3)
    return {
        "single": [7.5],
        "pair far apart": [0.001, 9e9],
        "all equal": [12.0] * 9,
        "one band": [1000 + rng.random() for _ in range(500)],
        "many ties": [float(rng.choice([5, 10, 2000])) for _ in range(302)],
        "wide": [rng.lognormvariate(7, 3) for _ in range(20_001)],
    }


@pytest.fixture(scope="module")
def grouped(spark, groups):
    rows = [
        {"modal_price": price, "state": name, "arrival_date": day(offset)}
        for offset, (name, prices) in enumerate(groups.items())
        for price in prices
    ]
    return quotes(spark, rows).repartition(5).cache()


def test_daily_medians_match_numpy(grouped, groups):
    actual = collect_sorted_tuples(
        quantiles.daily_medians(grouped, ["commodity"], "median")
    )
    assert [row[2:] for row in actual] == [
        (len(prices), pytest.approx(np.median(prices), rel=1e-12))
        for prices in groups.values()
    ]


def test_exact_quantiles_match_numpy(grouped, groups):
    probabilities = [0, 0.1, 0.5, 0.75, 1]
    probabilities_by_column = {
        f"q{i}": probability for i, probability in enumerate(probabilities)
    }
    actual = collect_sorted_tuples(
        quantiles.exact_quantiles(grouped, ["state"], probabilities_by_column)
    )
    assert len(actual) == len(groups)
    for name, row_count, *values in actual:
        assert row_count == len(groups[name])
        assert values == pytest.approx(
            np.quantile(groups[name], probabilities), rel=1e-12
        )


def test_approx_medians_are_within_one_percent_rank_error(grouped, groups):
    actual = collect_sorted_tuples(sketches.approx_daily_median(grouped))
    for (_, _, row_count, estimate), prices in zip(
        actual, groups.values(), strict=True
    ):
        assert row_count == len(prices)
        assert np.mean(np.less(prices, estimate)) <= 0.51
        assert np.mean(np.greater(prices, estimate)) <= 0.51


def test_approx_quantiles_are_within_one_percent_rank_error(grouped, groups):
    expected = groups | {"(all)": sum(groups.values(), [])}
    actual = collect_sorted_tuples(sketches.approx_price_quantiles(grouped))
    assert len(actual) == 5 * len(expected)
    assert actual == sorted(actual, key=lambda row: (row[1], row[4]))
    for _, state, percentile, row_count, estimate in actual:
        prices = np.array(expected[state])
        assert row_count == len(prices)
        assert np.sum(prices < estimate) <= (percentile + 1) / 100 * row_count + 1
        assert np.sum(prices <= estimate) >= (percentile - 1) / 100 * row_count - 1


def test_approx_market_coverage_does_not_double_count_shared_markets(spark):
    df = spark.range(60_000).select(
        when(col("id") < 40_000, "Onion").otherwise("Rice").alias("commodity"),
        (col("id") % 30_000).cast("string").alias("market"),
        when(col("id") < 3, lit(day(0))).otherwise(lit(day(40))).alias("arrival_date"),
    )
    assert collect_sorted_tuples(sketches.approx_market_coverage(df)) == [
        ("(all)", "(all)", 60_000, pytest.approx(30_000, rel=0.05)),
        ("(all)", "2024-01", 3, 3),
        ("(all)", "2024-02", 59_997, pytest.approx(30_000, rel=0.05)),
        ("Onion", "(all)", 40_000, pytest.approx(30_000, rel=0.05)),
        ("Onion", "2024-01", 3, 3),
        ("Onion", "2024-02", 39_997, pytest.approx(30_000, rel=0.05)),
        ("Rice", "(all)", 20_000, pytest.approx(20_000, rel=0.05)),
        ("Rice", "2024-02", 20_000, pytest.approx(20_000, rel=0.05)),
    ]


def test_scatter_sample_is_full_size_unbiased_and_deterministic(spark, data_dir):
    records_df = tables.price_records(spark, data_dir)
    sample_pdf = dashboards.price_scatter_sample(records_df).toArrow().to_pandas()
    resampled_df = dashboards.price_scatter_sample(records_df.repartition(5))
    assert collect_sorted_tuples(resampled_df, "price_record_id") == [
        (n,) for n in sorted(sample_pdf.price_record_id)
    ]

    population_pdf = (
        enrichment.enrich(records_df).toArrow().to_pandas().set_index("price_record_id")
    )
    for flag, price_cap in ((0, np.inf), (1, 20_000)):
        stratum = population_pdf[population_pdf.anomaly_flag == flag]
        stratum_sample = sample_pdf[sample_pdf.anomaly_flag == flag]
        assert stratum_sample.price_record_id.nunique() == min(2_500, len(stratum))
        source_rows = stratum.loc[stratum_sample.price_record_id]
        assert np.allclose(
            stratum_sample.plot_x, source_rows.rolling_30d_avg.clip(upper=price_cap)
        )
        assert np.allclose(
            stratum_sample.plot_y, source_rows.modal_price.clip(upper=price_cap)
        )
        counts = Counter(stratum_sample.commodity)
        for commodity, proportion in stratum.commodity.value_counts(
            normalize=True
        ).items():
            assert counts[commodity] / len(stratum_sample) == pytest.approx(
                proportion, abs=0.06
            )


def test_only_anomalies_are_capped_in_the_scatter_sample(spark):
    sample_df = dashboards.price_scatter_sample(
        quotes(spark, price_overrides([30_000] * 9 + [130_000])), 2
    )
    assert collect_sorted_tuples(sample_df, "anomaly_flag", "plot_x", "plot_y") == [
        (0, 40_000, 30_000),
        (0, 40_000, 30_000),
        (1, 20_000, 20_000),
    ]


def test_row_numbers_are_contiguous_across_tasks_and_files(spark):
    df = spark.range(1_000).select((col("id") * 7 % 1_000).alias("value"))
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.files.maxRecordsPerFile", "60"),
    ):
        numbered_df = ranking.add_row_numbers(df, ["value"], "number", after=1 << 40)
    assert collect_sorted_tuples(numbered_df) == [
        ((1 << 40) + value + 1, value) for value in range(1_000)
    ]


def test_part_files_are_ordered_numerically_not_lexicographically(spark):
    file_names = [
        "part-99999-c1a-c999.csv",
        "part-99999-c1a-c1000.csv",
        "part-100000-c1a-c000.csv",
    ]
    file_rows = [
        {"id": n, "part_file": name, "part_row": 5} for n, name in enumerate(file_names)
    ]
    df = make_df(spark, file_rows, "id int, part_file string, part_row bigint")
    assert collect_sorted_tuples(
        ranking.add_row_numbers_from_part_files(df, "number")
    ) == [(1, 0), (2, 1), (3, 2)]
