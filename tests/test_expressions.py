"""Tests for column expressions on edge-case values."""

import random
import statistics
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from quintal.functions import averages, calendar, parsing, text
from tests.support import evaluate, make_df


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
):
    assert (
        dict(
            zip(cases, evaluate(spark, expression, list(cases), data_type), strict=True)
        )
        == cases
    )


def test_place_names_are_title_cased(spark):
    assert_expression_results(
        spark,
        text.place_name,
        {
            "d'kel(VEG) 2nd": "D'Kel(Veg) 2Nd",
            "\u00a0 north\t\tyard \u2003": "North Yard",
            "ŚRĪ nagar हाट": "Śrī Nagar हाट",
            "McRae": "Mcrae",
            "Tidy Name (B)": "Tidy Name (B)",
            "Two  Spaces": "Two Spaces",
            " Padded": "Padded",
            "Padded ": "Padded",
            "Ends In Break\n": "Ends In Break",
            " \t\u00a0": None,
            "": None,
            None: None,
        },
    )


def test_name_normalization_matches_python_on_random_text(spark):
    rng = random.Random(1)
    alphabet = "aAbZzéÉśßǆ  \t\n\u00a0\u3000'(-2&_[हा"
    names = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3_000)]
    title_cased = [" ".join(name.split()).title() or None for name in names]
    assert evaluate(spark, text.place_name, names) == title_cased
    assert evaluate(spark, text.trimmed, names) == [
        name.strip() or None for name in names
    ]


def test_snake_case(spark):
    assert_expression_results(
        spark,
        text.snake_case,
        {" (Max)  Price:": "max_price", "Größe": "gr_e", "--": ""},
    )


def test_empty_alias_mapping_is_a_no_op(spark):
    assert_expression_results(
        spark, lambda name: text.apply_aliases(name, {}), {"Goa": "Goa", None: None}
    )


def test_parse_price_accepts_only_finite_decimals(spark):
    valid_cases = {
        "1200": 1200.0,
        " 10.5\t": 10.5,
        "-3": -3.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1.2e3": 1200.0,
    }
    invalid_inputs = [
        "1,250",
        "12d",
        "900f",
        "NaN",
        "inf",
        "1e999",
        "9" * 400,
        "0x1p3",
        "१२",
        "5\n",
    ]
    assert_expression_results(
        spark,
        parsing.parse_price,
        valid_cases | dict.fromkeys([*invalid_inputs, ".", "", None]),
    )


def test_parse_date_accepts_all_supported_formats(spark):
    june_25_inputs = [
        "2024-06-25",
        "2024/6/25",
        " 2024-6-25\t",
        "2024-06-25 23:59:59",
        "2024/06/25T00:00:00",
        "20240625",
        "25 Jun 2024",
        "25-JUN-2024",
        "6/25/2024",
        "25/06/2024",
    ]
    edge_cases = {
        "05/06/2024": date(2024, 5, 6),
        "29/2/2024": date(2024, 2, 29),
        "1678-01-01": date(1678, 1, 1),
        "2261-12-31": date(2261, 12, 31),
    }
    assert_expression_results(
        spark,
        parsing.parse_date,
        dict.fromkeys(june_25_inputs, date(2024, 6, 25)) | edge_cases,
    )


def test_invalid_dates_and_unsupported_formats_parse_to_null(spark):
    assert_expression_results(
        spark,
        parsing.parse_date,
        dict.fromkeys(
            [
                "2023-02-29",
                "31/04/2024",
                "13/13/2024",
                "0/5/2024",
                "0000-00-00",
                "1677-12-31",
                "2262-01-01",
                "2024-06-25 24:00:00",
                "2024-06-25 10:00",
                "25 June 2024",
                "25 Jux 2024",
                "25-06-2024",
                "6/25/24",
                "2024-06",
                "2024",
                "2024-06-25\n",
                "pending",
                "",
                None,
            ]
        ),
    )


def test_day_first_dates_never_fall_back_to_month_first(spark):
    cases = {
        "05/06/2024": date(2024, 6, 5),
        "06/25/2024": None,
        "2024/05/06": date(2024, 5, 6),
    }
    assert_expression_results(
        spark, lambda value: parsing.parse_date(value, day_first=True), cases
    )


def test_only_one_complete_json_object_is_accepted(spark):
    valid = ["{}", ' {"records": 5}\n', '{"a": [1, {"b": "}"}], "a": null}']
    # Synthetic malformed API responses.
    malformed = [
        '{"a": 1',
        '{"records": [{"a": 1}',
        '{"records": [{"a": 1}]',
        '{"a": "cut',
        '{"a": 1} tail',
        '{"a": 1},{"b": 2}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        "[{}]",
        "null",
        "<html>",
        "",
        None,
    ]
    malformed += [
        '{"records":[]},{"end_of_text":true}',
        '{},{"end_of_text":true}] and more',
    ]
    assert_expression_results(
        spark,
        parsing.is_json_object,
        dict.fromkeys(valid, True) | dict.fromkeys(malformed, False),
    )


def test_every_month_maps_to_a_season(spark):
    seasons = evaluate(
        spark, calendar.season, [date(2024, m, 15) for m in range(1, 13)], "date"
    )
    assert seasons == ["Rabi"] * 3 + ["Zaid"] * 3 + ["Kharif"] * 4 + ["Rabi"] * 2


def test_equal_means_are_bitwise_identical(spark):
    groups = {
        "one": [0.2],
        "three": [0.2] * 3,
        "up": [0.1, 0.2, 0.3],
        "down": [0.3, 0.2, 0.1],
    }
    rows = [
        {"name": name, "price": price}
        for name, prices in groups.items()
        for price in prices
    ]
    prices = make_df(spark, rows, "name string, price double")
    means_df = prices.groupBy("name").agg(averages.mean_price("price"))
    assert {mean for _, mean in means_df.collect()} == {0.2}


def test_mean_price_keeps_sub_paisa_precision_and_ignores_nulls(spark):
    prices_df = make_df(
        spark, [{"price": p} for p in (1e-7, 3e-7, None)], "price double"
    )
    assert prices_df.select(averages.mean_price("price")).first()[0] == pytest.approx(
        2e-7, rel=1e-12
    )


def test_constant_prices_have_zero_stddev_across_partitions(spark):
    prices_df = spark.range(0, 1000, numPartitions=7).select(
        lit(1234.1).alias("modal_price")
    )
    assert prices_df.select(
        averages.sample_stddev(), averages.volatility_index()
    ).first() == (0, 0)


def test_weighted_sum_squared_deviations_is_numerically_stable(spark):
    value_counts = {1e6 + 0.01: 3, 1e6 + 0.02: 1, 1e6 + 0.05: 7}
    df = make_df(
        spark, [{"x": x, "n": n} for x, n in value_counts.items()], "x double, n bigint"
    )
    values = [x for x, n in value_counts.items() for _ in range(n)]
    sum_of_squares = df.select(
        averages.weighted_sum_squared_deviations(col("x"), col("n"))
    ).first()[0]
    assert sum_of_squares == pytest.approx(
        statistics.pvariance(values) * len(values), rel=1e-6
    )
