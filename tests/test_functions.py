import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabulark.functions.addresses import extract_city, is_street_address, extract_street
from tabulark.functions.aggregates import (
    pearson_correlation,
    population_stddev,
    sample_stddev,
    sample_skewness,
)
from tabulark.functions.dates import to_date_key, parse_iso_timestamp, to_utc_date
from tabulark.functions.distributions import f_test_p_value, t_test_p_value
from tabulark.functions.numeric import (
    log_with_floor,
    encode_label,
    log_or_zero,
    is_close,
    row_mean,
)
from tabulark.functions.randomness import seeded_uniform
from tabulark.functions.vectors import dot, squared_distance


@pytest.mark.parametrize(
    ("name", "accepted", "city", "street"),
    [
        ("Alfa-Beta, ul. Jana-Pawla", True, "Alfa-Beta", "ul. Jana"),
        ("Alfa, Bulwar 1", True, "Alfa", ""),
        (" Łąka ,  UL. Polna, 3 ", True, " Łąka ", "UL. Polna, 3 "),
        ("İİ, ul. " + "ż" * 200, True, "İİ", "ul. " + "ż" * 95),
        ("ul. Polna, Alfa", False, "ul. Polna", "ul. Polna, Alfa"),
        ("prague, ul. Polna", False, "prague", "ul. Polna"),
        (None, None, None, None),
    ],
)
def test_parses_station_names(table, name, accepted, city, street):
    parsed_df = table("name string", [name]).select(
        is_street_address("name"), extract_city("name"), extract_street("name")
    )
    assert tuple(parsed_df.first()) == (accepted, city, street)


@pytest.mark.parametrize(
    ("text", "day"),
    [
        ("2024-03-02T23:59:59.999999Z", date(2024, 3, 2)),
        ("2024-03-02T23:30:00-01:00", date(2024, 3, 3)),
        ("2024-03-02T00:30:00.5+0200", date(2024, 3, 1)),
        ("2024-03-02T00:00:01", date(2024, 3, 2)),
        ("2024-03-02T00:30+01", date(2024, 3, 1)),
        ("1969-12-31T23:59:59.5Z", date(1969, 12, 31)),
        ("2024-02-30T10:00:00Z", None),
        ("2024-03-02", date(2024, 3, 2)),
        ("2024", None),
        (None, None),
    ],
)
def test_converts_iso_timestamp_to_utc_date(table, text, day):
    assert (
        table("text string", [text])
        .select(to_utc_date(parse_iso_timestamp(col("text"))))
        .first()[0]
        == day
    )


def test_to_date_key_returns_yyyymmdd_integer(table):
    assert (
        table("day date", [date(2025, 2, 3)]).select(to_date_key("day")).first()[0]
        == 20250203
    )


def test_log_functions_differ_on_zero_and_negative_inputs(table):
    df = table("x double", [0.0], [-1.0], [math.e], [None])
    actual = df.select(
        log_or_zero(col("x")), log_with_floor(col("x"), math.exp(-20))
    ).collect()
    assert [tuple(row) for row in actual] == [
        (0.0, -20.0),
        (None, -20.0),
        (1.0, 1.0),
        (None, None),
    ]


def test_row_mean_and_is_close_handle_nulls(table):
    df = table(
        "a double, b double", [1.0, 3.0], [2.0, 2.0 + 1e-12], [None, 4.0], [None, None]
    )
    actual = df.select(
        F.round(row_mean([df.a, df.b]), 6), is_close(df.a, df.b, 1e-9)
    ).collect()
    assert [tuple(row) for row in actual] == [
        (2.0, False),
        (2.0, True),
        (4.0, False),
        (None, True),
    ]


def test_encode_label_requires_exact_match(table):
    df = table("name string", ["GALAXY"], ["QSO"], ["qso"], ["QSO "], [None])
    codes = df.select(encode_label(df.name, ["GALAXY", "QSO"], other=2)).collect()
    assert [code for (code,) in codes] == [0, 1, 2, 2, 2]


def test_vector_functions_handle_negative_and_tiny_values(table):
    result_df = table("a double, b int", [1.0, 2]).select(
        dot("ab", [-3.0, 1e-30]), squared_distance("ab", [-1.0, 4.0])
    )
    assert tuple(result_df.first()) == (-3.0, 8.0)


def test_seeded_uniform_samples_are_uniform_and_uncorrelated(spark):
    samples_df = spark.range(40_000).select(
        seeded_uniform("a", 1, "id"),
        seeded_uniform("a", 2, "id"),
        seeded_uniform("b", 1, "id"),
        "id",
    )
    matrix = np.array(samples_df.collect())
    assert np.abs(np.sort(matrix[:, 0]) - np.linspace(0, 1, len(matrix))).max() < 0.01
    assert np.abs(np.corrcoef(matrix.T) - np.eye(4)).max() < 0.02


def test_moments_of_constant_column_have_no_rounding_error(spark):
    x, y = lit(0.1) + col("id") * 0, col("id")
    result_df = spark.range(0, 1001, 1, 7).agg(
        sample_stddev(x),
        population_stddev(x),
        sample_skewness(x),
        pearson_correlation(x, y),
    )
    assert tuple(result_df.first()) == (0.0, 0.0, 0.0, None)


def test_skewness_is_bias_adjusted_and_requires_three_values(table):
    df = table("x double", [1.0], [2.0], [3.0], [10.0], [None])
    assert df.agg(sample_skewness(df.x)).first()[0] == pytest.approx(1.763632614803888)
    assert df.filter("x < 3").agg(sample_skewness(df.x)).first()[0] is None


def test_correlation_is_null_when_column_is_constant_over_complete_pairs(table):
    df = table("x double, y double", [1.0, 5.0], [1.0, 6.0], [9.0, None])
    assert df.agg(pearson_correlation(df.x, df.y)).first()[0] is None


@pytest.mark.parametrize("t", [1e-6, 0.3, 1.0, 2.5, 40.0])
def test_p_values_match_closed_forms(t):
    assert t_test_p_value(t, 1) == pytest.approx(
        2 / math.pi * math.atan(1 / t), rel=1e-11
    )
    assert t_test_p_value(-t, 2) == pytest.approx(
        1 - t / math.sqrt(2 + t * t), rel=1e-11
    )
    assert f_test_p_value(t, 2, 30) == pytest.approx((1 + t / 15) ** -15, rel=1e-11)


def test_p_values_converge_to_normal_and_handle_extreme_statistics():
    assert t_test_p_value(1.7, 1e7) == pytest.approx(
        math.erfc(1.7 / math.sqrt(2)), rel=1e-5
    )
    assert t_test_p_value(6.0, 1e8) == pytest.approx(
        math.erfc(6.0 / math.sqrt(2)), rel=1e-4
    )
    assert (
        t_test_p_value(0.0, 5),
        t_test_p_value(30.0, 1e5),
        f_test_p_value(math.inf, 1, 5),
    ) == (1.0, 0.0, 0.0)
