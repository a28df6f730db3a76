"""Tests for the scalar column functions. The malformed strings are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from flatstar.functions import housing, months, numbers, text
from flatstar.functions.geo import distance_km


@pytest.fixture
def check(spark):
    """Assert that an expression over the column `x` maps each key of `cases` to its value."""

    def assert_cases(data_type, expression, cases):
        result_df = spark.createDataFrame(
            [(value,) for value in cases], f"x {data_type}"
        ).select("x", expression)
        assert dict(result_df.collect()) == cases

    return assert_cases


def test_number_parsing_accepts_only_ascii_decimals(check):
    valid_cases = {
        "1,5": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "-1e3": -1000.0,
        "+7": 7.0,
        "1e999": math.inf,
        "-INF": -math.inf,
    }
    invalid_cases = dict.fromkeys(
        ["1,234.5", "1.0d", "nan", "0x10", "1_000", "１２", "1e", ".", "", "5\n", None]
    )
    check(
        "string",
        numbers.point_number(numbers.with_decimal_point(F.col("x"))),
        valid_cases | invalid_cases,
    )


def test_integers_truncate_toward_zero_before_range_check(check):
    cases = {
        -0.5: 0,
        -1.0: None,
        3.9: 3,
        255.9: 255,
        256.0: None,
        1e30: None,
        None: None,
    }
    check("double", numbers.whole(F.col("x"), 0, 255), cases)


def test_stripping_removes_only_unicode_whitespace(check):
    trimmed_cases = {
        "\t a b\xa0": "a b",
        "a\u3000": "a",
        "\u2003ź": "ź",
        " \n": "",
        None: "",
    }
    unchanged_cases = {
        value: value for value in ["", "Łódź", "\x1ca", "\u200ba", "~", "\x7fa"]
    }
    check("string", text.stripped(F.col("x")), trimmed_cases | unchanged_cases)


def test_parses_full_and_three_letter_month_names_case_insensitively(check):
    valid_cases = {"January": 1, "DECEMBER": 12, "may": 5, "Sep": 9, "dec": 12}
    invalid_cases = dict.fromkeys(["Sept", " March", "13", "", "march,april", None])
    check("string", months.month_number("x"), valid_cases | invalid_cases)


def test_month_index_round_trips_for_any_year(check):
    index = months.month_index(F.col("x"), F.lit(12))
    check(
        "smallint",
        months.index_year_month(index + 1),
        {2022: 202301, 32767: 3276801, -2: -99},
    )


def test_areas_above_limit_are_rescaled_once(check):
    cases = {
        1500.0: 1500.0,
        1500.01: 15.0,
        4223.0: 42.23,
        4223.5: 42.24,
        999999.0: 9999.99,
        -5.0: -5.0,
        None: None,
    }
    check("double", housing.repaired_area(F.col("x")), cases)


def test_area_buckets_include_lower_bound(check):
    cases = {
        -1.0: "00-19",
        19.99: "00-19",
        20.0: "20-29",
        99.99: "90-99",
        100.0: "100+",
        None: None,
    }
    check("double", housing.area_category(housing.area_code(F.col("x"))), cases)


def test_room_count_buckets(check):
    check(
        "smallint",
        housing.rooms_category(F.col("x")),
        {0: "0", 3: "3", 4: "4+", 255: "4+"},
    )
    check(
        "string",
        housing.min_room_count(F.col("x")),
        {"4+": 4, "03": 3, "x": None, "": None, "-1": None},
    )


def test_case_folding_keeps_accents_and_accent_folding_removes_them(check):
    check(
        "string", text.caseless(F.col("x")), {"ŁÓDŹ": "łódź", "Krako\u0301w": "kraków"}
    )
    check(
        "string",
        text.fold_case_and_accents(F.col("x")),
        {"ŁÓDŹ": "lodz", "Krako\u0301w": "krakow"},
    )


def test_distance_across_antimeridian(spark):
    km = (
        spark.range(1)
        .select(distance_km(*map(F.lit, (179.5, 0.0, -179.5, 0.0))))
        .first()[0]
    )
    assert km == pytest.approx(6371 * math.pi / 180)
