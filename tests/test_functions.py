"""Tests for column expressions against hand-computed values. The malformed codes and dates are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from seedline.functions.dates import infer_year, parse_date
from seedline.functions.distributions import (
    binomial_tail,
    chi_square_tail,
    clopper_pearson_interval,
)
from seedline.functions.rates import log_loss, threshold_prediction
from seedline.functions.seeds import (
    is_upset,
    is_valid_seed_code,
    seed_index,
    seed_number,
)
from seedline.functions.text import fold_case_and_accents, parse_strict_integer
from seedline.sources.tables import create_local_df


def evaluate_column(spark, column, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return dict(
        zip(
            inputs,
            create_local_df(spark, rows, schema)
            .select(column)
            .toArrow()[0]
            .to_pylist(),
            strict=True,
        )
    )


def test_seed_number_parses_two_digits_after_region(spark):
    cases = {
        "W01": 1,
        "Y16a": 16,
        "x17": 17,
        "Wxx": None,
        " W01": None,
        "W1": None,
        "W+1": None,
        None: None,
    }
    assert evaluate_column(spark, seed_number("x"), "x string", cases) == cases


def test_seed_code_validation_requires_full_match(spark):
    cases = {
        "W01": True,
        "Z16b": True,
        "W00": False,
        "W17": False,
        "w01": False,
        "W01\n": False,
        "W01c": False,
    }
    assert evaluate_column(spark, is_valid_seed_code("x"), "x string", cases) == cases


def test_seed_index_is_zero_based_and_null_when_out_of_range(spark):
    cases = {1: 0, 2: 1, 11: 10, 0: None, 17: None, -(2**31): None}
    assert evaluate_column(spark, seed_index("x"), "x int", cases) == cases


def test_upset_requires_seed_gap_of_at_least_three(spark):
    cases = {
        (10, 7): True,
        (10, 8): False,
        (1, 16): False,
        (None, 1): None,
        (2**31 - 1, -5): True,
    }
    assert evaluate_column(spark, is_upset("w", "l"), "w int, l int", cases) == cases


def test_parse_date_accepts_only_valid_month_day_year_dates(spark):
    cases = {
        "3/14/1985": date(1985, 3, 14),
        "03/04/1985": date(1985, 3, 4),
        "2/29/2000": date(2000, 2, 29),
    }
    cases |= dict.fromkeys(
        [
            "2/29/1900",
            "13/40/1985",
            "3/14/85",
            "1985-03-14",
            "3/14/1985 ",
            "1/1/0000",
            "",
            None,
        ]
    )
    assert evaluate_column(spark, parse_date("x"), "x string", cases) == cases


def test_infer_year_handles_invalid_dates_and_other_formats(spark):
    cases = {
        "2/30/1985": 1985,
        "2009-03-07": 2009,
        "3/7/86": 1986,
        "03/05/09": 2009,
        "unknown": None,
        "12345": None,
    }
    assert evaluate_column(spark, infer_year("x"), "x string", cases) == cases


def test_parse_strict_integer_rejects_malformed_and_overflowing_values(spark):
    cases = {"-7": -7, "007": 7, "2147483647": 2**31 - 1} | dict.fromkeys(
        ["2147483648", "+7", " 7", "7\n", "7.0", "-"]
    )
    assert (
        evaluate_column(spark, parse_strict_integer("x", "int"), "x string", cases)
        == cases
    )


def test_folding_normalizes_case_accents_and_whitespace(spark):
    cases = {
        " RÍO  Claro\u00a0": "rio claro",
        "Ri\u0301o Claro": "rio claro",
        "学院 St": "学院 st",
        None: None,
    }
    assert (
        evaluate_column(spark, fold_case_and_accents("x"), "x string", cases) == cases
    )


def test_probability_at_threshold_predicts_zero(spark):
    cases = {0.5: 0, 0.500001: 1, None: None}
    assert evaluate_column(spark, threshold_prediction("x"), "x double", cases) == cases


def test_log_loss_clips_probability_and_propagates_null(spark):
    cases = {
        (1, 0.0): pytest.approx(-math.log(1e-7)),
        (0, 0.25): pytest.approx(-math.log(0.75)),
        (1, None): None,
    }
    assert evaluate_column(spark, log_loss("y", "p"), "y int, p double", cases) == cases


def test_binomial_tail_matches_pmf_sum(spark):
    cases = {
        (k, n, p): sum(
            math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1)
        )
        for k, n in ((0, 1), (1, 1), (5, 8), (300, 400))
        for p in (0.0, 0.2, 0.7, 1.0)
    }
    tails = evaluate_column(
        spark, binomial_tail(*map(F.col, "knp")), "k int, n int, p double", cases
    )
    assert tails == pytest.approx(cases, rel=1e-9, abs=0)


def test_chi_square_tail_matches_closed_forms(spark):
    cases = {
        (3.0, 1): math.erfc(math.sqrt(1.5)),
        (3.0, 2): math.exp(-1.5),
        (0.0, 7): 1.0,
        (1.0, 0): None,
    }
    assert evaluate_column(
        spark, chi_square_tail(F.col("x"), F.col("k")), "x double, k int", cases
    ) == pytest.approx(cases)


def test_clopper_pearson_interval_handles_boundaries_and_large_samples(spark):
    half_width = 1.959964 * math.sqrt(0.7 * 0.3 / 10**10)
    cases = {
        (0, 10): [0, 1 - 0.025**0.1],
        (10, 10): [0.025**0.1, 1],
        (7 * 10**9, 10**10): [0.7 - half_width, 0.7 + half_width],
    }
    intervals = evaluate_column(
        spark,
        F.array(*clopper_pearson_interval(F.col("k"), F.col("n"))),
        "k bigint, n bigint",
        cases,
    )
    assert intervals == {
        case: pytest.approx(bounds, abs=1e-9) for case, bounds in cases.items()
    }
