"""Printing numbers as text and the other scalar expressions, on edge values."""

import math

import pytest
from pyspark.sql import types as T

from formshift.functions.values import number_text, value_text, zero_pad

CASES = [
    (3.0, "3"),
    (-0.0, "0"),
    (2.5, "2.5"),
    (-3.25, "-3.25"),
    (0.1, "0.1"),
    (12345678.5, "12345678.5"),
    (1e-5, "0.00001"),
    (1e-13, "0"),
    (100.0000000000001, "100"),
    (9.2e18, "9200000000000000000"),
    (1e30, "1.0E30"),
]


@pytest.fixture(scope="module")
def numbers(spark):
    rows = [(v,) for v, _ in CASES] + [(math.nan,), (math.inf,), (-math.inf,), (None,)]
    return spark.createDataFrame(rows, "x double")


def test_number_text(numbers):
    got = [r[0] for r in numbers.selectExpr(f"{number_text('x', T.DoubleType())} AS t").collect()]
    assert got == [t for _, t in CASES] + ["NaN", "Infinity", "-Infinity", None]


def test_value_text_makes_nonfinite_values_null(numbers):
    got = [r[0] for r in numbers.selectExpr(f"{value_text('x', T.DoubleType())} AS t").collect()]
    assert got == [t for _, t in CASES] + [None, None, None, None]


def test_zero_pad(spark):
    df = spark.createDataFrame([(v,) for v in (40.0, 2.5, 3.5, -5.0, 1234.0, math.nan, None)], "x double")
    got = [r[0] for r in df.selectExpr(f"{zero_pad('x')} AS t").collect()]
    assert got == ["040", "002", "004", "-05", "1234", None, None]


@pytest.mark.parametrize(
    "formula,ok",
    [
        ("PDYR – BIRTHYR", True),
        ("(A - B) / 2", True),
        ("-A + 3.5", True),
        ("A -- B", True),
        ("PDYR (BIRTHYR)", False),
        ("2PDYR", False),
        ("abs(A)", False),
        ("A /* x */", False),
        ("(A - B", False),
        ("A - B)", False),
        ("A B", False),
        ("", False),
        ("A; DROP", False),
    ],
)
def test_formulas_admit_only_arithmetic(spark, formula, ok):
    from formshift.operators.recode import formula_sql

    sql = formula_sql(formula)
    assert (sql is not None) == ok
    if ok:
        # Every admitted formula parses and evaluates over numeric columns.
        df = spark.createDataFrame([(10.0, 4.0, 2000.0, 1950.0)], "a double, b double, pdyr double, birthyr double")
        assert df.selectExpr(f"{sql} AS v").count() == 1
        assert "--" not in sql


def test_field_differs(spark):
    from pyspark.sql import functions as F

    from formshift.functions.compare import field_differs

    rows = [("a", "a"), (None, ""), ("a", "A"), ("x", "[current-instance]='1'"), ("@HIDDEN x", "y"), (None, "z")]
    df = spark.createDataFrame(rows, "a string, b string")
    plain = [r[0] for r in df.select(field_differs(F.col("a"), F.col("b"))).collect()]
    assert plain == [False, False, True, False, True, True]
    tagged = [r[0] for r in df.select(field_differs(F.col("a"), F.col("b"), None, r"^@HIDDEN")).collect()]
    assert tagged == [False, False, True, True, False, True]
