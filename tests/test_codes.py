"""Scalar rules: code keys, code-spec expansion, rounding, text helpers."""

import math

from pyspark.sql import functions as F

from wavelore.functions.codes import code_key, expand_code_spec
from wavelore.functions.stats import rounded_percent
from wavelore.functions.text import lenient_int, strip_ws


def test_code_key_numbers(spark):
    rows = [(2.9,), (-2.9,), (float("nan"),), (None,), (1.0,), (88.0,), (-0.5,)]
    df = spark.createDataFrame(rows, "x double")
    got = [r[0] for r in df.select(code_key("x")).collect()]
    assert got == ["2", "-2", "BLANK", "BLANK", "1", "88", "0"]


def test_code_key_text(spark):
    rows = [("01",), ("007",), ("abc",), ("   ",), (None,), (" 12 ",), ("2.9",)]
    df = spark.createDataFrame(rows, "x string")
    got = [r[0] for r in df.select(code_key("x", is_text=True)).collect()]
    assert got == ["1", "7", "BLANK", "BLANK", "BLANK", "12", "2"]


def _expand(spark, specs):
    df = spark.createDataFrame([(s,) for s in specs], "spec string")
    return [r[0] for r in df.select(expand_code_spec(F.col("spec"))).collect()]


def test_expand_short_ranges(spark):
    got = _expand(spark, ["1-3", "1-21", "-2--1", "01-03", "18 - 20"])
    assert got[0] == ["1", "2", "3"]
    assert got[1] == [str(i) for i in range(1, 22)]
    assert got[2] == ["-2", "-1"]
    assert got[3] == ["1", "2", "3"]
    assert got[4] == ["18", "19", "20"]


def test_expand_long_and_degenerate_ranges_stay_one_key(spark):
    got = _expand(spark, ["1-22", "5-5", "9-3", "65  - 99", "100-200"])
    assert got == [["1-22"], ["5-5"], ["9-3"], ["65  - 99"], ["100-200"]]


def test_expand_lists_quotes_other(spark):
    got = _expand(spark, ["1,2,3", "7, 77", "'01'", '"A"', "OTHER", "'1,2'", "5"])
    assert got == [["1", "2", "3"], ["7", "77"], ["01"], ["A"], ["OTHER"], ["1,2"], ["5"]]


def test_no_spec_yields_more_than_21_keys(spark):
    specs = [f"{lo}-{lo + span}" for lo in (-5, 0, 7) for span in range(0, 40)]
    for keys in _expand(spark, specs):
        assert len(keys) <= 21


def test_rounded_percent_half_up(spark):
    # 57/200 = 28.5% exactly; 1/3 = 33.33%; 2/3 = 66.67%; 1/8 = 12.5%
    rows = [(57, 200), (1, 3), (2, 3), (1, 8), (0, 5), (1, 0)]
    df = spark.createDataFrame(rows, "h long, n long")
    got = [r[0] for r in df.select(rounded_percent(F.col("h"), F.col("n"))).collect()]
    assert got == [28.5, 33.3, 66.7, 12.5, 0.0, None]


def test_rounded_percent_matches_exact_fraction(spark):
    cases = [(h, n) for n in range(1, 60) for h in range(0, n + 1)]
    df = spark.createDataFrame(cases, "h long, n long")
    got = [r[0] for r in df.select(rounded_percent(F.col("h"), F.col("n"))).collect()]
    for (h, n), value in zip(cases, got):
        expected = math.floor((2000 * h + n) / (2 * n)) / 10
        assert value == expected


def test_strip_and_lenient_int(spark):
    rows = [("  1,234 ",), ("N/A",), ("",), ("\t12\n",), ("1.5",), ("+7",)]
    df = spark.createDataFrame(rows, "s string")
    got = [tuple(r) for r in df.select(strip_ws(F.col("s")), lenient_int(F.col("s"))).collect()]
    assert got == [("1,234", 1234), ("N/A", None), ("", None), ("12", 12), ("1.5", None), ("+7", 7)]
