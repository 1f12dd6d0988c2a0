"""Truth tables for the missing-value helpers, text helpers and summary levels.

The rules are checked with ANSI mode on and off.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tractwise.functions import missing as mv
from tractwise.functions import text as tx
from tractwise.functions.sumlevels import label_summary_level, sumlevel_labels

S = -666666666.0
NAN = float("nan")


def _eval(spark, rows, schema, expression):
    column = F.expr(expression) if isinstance(expression, str) else expression
    return [r[0] for r in spark.createDataFrame(rows, schema).select(column).collect()]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_cleaned(spark, ansi):
    rows = [(5.0,), (S,), (None,), (-444444444.0,), (-999999999.0,)]
    assert _eval(spark, rows, "x double", mv.cleaned("x")) == [5.0, None, None, -444444444.0, None]


def test_ratio(spark, ansi):
    rows = [(1.0, 4.0), (6.0, 4.0), (-1.0, 4.0), (1.0, 0.0), (1.0, -4.0), (1.0, None), (1.0, S), (S, 4.0), (None, 4.0)]
    assert _eval(spark, rows, "n double, d double", mv.ratio("n", "d")) == [0.25, 1.5, -0.25, None, None, None, None, None, None]


def test_summand(spark, ansi):
    rows = [(1.0,), (None,), (S,), (-1.0,)]
    assert _eval(spark, rows, "x double", mv.summand("x")) == [1.0, 0.0, 0.0, -1.0]


def test_clamped(spark, ansi):
    rows = [(-0.25,), (0.25,), (1.5,), (None,), (NAN,)]
    assert _eval(spark, rows, "x double", mv.clamped("x")) == [0.0, 0.25, 1.0, None, 1.0]


def test_complement_keeps_codes_in_the_subtraction(spark, ansi):
    rows = [(100.0, 25.0), (100.0, S), (100.0, None), (100.0, 125.0), (S, 25.0)]
    assert _eval(spark, rows, "t double, p double", mv.clamped(f"({mv.ratio('(t - p)', 't')})")) == [0.75, 1.0, None, 0.0, None]


def test_file_name_helpers(spark):
    rows = [("acsdt5y2023-b17001.dat",), ("sample-b22003.dat",), ("dir/x.y-c24010.txt",), ("CenPop2020_Mean_BG.txt",)]
    assert _eval(spark, rows, "f string", tx.table_id_from_name("f"))[:3] == ["B17001", "B22003", "C24010"]
    assert _eval(spark, rows, "f string", tx.level_from_name("f"))[3] == "bg"
    assert _eval(spark, rows, "f string", tx.vintage_from_stem_chars("f"))[3] == dt.date(2020, 12, 31)
    got = _eval(spark, [("list1_2023.xlsx",)], "f string", tx.vintage_from_stem_tail("f"))
    assert got == [dt.date(2023, 12, 31)]


def test_parse_number(spark, ansi):
    # Made-up estimate texts, including malformed ones.
    rows = [("12",), ("0.4412",), ("-666666666",), (None,), ("(X)",), ("1.0d",), (" 38.5 ",), ("",), ("1e3",)]
    got = _eval(spark, rows, "t string", tx.parse_number("t"))
    assert got == [12.0, 0.4412, -666666666.0, None, None, None, 38.5, None, 1000.0]
    bad = _eval(spark, rows, "t string", tx.is_bad_number("t"))
    assert bad == [False, False, False, False, True, True, False, True, False]


def test_build_fips_keeps_nulls(spark):
    rows = [("01", "001", "020100"), ("01", None, "020100")]
    got = _eval(spark, rows, "a string, b string, c string", tx.build_fips("a", "b", "c"))
    assert got == ["01001020100", None]


def test_second_token_and_count(spark):
    rows = [("ZCTA5 00601",), ("  ZCTA5   00602  ",)]
    assert _eval(spark, rows, "n string", tx.second_token("n")) == ["00601", "00602"]
    with pytest.raises(Exception):
        spark.createDataFrame([("ZCTA5",)], "n string").select(tx.second_token("n")).collect()
    assert _eval(spark, [("1200",)], "c string", tx.parse_count("c")) == [1200]
    with pytest.raises(Exception):
        spark.createDataFrame([("12x",)], "c string").select(tx.parse_count("c")).collect()


def test_missing_tokens(spark):
    rows = [("NA",), (" NA",), ("",), ("#N/A",), ("text",), (None,)]
    assert _eval(spark, rows, "t string", tx.null_missing_tokens("t")) == [None, " NA", None, None, "text", None]


def test_summary_level_labels(spark):
    labels = sumlevel_labels()
    assert len(labels) == 215
    assert labels["050"] == "State-County"
    assert labels["271"].endswith(" ")
    rows = [("050",), ("50",), ("999",), (None,), ("140",), ("860",)]
    got = _eval(spark, rows, "c string", label_summary_level("c"))
    assert got == [
        "State-County",
        "Unknown",
        "Unknown",
        "Unknown",
        "State-County-Census Tract",
        "5-digit ZIP Code Tabulation Area (ZCTA5)",
    ]


def test_url_decoded_file_name(spark, scratch):
    name = "c d+e.csv"
    path = f"{scratch}/{name}"
    with open(path, "w") as fh:
        fh.write("a\n1\n")
    got = spark.read.csv(path, header=True).select(tx.decoded_file_name()).first()[0]
    assert got == name


def test_nan_rate_clamps_to_one(spark):
    df = spark.createDataFrame([("NaN", "4")], "n string, d string")
    got = df.select(tx.parse_number("n").alias("n"), tx.parse_number("d").alias("d")).selectExpr(mv.clamped(f"({mv.ratio('n', 'd')})")).first()[0]
    assert got == 1.0


def test_lit_weights_are_doubles(spark):
    out = spark.range(1).selectExpr(mv.weighted([(0.3, "1D"), (0.7, "1D")])).first()[0]
    assert out == 0.3 + 0.7
