import pytest
import datetime as dt

from pyspark.sql import functions as F

from rowforge.functions import (
    days_before,
    hex_to_long_text,
    lenient_double,
    line_total,
    month_first_timestamp,
    percent_value,
    register_functions,
    strip_percent,
    whole_number,
)


def test_whole_number_and_line_total(spark):
    rows = [("3", "2.55"), (" 6", "1.43"), ("", "1"), ("?", "1"), ("twelve", "1"), ("1O", "1"),
            ("-2", "-5.00"), ("4", "1,25"), ("4", "N/A"), ("4", "£2.10"), ("4", "-"), (None, "1"),
            ("2", None), ("+7", "2."), ("99999999999999999999", "1")]
    df = spark.createDataFrame(rows, "q string, p string")
    got = df.select(whole_number("q").alias("n"), line_total("q", "p").alias("t")).collect()
    assert [r.n for r in got] == [3, 6, None, None, None, None, -2, 4, 4, 4, 4, None, 2, 7, None]
    assert [r.t for r in got] == [7.65, 8.58, None, None, None, None, 10.0, None, None, None,
                                  None, None, None, 14.0, 1e20]


def test_month_first_timestamp(spark):
    rows = ["1/3/2022 7:28", "12/31/2023 23:59", "2/30/2023 1:00", "2022-01-03 07:28",
            "13/1/2022 1:00", "", None, "1/3/22 7:28", "1/3/2022 24:00", " 1/3/2022 7:28"]
    df = spark.createDataFrame([(r,) for r in rows], "d string")
    got = [r.ts for r in df.select(month_first_timestamp("d").alias("ts")).collect()]
    assert got[0] == dt.datetime(2022, 1, 3, 7, 28)
    assert got[1] == dt.datetime(2023, 12, 31, 23, 59)
    assert got[2:] == [None] * 8
    days = df.select(days_before(month_first_timestamp("d"), "2024-07-01").alias("x")).first().x
    assert days == (dt.date(2024, 7, 1) - dt.date(2022, 1, 3)).days


def test_hex_to_long(spark):
    cases = {"0084B4": "33972", "000000": "0", "+ff": "255", "-ff": "-255", "0084b4": "33972",
             " FFF ": "4095", None: "-1", "": "-1", "12G4": "-1", "1.10E+17": "-1",
             "8000000000000000": "-1", "7FFFFFFFFFFFFFFF": "9223372036854775807",
             "-8000000000000000": "-9223372036854775808", "-0": "0", "+-1": "-1"}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r.c: r.h for r in df.select("c", hex_to_long_text("c").alias("h")).collect()}
    assert got == cases


def test_percent_and_lenient(spark):
    rows = [" 10.65%", "7.5 %", "13.08", "%", "", None, "abc%", " 44.1%"]
    df = spark.createDataFrame([(r,) for r in rows], "p string")
    got = df.select(strip_percent("p").alias("s"), percent_value("p").alias("v")).collect()
    assert [r.s for r in got] == [" 10.65", "7.5 ", "13.08", "", "", None, "abc", " 44.1"]
    assert [r.v for r in got] == [10.65, 7.5, 13.08, None, None, None, None, 44.1]
    junk = spark.createDataFrame([(x,) for x in ["NA", "Null", "?", "", "xx", "NaN", "1d", " 12.5 ", "1e3"]], "v string")
    assert [r.v for r in junk.select(lenient_double("v").alias("v")).collect()] == [
        None, None, None, None, None, None, None, 12.5, 1000.0]


def test_sql_named_functions(spark):
    names = register_functions(spark)
    assert names == ["hex_to_long", "strip_percent"]
    row = spark.sql("SELECT hex_to_long('0084B4') AS h, hex_to_long(NULL) AS n, "
                    "strip_percent(' 10.65%') AS p").first()
    assert (row.h, row.n, row.p) == ("33972", "-1", " 10.65")
    assert F is not None


def test_cleaning_operators(spark):
    from rowforge.operators.cleaning import cast_all_double, cast_lenient, drop_missing, drop_sentinels, keep_values

    df = spark.createDataFrame(
        [(1, "male", " 12.5", "0084B4"), (2, "Male", "NA", "000000"), (3, None, "7", None), (4, "female", "", "-1")],
        "id bigint, g string, x string, c string",
    )
    assert [r.x for r in cast_lenient(df, ["x"]).orderBy("id").collect()] == [12.5, None, 7.0, None]
    assert [r.id for r in keep_values(df, "g", ["male", "female"]).orderBy("id").collect()] == [1, 4]
    assert [r.id for r in drop_sentinels(df, ["c"]).collect()] == [1, 2]
    assert [r.id for r in drop_missing(cast_lenient(df, ["x"])).collect()] == [1]
    wide = cast_all_double(df.select("id", "x"), keep=["id"])
    assert wide.columns == ["id", "x_final"]
    assert sorted(r.x_final for r in wide.collect() if r.x_final is not None) == [7.0, 12.5]


def test_line_totals_of_unusual_numbers(spark):
    from pyspark.sql import functions as F

    from rowforge.functions.parsing import hex_to_long_text, line_total

    rows = [("1.5", "2.00", 3.0), ("1000000", "0.0000004", 0.4), ("9" * 30, "9" * 30, 1e60), ("5\n", "1", None),
            ("17", "2.55", 43.35), (None, "1", None), ("2", "1,25", None)]
    found = spark.createDataFrame(rows, "q string, p string, want double").select("want", line_total("q", "p").alias("got"))
    for want, got in found.collect():
        assert got == pytest.approx(want) if want is not None else got is None
    assert spark.createDataFrame([("FF\n",)], "c string").select(hex_to_long_text("c")).first()[0] == "-1"
