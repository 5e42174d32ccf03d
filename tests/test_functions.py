"""Lenient parsers and normalisers on small hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larder.functions import (
    date_text,
    flag_bool,
    flag_int,
    instant_date,
    instant_text,
    int_text,
    number_text,
    percentage,
    title_case,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_number_text(spark):
    got = one_col(spark, [" 12 ", "-3.5", "40.00", "12.5", "40", "bad", "", None, "1e3", "5d", "Infinity", "1,000", "12\n"], number_text)
    assert got == [12.0, -3.5, 40.0, 12.5, 40.0, None, None, None, None, None, None, None, None]


def test_int_text(spark):
    got = one_col(spark, ["18", "18.0", " 7 ", "18.5", "0", "-2", "abc", None, "99999999999"], int_text)
    assert got == [18, 18, 7, None, 0, -2, None, None, None]


def test_flags(spark):
    values = ["True", "true", "1", "False", "false", "0", "TRUE", "yes", None]
    assert one_col(spark, values, flag_bool) == [True, True, True, False, False, False, None, None, None]
    assert one_col(spark, values, flag_int) == [1, 1, 1, 0, 0, 0, None, None, None]


def test_date_text(spark):
    got = one_col(spark, ["2024-02-29", "2020-02-31", "2024/02/03", "2024-2-3", " 2024-02-03", None], date_text)
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_instants_are_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-01-02T23:15:00",), ("2024-01-02 24:00:00",), ("x",)], "v string")
        got = df.select(F.unix_micros(instant_text("v")), instant_date("v")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)

    def micros(*parts):
        return int(dt.datetime(*parts, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000

    assert [tuple(r) for r in got] == [
        (micros(2024, 3, 10, 2, 30), dt.date(2024, 3, 10)),
        (micros(2024, 1, 2, 23, 15), dt.date(2024, 1, 2)),
        (None, None),
        (None, None),
    ]


def test_title_case(spark):
    got = one_col(spark, ["nEW dELHI-east", "kestrel-bay", "a_b c", None], title_case)
    assert got == ["New Delhi-east", "Kestrel-bay", "A_b C", None]


def test_percentage_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 32), (2, 4), (0, 0), (None, 5), (1, 3)], "p long, w long")
    got = [r[0] for r in df.select(percentage("p", "w")).collect()]
    assert got == [3.13, 50.0, None, None, 33.33]


def test_unknown_transform_is_skipped(spark):
    from larder.operators.transforms import apply_transforms

    df = spark.createDataFrame([(1,)], "a int")
    out = apply_transforms(df, ["double", "missing", "double"], {"double": lambda d: d.withColumn("a", F.col("a") * 2)})
    assert out.collect()[0].a == 4
