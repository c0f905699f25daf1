"""Column helpers: rounding, minutes, padding, row keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clinicflow.functions.columns import mean, minutes_between, pad_digits, percent, ratio, row_key


def test_minutes_round_half_away_from_zero_and_truncate_seconds(spark):
    t0 = dt.datetime(2024, 3, 10, 9, 0, 0)
    rows = [
        (t0, t0 + dt.timedelta(seconds=90)),          # 1.5 -> 2
        (t0, t0 + dt.timedelta(seconds=89, microseconds=999999)),  # 89 s -> 1
        (t0 + dt.timedelta(seconds=90), t0),          # -1.5 -> -2
        (t0, None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(minutes_between(F.col("a"), F.col("b"))).collect()]
    assert got == [2, 1, -2, None]


def test_minutes_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The clock moves forward on this night; zoneless values must not notice.
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert df.select(minutes_between(F.col("a"), F.col("b"))).first()[0] == 120
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_ratio_rounding_and_guards(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (5, 0), (1, 200)], "n bigint, d bigint")
    got = [tuple(r) for r in df.select(percent(F.col("n"), F.col("d")), ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [
        (Decimal("12.50"), Decimal("0.13")),
        (Decimal("66.67"), Decimal("0.67")),
        (Decimal("0.00"), Decimal("0.00")),
        (Decimal("0.50"), Decimal("0.01")),
    ]


def test_mean_is_null_over_no_rows(spark):
    df = spark.createDataFrame([(Decimal("10.05"), 2), (None, 0)], "s decimal(20,2), n bigint")
    assert [r[0] for r in df.select(mean(F.col("s"), F.col("n"))).collect()] == [Decimal("5.03"), None]


def test_pad_never_truncates(spark):
    df = spark.createDataFrame([(7,), (12345,)], "v bigint")
    assert [r[0] for r in df.select(pad_digits(F.col("v"), 4)).collect()] == ["0007", "12345"]


def test_row_key_prints_null_parts_empty(spark):
    df = spark.createDataFrame([(1, None, dt.date(2024, 1, 2))], "a bigint, b bigint, c date")
    assert df.select(row_key(F.col("a"), F.col("b"), F.col("c"))).first()[0] == "1||2024-01-02"
