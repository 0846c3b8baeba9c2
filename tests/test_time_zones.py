"""Landing dates and hourly windows are UTC whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courtside.functions import game_date, utc_date


def test_utc_date_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("SELECT TIMESTAMP '2024-01-01 23:30:00 UTC' AS ts")
        (row,) = df.select(utc_date("ts").alias("d")).collect()
        assert row["d"] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_game_date_reads_both_landed_forms(spark):
    df = spark.createDataFrame([("2024-01-05",), ("2024-01-05T00:00:00.000Z",), ("2024-02-30",), ("5 Jan",)], "d string")
    got = [r["g"] for r in df.select(game_date(F.col("d")).alias("g")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None]
