import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyflow.functions.reports import count_report, time_report
from keyflow.plans import records

UTC = dt.timezone.utc


def _ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC)


@pytest.fixture(scope="module")
def timed(spark):
    rows = [("a", 1, _ts(0)), ("a", 2, _ts(4)), ("a", 3, _ts(10)), ("a", 4, _ts(20)), ("a", 5, _ts(30.001))]
    return spark.createDataFrame(rows, "key string, value long, ts timestamp")


def _windows(df, start="window_start", end="window_end", total="window_sum"):
    return sorted((r[start].timestamp(), r[end].timestamp(), r[total]) for r in df.collect())


# Records as key:value in arrival order.
ORDERED = "a:1 b:10 a:2 a:3 b:20 a:4 c:9 a:5 a:6 a:7".split()


@pytest.fixture(scope="module")
def ordered(spark):
    rows = [(k, int(v), i + 1) for i, (k, v) in enumerate(x.split(":") for x in ORDERED)]
    return spark.createDataFrame(rows, "key string, value long, seq long")


def test_reports(spark):
    df = spark.createDataFrame([("a", 3, _ts(0), _ts(10))], "key string, s long, a timestamp, b timestamp")
    line = df.select(time_report("key", "s", "a", "b")).first()[0]
    assert line == ("key:a value: 3| window_start :1970-01-01 00:00:00.000  "
                    "window_end :1970-01-01 00:00:10.000")
    line = df.select(count_report("key", F.lit(6))).first()[0]
    assert line == "key:a value: 6| maxTimeStamp :9223372036854775807,292278994-08-17 07:12:55.807"


def test_reports_ignore_session_zone(spark):
    df = spark.createDataFrame([("a", 3, _ts(0), _ts(10))], "key string, s long, a timestamp, b timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        line = df.select(time_report("key", "s", "a", "b")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert "window_start :1970-01-01 00:00:00.000" in line
