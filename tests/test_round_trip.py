"""Text written and read back under other settings, and report times in other zones."""

import datetime as dt
import glob

from keyflow.functions.reports import format_utc


def test_report_times_are_utc_in_any_zone(spark):
    times = [dt.datetime(2026, 11, 1, 6, 30, 0, 7000, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r[0] for r in df.select(format_utc("ts")).collect()] == ["2026-11-01 06:30:00.007", "2026-03-08 02:30:00.000"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
