"""Report lines for window results and console renderings of pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rendering of window bounds: millisecond precision, always in UTC.
# A count window has no time bounds; its report carries the largest 64-bit
# value (Long.MAX_VALUE) and that value rendered as a UTC date, as text.
COUNT_WINDOW_SENTINEL = "9223372036854775807,292278994-08-17 07:12:55.807"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_utc(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` of a timestamp in UTC, whatever the session zone."""
    micros = F.unix_micros(_col(ts).cast("timestamp"))
    # Plain wall-clock arithmetic: formatting functions would go through the session zone and its clock changes.
    wall = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(secs=(micros / 1_000_000).cast("decimal(18,6)"))
    millis = F.pmod(F.floor(micros / 1000), F.lit(1000)).cast("string")
    return F.concat(F.substring(wall.cast("string"), 1, 19), F.lit("."), F.lpad(millis, 3, "0"))


def time_report(key: Column | str, total: Column | str,
                start: Column | str, end: Column | str) -> Column:
    """``key:<key> value: <sum>| window_start :<start>  window_end :<end>``."""
    return F.concat(F.lit("key:"), _col(key), F.lit(" value: "), _col(total).cast("string"),
                    F.lit("| window_start :"), format_utc(start),
                    F.lit("  window_end :"), format_utc(end))


def count_report(key: Column | str, total: Column | str) -> Column:
    """``key:<key> value: <sum>| maxTimeStamp :<sentinel>`` for a count window."""
    return F.concat(F.lit("key:"), _col(key), F.lit(" value: "), _col(total).cast("string"),
                    F.lit("| maxTimeStamp :" + COUNT_WINDOW_SENTINEL))


def pair_text(first: Column | str, second: Column | str) -> Column:
    """``(a,b)``, the console rendering of a two-field tuple."""
    return F.concat(F.lit("("), _col(first).cast("string"), F.lit(","),
                    _col(second).cast("string"), F.lit(")"))
