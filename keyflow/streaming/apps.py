"""The line and message jobs as continuously running streams.

Each builder takes a stream of input rows and returns a stream with a text
column ``line`` to print, so any of them can be sent to the console with
:func:`keyflow.streaming.jobs.console_lines`. Inputs:

* lines - a stream with ``value`` (a socket, or text files arriving in a
  folder); each line is stamped with the processing time at ingest;
* records - a message-log stream in the consumer schema.

A record's weight is the seeded stand-in for a random draw, taken from its
place in the log or, for lines, from the time, source partition and position
at which it was read, so equal lines draw anew and a replayed one draws the
same. Lines of one source partition keep their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.reports import count_report, pair_text
from keyflow.functions.text import decode_utf8
from keyflow.functions.tokens import SPACE, WHITESPACE, split_tokens
from keyflow.functions.weights import seeded_weight
from keyflow.streaming import stateful
from keyflow.streaming.clocked import with_ticks
from keyflow.streaming.jobs import (clocked_session_lines, clocked_window_reports, feed_windows, record_lines,
                                    running_word_totals, sliding_token_counts)


# Columns that order weighted rows within a micro-batch.
ORDER = ["arrived_us", "source_part", "source_pos"]


def stamp_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``arrived_at``, the processing time at ingest."""
    return lines.select("value", F.current_timestamp().alias("arrived_at"))


def _numbered(lines: DataFrame) -> DataFrame:
    """``lines`` with their position within their source partition of a micro-batch."""
    def number(batches):
        first = 0
        for batch in batches:
            yield batch.assign(source_pos=range(first, first + len(batch)))
            first += len(batch)

    return lines.mapInPandas(number, "value string, source_part int, source_pos long")


def weighted_lines(lines: DataFrame) -> DataFrame:
    """Each whole line as a key with a seeded weight from 0 to 9."""
    rows = _numbered(lines.select("value", F.spark_partition_id().alias("source_part")))
    rows = rows.withColumn("arrived_at", F.current_timestamp()).withColumn("arrived_us", F.unix_micros("arrived_at"))
    return rows.select(F.col("value").alias("key"), "arrived_at", *ORDER, seeded_weight(F.concat_ws(":", *ORDER)).alias("weight"))


def weighted_records(records: DataFrame) -> DataFrame:
    """Each decodable log value as a key with a weight seeded by its position in the log."""
    rid = F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))
    return (records.select(decode_utf8("value").alias("key"), F.current_timestamp().alias("arrived_at"),
                           F.unix_micros("timestamp").alias("arrived_us"), F.col("partition").alias("source_part"),
                           F.col("offset").alias("source_pos"), seeded_weight(rid).alias("weight"))
            .where(F.col("key").isNotNull()))


def sliding_word_count(lines: DataFrame) -> DataFrame:
    """Whitespace tokens per 5-second window every second, ``(word,count)`` lines."""
    return sliding_token_counts(with_ticks(stamp_lines(lines), "arrived_at"), WHITESPACE)


def sliding_number_frequency(lines: DataFrame) -> DataFrame:
    """Number texts per 5-second window every second, ``(value,count)`` lines."""
    return sliding_token_counts(with_ticks(stamp_lines(lines), "arrived_at"), WHITESPACE, token="value")


def running_word_count(records: DataFrame) -> DataFrame:
    """For every word occurrence of the log, ``(word,count so far)``."""
    return running_word_totals(records).withColumn("line", pair_text("word", "running_cnt"))


def tumbling_count_report(weighted: DataFrame) -> DataFrame:
    """Windows of three records per key, one report line per firing."""
    sums = stateful.count_windows(weighted.select("key", *ORDER, "weight"), "key", ORDER, "weight", 3)
    return sums.withColumn("line", count_report("key", "window_sum"))


def _both(rows: DataFrame, first, second) -> DataFrame:
    """Two lines to print for each row."""
    return rows.withColumn("line", F.explode(F.array(first, second)))


def sliding_count_sum(weighted: DataFrame) -> DataFrame:
    """At every second record of a key, the sum of its last three: a ``(key,sum)`` line and a report line."""
    sums = stateful.count_windows(weighted.select("key", *ORDER, "weight"), "key", ORDER, "weight", 3, 2)
    return _both(sums, pair_text("key", "window_sum"), count_report("key", "window_sum"))


def _clocked(weighted: DataFrame) -> DataFrame:
    return with_ticks(weighted.select("key", "arrived_at", "weight"), "arrived_at")


def session_sum(weighted: DataFrame, gap_s: float = 10) -> DataFrame:
    """Processing-time sessions per key closed after ``gap_s`` idle seconds: a ``(key,sum)`` line and a report line."""
    sess = clocked_session_lines(_clocked(weighted), gap_s, "arrived_at")
    return _both(sess, F.col("line"), F.col("report"))


def tumbling_time_report(weighted: DataFrame, size_s: float = 10) -> DataFrame:
    """Processing-time tumbling windows per key, one report line per window."""
    return clocked_window_reports(_clocked(weighted), size_s, ts="arrived_at").withColumnRenamed("report", "line")


def sliding_time_sum(weighted: DataFrame, size_s: float = 10, slide_s: float = 5) -> DataFrame:
    """Processing-time sliding windows per key: a ``(key,sum)`` line and a report line."""
    wins = clocked_window_reports(_clocked(weighted), size_s, slide_s, "arrived_at")
    return _both(wins, pair_text("key", "window_sum"), F.col("report"))


def all_windows(weighted: DataFrame) -> DataFrame:
    """All kinds of windows over the same weighed lines: a ``(key,sum)`` line and a report line for each."""
    rows = with_ticks(weighted.select("key", "arrived_at", *ORDER, "weight"), "arrived_at")
    return _both(feed_windows(rows, "arrived_at", ORDER), pair_text("key", "window_sum"), F.col("report"))


def live_word_count(records: DataFrame) -> DataFrame:
    """Words of the log with their counts so far, ``(word,count)`` lines whenever a count changes."""
    words = record_lines(records).select(F.explode(split_tokens("value", SPACE)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.withColumn("line", pair_text("word", "cnt"))


# Apps whose lines replace earlier ones: a count goes out again when it has changed.
UPDATING = {"live-word-count"}

APPS = {
    "all-windows": ("weighted", all_windows),
    "live-word-count": ("records", live_word_count),
    "sliding-word-count": ("lines", sliding_word_count),
    "sliding-number-frequency": ("lines", sliding_number_frequency),
    "running-word-count": ("records", running_word_count),
    "tumbling-count-report": ("weighted", tumbling_count_report),
    "sliding-count-sum": ("weighted", sliding_count_sum),
    "session-sum": ("weighted", session_sum),
    "tumbling-time-report": ("weighted", tumbling_time_report),
    "sliding-time-sum": ("weighted", sliding_time_sum),
}
