"""Jobs over the keyed, weighted record feed (``weighted_records``).

Each record is one delivery of ``(record_id, key, weight, event_ts)``, stamped
on arrival with ``arrival_seq`` and ``arrival_ts``. A record delivered again
counts once, at its first arrival; records without a key are skipped. Time
windows use ``event_ts`` (event time) or ``arrival_ts`` (processing time, the
clock at ingest); count windows use arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.reports import count_report, time_report
from keyflow.operators.dedupe import first_arrival
from keyflow.operators.scan import ROWS_PER_BUCKET, plan_buckets, prefix_aggregate
from keyflow.operators.sessions import apply_to_sessions
from keyflow.operators.windows import (count_window_contents, count_window_sum, session_sum,
                                       time_window_sum, window_contents)
from keyflow.session import run_folder
from keyflow.sinks.tables import MergedTable
from keyflow.sources.files import read_table

TABLE = "weighted_records"
HOT_TABLE = "hot_key_records"
# Window settings of the record jobs.
TUMBLING = "10 seconds"
SLIDING_SIZE, SLIDING_SLIDE = "10 seconds", "5 seconds"
SESSION_GAP_SECONDS = 10
COUNT_SIZE = 3
COUNT_SLIDE = 2
LATE_AFTER_US = 60_000_000


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Each record once, at its first arrival (smallest ``arrival_seq``)."""
    return first_arrival(raw, "record_id", "arrival_seq")


def kept_records(raw: DataFrame) -> DataFrame:
    """First deliveries that carry a key."""
    return first_deliveries(raw).where(F.col("key").isNotNull())


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, TABLE)


def grouped_weight_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Total weight and record count of each key over the whole feed."""
    kept = kept_records(_raw(spark, tables))
    return kept.groupBy("key").agg(F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("weight_sum"),
                                   F.count(F.lit(1)).alias("records"))


def running_weights(kept: DataFrame, buckets=None) -> DataFrame:
    """Per record, its key's total weight so far in arrival order."""
    out = prefix_aggregate(kept, ["key"], ["arrival_seq"], "weight", how="sum", out="running_sum",
                           buckets=buckets, bucket_value=F.col("arrival_seq"), zero=0)
    return out.select("arrival_seq", "record_id", "key", F.col("running_sum").cast("bigint"))


def _running_sum(raw: DataFrame, rows_per_bucket: int) -> DataFrame:
    return running_weights(kept_records(raw), plan_buckets(raw, F.col("arrival_seq"), rows_per_bucket))


def running_weight_sum(spark: SparkSession, tables: str,
                       rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Running per-key weight total for every record, in arrival order."""
    return _running_sum(_raw(spark, tables), rows_per_bucket)


def hot_key_running_weight_sum(spark: SparkSession, tables: str,
                               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Running per-key weight totals of ``hot_key_records``, where one key has a third of the records."""
    return _running_sum(read_table(spark, tables, HOT_TABLE), rows_per_bucket)


def _count_windows(spark: SparkSession, tables: str, slide: int, rows_per_bucket: int) -> DataFrame:
    raw = _raw(spark, tables)
    buckets = plan_buckets(raw, F.col("arrival_seq"), rows_per_bucket)
    return count_window_sum(kept_records(raw), ["key"], "arrival_seq", "weight", COUNT_SIZE, slide,
                            buckets=buckets)


def tumbling_count_sum(spark: SparkSession, tables: str,
                       rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Weight sums over consecutive windows of three records per key."""
    return _count_windows(spark, tables, COUNT_SIZE, rows_per_bucket)


def sliding_count_sum(spark: SparkSession, tables: str,
                      rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """At every second record of a key, the weight sum of its last three records."""
    return _count_windows(spark, tables, COUNT_SLIDE, rows_per_bucket)


def tumbling_count_report(spark: SparkSession, tables: str,
                          rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Tumbling three-record windows with a report line per firing."""
    sums = tumbling_count_sum(spark, tables, rows_per_bucket)
    return sums.withColumn("report", count_report("key", "window_sum"))


def sliding_count_sum_report(spark: SparkSession, tables: str,
                             rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Sliding three-by-two record windows with a report line per firing."""
    sums = sliding_count_sum(spark, tables, rows_per_bucket)
    return sums.withColumn("report", count_report("key", "window_sum"))


def count_window_inputs(spark: SparkSession, tables: str,
                        rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """What a user function receives for each three-by-two count-window firing."""
    raw = _raw(spark, tables)
    buckets = plan_buckets(raw, F.col("arrival_seq"), rows_per_bucket)
    return count_window_contents(kept_records(raw), ["key"], "arrival_seq", ["record_id", "weight"],
                                 COUNT_SIZE, COUNT_SLIDE, buckets=buckets).withColumnRenamed(
        "record_id", "record_ids").withColumnRenamed("weight", "weights")


def _event_time(spark: SparkSession, tables: str) -> DataFrame:
    return kept_records(_raw(spark, tables)).where(F.col("event_ts").isNotNull())


def tumbling_time_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Weight sums per key over 10-second event-time windows."""
    return time_window_sum(_event_time(spark, tables), ["key"], "event_ts", "weight", TUMBLING)


def sliding_time_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Weight sums per key over 10-second event-time windows starting every 5 seconds."""
    return time_window_sum(_event_time(spark, tables), ["key"], "event_ts", "weight",
                           SLIDING_SIZE, SLIDING_SLIDE)


def time_window_inputs(spark: SparkSession, tables: str) -> DataFrame:
    """What a user function receives for each key's 10-second event-time window."""
    out = window_contents(_event_time(spark, tables), ["key"], "event_ts", TUMBLING, "arrival_seq",
                          ["record_id", "weight"])
    return out.withColumnRenamed("record_id", "record_ids").withColumnRenamed("weight", "weights")


def tumbling_time_report(spark: SparkSession, tables: str) -> DataFrame:
    """10-second processing-time windows per key, with a report line each."""
    kept = kept_records(_raw(spark, tables))
    sums = time_window_sum(kept, ["key"], "arrival_ts", "weight", TUMBLING, count_col=None)
    return sums.withColumn("report", time_report("key", "window_sum", "window_start", "window_end"))


def sliding_time_sum_report(spark: SparkSession, tables: str) -> DataFrame:
    """10-second processing-time windows every 5 seconds per key, with report lines."""
    kept = kept_records(_raw(spark, tables))
    sums = time_window_sum(kept, ["key"], "arrival_ts", "weight", SLIDING_SIZE, SLIDING_SLIDE,
                           count_col=None)
    return sums.withColumn("report", time_report("key", "window_sum", "window_start", "window_end"))


def _sessions(spark: SparkSession, tables: str, ts: str, sum_col: str, count_col: str | None) -> DataFrame:
    kept = kept_records(_raw(spark, tables)).where(F.col(ts).isNotNull())
    return session_sum(kept, ["key"], ts, "weight", SESSION_GAP_SECONDS, sum_col=sum_col, count_col=count_col)


def session_time_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Event-time sessions per key, closed by more than 10 s without a record."""
    return _sessions(spark, tables, "event_ts", "window_sum", "records")


def session_weight_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Processing-time sessions per key with a 10-second gap: weight sum and records."""
    return _sessions(spark, tables, "arrival_ts", "weight_sum", "records")


def session_report(spark: SparkSession, tables: str) -> DataFrame:
    """Processing-time sessions per key with a report line each."""
    sess = _sessions(spark, tables, "arrival_ts", "window_sum", None)
    return sess.withColumn("report", time_report("key", "window_sum", "session_start", "session_end"))


def late_flags(first: DataFrame, buckets=None, late_after_us: int = LATE_AFTER_US) -> DataFrame:
    """Per record, how far its event time lies behind the latest earlier event time.

    The mark is a running maximum over all keys along arrival order, so it is a
    scan with no key: the two-level scan keeps it parallel.
    """
    with_t = first.withColumn("_kf_e", F.unix_micros("event_ts"))
    marked = prefix_aggregate(with_t, [], ["arrival_seq"], "_kf_e", how="max", out="_kf_mark",
                              inclusive=False, buckets=buckets, bucket_value=F.col("arrival_seq"))
    known = F.col("_kf_mark").isNotNull() & F.col("_kf_e").isNotNull()
    behind = F.when(known, F.greatest(F.col("_kf_mark") - F.col("_kf_e"), F.lit(0))).cast("bigint")
    return marked.select("arrival_seq", "record_id", behind.alias("behind_us"),
                         (behind > F.lit(late_after_us)).alias("late"))


def late_arrival_flags(spark: SparkSession, tables: str, output: str | None = None,
                       rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Flags for records whose event time is over 60 s behind the latest seen.

    The flags are written once to ``<output>/flags``; the late records are
    then written from that table to the side output ``<output>/late``.
    """
    out = output or run_folder(spark, "late_arrival_flags")
    raw = _raw(spark, tables)
    buckets = plan_buckets(raw, F.col("arrival_seq"), rows_per_bucket)
    late_flags(first_deliveries(raw), buckets).write.mode("overwrite").parquet(f"{out}/flags")
    flags = spark.read.parquet(f"{out}/flags")
    flags.where("late").write.mode("overwrite").parquet(f"{out}/late")
    return flags


def session_contents(spark: SparkSession, tables: str) -> DataFrame:
    """What a user function receives for each processing-time session of the hot-key feed: its records, numbered in order."""
    def number(session, rows):
        for pos, row in enumerate(rows, 1):
            yield row["arrival_seq"], row["record_id"], row["key"], session["start"], session["end"], pos, row["weight"]

    kept = kept_records(read_table(spark, tables, HOT_TABLE)).select("arrival_seq", "record_id", "key", "weight", "arrival_ts")
    found = apply_to_sessions(kept, ["key"], "arrival_ts", ["arrival_ts", "arrival_seq"], SESSION_GAP_SECONDS, number,
                              "arrival_seq long, record_id long, key string, session_start long, session_end long, pos long, weight int")
    return found.withColumns({c: F.timestamp_micros(c) for c in ("session_start", "session_end")})


# Watermark delays that the delay report compares, in seconds.
DELAYS_S = (0, 10, 60, 120, 7200, 21600)


def watermark_losses(first: DataFrame, delays_s: tuple[int, ...] = DELAYS_S, size_s: int = 10, buckets=None) -> DataFrame:
    """What windows of ``size_s`` seconds of event time lose to late records under each watermark delay.

    ``first`` has each record once. How far the latest event time had passed the end of a record's window when it
    arrived tells at once under which delays it is lost, so one pass over the records judges all delays. Records are
    then added up per window and the windows into one row for each delay.
    """
    timed = first.where(F.col("key").isNotNull() & F.col("event_ts").isNotNull()).withColumn("_kf_e", F.unix_micros("event_ts"))
    marked = prefix_aggregate(timed, [], ["arrival_seq"], "_kf_e", how="max", out="_kf_mark", inclusive=False,
                              buckets=buckets, bucket_value=F.col("arrival_seq"))
    start = F.floor(F.col("_kf_e") / (size_s * 1_000_000))
    passed = F.col("_kf_mark") - (start + 1) * size_s * 1_000_000
    rows = marked.select("key", start.alias("start"), "weight", passed.alias("passed"))
    lost = {d: F.col("passed") >= d * 1_000_000 for d in delays_s}
    windows = rows.groupBy("key", "start").agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(lost[d]).alias(f"lost_{d}") for d in delays_s],
        *[F.sum(F.when(lost[d], F.col("weight"))).alias(f"weight_{d}") for d in delays_s])
    by_delay = F.array(*[F.struct(
        F.lit(d).alias("delay_s"), F.coalesce(F.sum(f"lost_{d}"), F.lit(0)).alias("lost_records"),
        F.coalesce(F.sum(f"weight_{d}"), F.lit(0)).cast("bigint").alias("lost_weight"), F.count_if(F.col(f"lost_{d}") > 0).alias("short_windows"),
        F.count_if(F.col(f"lost_{d}") == F.col("records")).alias("lost_windows")) for d in delays_s])
    return windows.agg(by_delay.alias("delays")).select(F.inline("delays"))


def watermark_delay_report(spark: SparkSession, tables: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Records and 10-second windows that would be lost under watermark delays from none to six hours."""
    raw = _raw(spark, tables)
    buckets = plan_buckets(raw, F.col("arrival_seq"), rows_per_bucket)
    return watermark_losses(first_deliveries(raw), buckets=buckets)


COUNT_SESSION_GAP = 10


def count_sessions(kept: DataFrame, gap_records: int = COUNT_SESSION_GAP, buckets=None) -> DataFrame:
    """Sessions closed by a count of records instead of a time gap.

    Every kept record gets its position ``g`` in the whole feed's arrival
    order. A key's session closes once more than ``gap_records`` records of
    the feed pass without one for that key, i.e. a record starts a new
    session when ``g`` exceeds the key's previous ``g`` by more than the gap.
    """
    needed = kept.select("key", "arrival_seq", "weight")  # every scan below writes and shuffles its input
    pos = prefix_aggregate(needed, [], ["arrival_seq"], F.lit(1), how="count", out="_kf_g",
                           buckets=buckets, bucket_value=F.col("arrival_seq"))
    prev = prefix_aggregate(pos, ["key"], ["arrival_seq"], "_kf_g", how="max", out="_kf_prev",
                            inclusive=False, buckets=buckets, bucket_value=F.col("arrival_seq"))
    starts = prev.withColumn("_kf_s", F.when(F.col("_kf_prev").isNull()
                                             | (F.col("_kf_g") - F.col("_kf_prev") > gap_records),
                                             F.col("_kf_g")))
    sess = prefix_aggregate(starts, ["key"], ["arrival_seq"], "_kf_s", how="max", out="_kf_start",
                            buckets=buckets, bucket_value=F.col("arrival_seq"))
    return (sess.groupBy("key", "_kf_start")
            .agg(F.min("arrival_seq").alias("first_seq"), F.max("arrival_seq").alias("last_seq"),
                 F.max("_kf_g").alias("last_position"),
                 F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("weight_sum"),
                 F.count(F.lit(1)).alias("records"))
            .select("key", F.col("_kf_start").alias("first_position"), "last_position",
                    "first_seq", "last_seq", "weight_sum", "records"))


def count_session_window(spark: SparkSession, tables: str,
                         rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per-key sessions that close after 10 feed records without one for the key."""
    raw = _raw(spark, tables)
    buckets = plan_buckets(raw, F.col("arrival_seq"), rows_per_bucket)
    return count_sessions(kept_records(raw.select("record_id", "key", "arrival_seq", "weight")), COUNT_SESSION_GAP, buckets)


DEDUP_COLUMNS = ["record_id", "arrival_seq", "key", "weight", "event_ts", "arrival_ts"]


def write_first_deliveries(raw: DataFrame, output: str) -> None:
    """Merge the first delivery of each record of ``raw`` into the table at ``output``.

    Rerunning over the same or an overlapping input leaves the table as it
    is; an earlier delivery seen later replaces a stored later one, never the
    other way round.
    """
    _first_deliveries_table(output).merge(raw.select(*DEDUP_COLUMNS))


def _first_deliveries_table(output: str) -> MergedTable:
    return MergedTable(output, ("record_id",), "arrival_seq")


def dedup_weighted_records(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """A clean copy of the record feed with every record once, at its first arrival."""
    out = output or run_folder(spark, "dedup_weighted_records")
    write_first_deliveries(_raw(spark, tables), out)
    return _first_deliveries_table(out).read(spark).select(*DEDUP_COLUMNS)
