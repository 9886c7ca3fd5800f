"""Consumer-group offsets: resume points, lag and new commits."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.ordering import number_by_range
from keyflow.operators.scan import ROWS_PER_BUCKET, plan_buckets, prefix_aggregate
from keyflow.operators.sizing import broadcast_if_small


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each ``(group_id, topic, partition)``'s latest commit by ``committed_at``.

    Ties are broken by the larger ``next_offset``. A later reset to an older
    offset therefore wins, and repeated identical commits change nothing.
    """
    w = Window.partitionBy("group_id", "topic", "partition").orderBy(
        F.col("committed_at").desc(), F.col("next_offset").desc())
    return (commits.withColumn("_kf_rn", F.row_number().over(w)).where("_kf_rn = 1")
            .select("group_id", "topic", "partition", F.col("next_offset").alias("committed_offset")))


def resume_points(commits: DataFrame, group: str, topic: str) -> list[tuple[str, int, int]]:
    """``(topic, partition, offset)`` at which ``group`` goes on, for each partition of ``topic`` that it committed."""
    own = latest_commits(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
    return sorted((r.topic, r.partition, r.committed_offset) for r in own.collect())  # one row for each partition


def records_after_commits(records: DataFrame, points: list[tuple[str, int, int]]) -> DataFrame:
    """The records at or after the resume ``points``, and all records of partitions without one.

    The points become a filter, which reaches the scan of a captured log. A broker takes them as its
    ``startingOffsets`` instead (:func:`starting_offsets_json`).
    """
    before = reduce(lambda found, p: found | ((F.col("topic") == p[0]) & (F.col("partition") == p[1]) & (F.col("offset") < p[2])),
                    points, F.lit(False))
    return records.where(~before)


def next_commits(read: DataFrame, group: str, committed_at=None) -> DataFrame:
    """Commit rows for ``group`` after reading ``read``: next offset per partition."""
    ts = committed_at if committed_at is not None else F.current_timestamp()
    return (read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
            .select(F.lit(group).alias("group_id"), "topic", "partition", "next_offset",
                    ts.alias("committed_at")))


def starting_offsets_json(points: list[tuple[str, int, int]]) -> str:
    """A ``startingOffsets`` option from ``(topic, partition, offset)`` triples."""
    out: dict[str, dict[str, int]] = {}
    for topic, part, off in points:
        out.setdefault(topic, {})[str(part)] = int(off)
    return json.dumps(out)


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition: committed offset, log end and unread records.

    ``records`` must hold each record once. The committed offsets of a
    partition, from all groups, cut its log into ranges. Records are counted
    once per range, and a group's lag is the sum of the ranges from its own
    offset on, so the work doesn't grow with the number of groups.
    """
    latest = latest_commits(commits)
    cuts = latest.groupBy("topic", "partition").agg(F.collect_set("committed_offset").alias("cuts"))
    placed = records.select("topic", "partition", "offset").join(broadcast_if_small(cuts), ["topic", "partition"], "left")
    start = F.array_max(F.filter("cuts", lambda cut: cut <= F.col("offset")))  # null before the first cut
    ranges = placed.groupBy("topic", "partition", start.alias("start")).agg(F.max("offset").alias("last"), F.count(F.lit(1)).alias("rows"))
    logs = ranges.groupBy("topic", "partition").agg((F.max("last") + 1).alias("end_offset"),
                                                    F.collect_list(F.struct("start", "rows")).alias("ranges"))
    grid = (commits.select("group_id", "topic").distinct().join(logs, "topic")
            .join(latest, ["group_id", "topic", "partition"], "left"))
    unread = F.filter("ranges", lambda r: F.col("committed_offset").isNull() | F.coalesce(r["start"] >= F.col("committed_offset"), F.lit(False)))
    lag = F.aggregate(unread, F.lit(0).cast("bigint"), lambda total, r: total + r["rows"])
    return grid.select("group_id", "topic", "partition", "committed_offset", "end_offset", lag.alias("lag"))


def commit_delays(records: DataFrame, commits: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``group_id, topic, partition, offset, wait_us``: how long each record waited for each group of its topic.

    ``records`` must hold each record once. A group is done with a record at its earliest commit of a larger
    offset, whatever it commits later; ``wait_us`` is null without one. Commits and records are walked
    through together from the log's end, so neither is compared with all of the other.
    """
    keys = ["group_id", "topic", "partition"]
    groups = broadcast_if_small(commits.select("group_id", "topic").distinct())
    # A commit covers the offsets below it, so it comes just before the last of them.
    read = records.join(groups, "topic").select(
        *keys, (-F.col("offset")).alias("back"), F.lit(1).alias("is_record"), F.unix_micros("timestamp").alias("sent"),
        F.lit(None).cast("bigint").alias("done"))
    done = commits.select(*keys, (1 - F.col("next_offset")).alias("back"), F.lit(0).alias("is_record"),
                          F.lit(None).cast("bigint").alias("sent"), F.unix_micros("committed_at").alias("done"))
    both = read.unionByName(done)
    walked = prefix_aggregate(both, keys, ["back", "is_record"], "done", how="min", out="first_done",
                              buckets=plan_buckets(both, F.col("back"), rows_per_bucket), bucket_value=F.col("back"))
    return walked.where("is_record = 1").select(*keys, (-F.col("back")).alias("offset"), (F.col("first_done") - F.col("sent")).alias("wait_us"))


def delay_report(delays: DataFrame) -> DataFrame:
    """Per group and partition: records done and pending, and the median, 99th percentile and largest wait.

    A percentile is the smallest wait that at least this share of the done records doesn't exceed.
    """
    keys = ["group_id", "topic", "partition"]
    ranked = number_by_range(delays.withColumn("pending", F.col("wait_us").isNull()), [*keys, "pending"], ["wait_us", "offset"], "before", "size")

    def percentile(share: int) -> Column:
        last = F.expr(f"(size * {share} + 99) div 100") - 1
        return F.max(F.when(F.col("before") == last, F.col("wait_us")))

    return ranked.groupBy(*keys).agg(
        F.count("wait_us").alias("done_records"), F.count_if("pending").alias("pending_records"),
        percentile(50).alias("median_wait_us"), percentile(99).alias("p99_wait_us"), F.max("wait_us").alias("max_wait_us"))
