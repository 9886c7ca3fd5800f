"""Jobs over the message log (``topic_records``) and consumer state.

The log is read as a consumer receives it; copies delivered twice count once.
Values are UTF-8 text when they decode; records that do not decode are set
aside rather than dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import decode_utf8, utf8_ok
from keyflow.functions.tokens import SPACE, split_tokens
from keyflow.operators.offsets import consumer_lag as lag_per_partition
from keyflow.operators.offsets import commit_delays, delay_report, next_commits, records_after_commits, resume_points
from keyflow.operators.ordering import number_by_range
from keyflow.operators.scan import ROWS_PER_BUCKET, Buckets, plan_buckets, prefix_aggregate
from keyflow.session import run_folder
from keyflow.sinks.lists import list_contents
from keyflow.sinks.tables import MergedTable
from keyflow.sinks.topic import publish, published
from keyflow.sources.files import read_table
from keyflow.sources.topic import RECORD_COLUMNS, distinct_records

TABLE = "topic_records"
TOPIC = "test"
LIST_KEY = "l_words"
RESUME_GROUP = "wordcount-reader"


def _records(spark: SparkSession, tables: str, topic: str | None = TOPIC) -> DataFrame:
    raw = read_table(spark, tables, TABLE)
    if topic is not None:
        raw = raw.where(F.col("topic") == topic)
    return distinct_records(raw)


def decoded(records: DataFrame) -> DataFrame:
    """Records with ``key_text``/``value_text`` and an ``ok`` flag (both decodable)."""
    return records.select("*", decode_utf8("key").alias("key_text"), decode_utf8("value").alias("value_text"),
                          (utf8_ok("key") & utf8_ok("value")).alias("ok"))


def read_topic_decoded(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The test topic from its earliest offset as text rows; undecodable records
    go to ``<output>/quarantine`` with their raw bytes."""
    out = output or run_folder(spark, "read_topic_decoded")
    decoded(_records(spark, tables)).write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    (checked.where(~F.col("ok")).select("partition", "offset", "key", "value")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return checked.where("ok").select("partition", "offset", "key_text", "value_text", "timestamp",
                                      F.col("timestampType").alias("timestamp_type"))


def tagged_values(records: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """Every decodable, non-null value, whole, paired with the constant ``list_key``."""
    vals = records.select("partition", "offset", "timestamp", decode_utf8("value").alias("value"))
    return vals.where(F.col("value").isNotNull()).select(
        "partition", "offset", "timestamp", F.lit(list_key).alias("list_key"), "value")


def tag_constant_key(spark: SparkSession, tables: str) -> DataFrame:
    """Test-topic values paired with the list key ``l_words``."""
    return tagged_values(_records(spark, tables)).select("partition", "offset", "list_key", "value")


def word_occurrences(records: DataFrame) -> DataFrame:
    """Every space-separated token of every decodable value, with its position."""
    vals = records.select("partition", "offset", "timestamp", decode_utf8("value").alias("text"))
    return vals.select("partition", "offset", "timestamp",
                       F.posexplode(split_tokens("text", SPACE)).alias("pos", "word"))


def running_word_counts(occurrences: DataFrame) -> DataFrame:
    """Each occurrence's running count of its word, in log order.

    Occurrences are dealt out in ranges of word and place in the log, so a frequent word is counted by many tasks.
    """
    numbered = number_by_range(occurrences, ["word"], ["timestamp", "partition", "offset", "pos"], "before")
    return numbered.select("partition", "offset", F.col("pos").cast("int"), "word", (F.col("before") + 1).alias("running_cnt"))


def running_word_count(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """For every word occurrence of the test topic, that word's count so far.

    Records whose value is not valid UTF-8 have no words and go to ``<output>/quarantine`` with their raw bytes.
    """
    out = output or run_folder(spark, "running_word_count")
    records = _records(spark, tables)
    (records.where(~utf8_ok("value")).select("partition", "offset", "key", "value")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    return running_word_counts(word_occurrences(records))


def topic_to_list(spark: SparkSession, tables: str) -> DataFrame:
    """The lists after pushing every test-topic value onto the head of ``l_words``."""
    pushes = tagged_values(_records(spark, tables))
    return list_contents(read_table(spark, tables, "list_snapshot"), pushes, ["timestamp", "partition", "offset"])


def resume_from_committed_offsets(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Records the group ``wordcount-reader`` reads on restart, and its new commits.

    The records are written to ``<output>/read`` and the group's new commit
    (next offset per partition) is appended to ``<output>/commits``.
    """
    out = output or run_folder(spark, "resume_from_committed_offsets")
    points = resume_points(read_table(spark, tables, "committed_offsets"), RESUME_GROUP, TOPIC)
    log = read_table(spark, tables, TABLE).where(F.col("topic") == TOPIC)
    read = distinct_records(records_after_commits(log, points))
    read.select("partition", "offset", "key", "value", "timestamp", "topic").write.mode(
        "overwrite").parquet(f"{out}/read")
    done = spark.read.parquet(f"{out}/read")
    next_commits(done, RESUME_GROUP).write.mode("append").parquet(f"{out}/commits")
    return done.select("partition", "offset", "key", "value", "timestamp")


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Committed offset, log end and unread records per group and partition.

    Copies of a record share its id, so one distinct over the id columns
    counts each record once.
    """
    ids = read_table(spark, tables, TABLE).select("topic", "partition", "offset").distinct()
    return lag_per_partition(ids, read_table(spark, tables, "committed_offsets"))


def consumer_delay_report(spark: SparkSession, tables: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """How long messages waited until each consumer group had committed past them, per partition."""
    return delay_report(commit_delays(_records(spark, tables, None), read_table(spark, tables, "committed_offsets"), rows_per_bucket))


def with_value_at(records: DataFrame, changes: DataFrame, prefix: str, buckets: Buckets | None = None) -> DataFrame:
    """``records`` with the record of ``changes`` that held their key's value at their time.

    That is the one with the same key and the largest timestamp at or before the record's; ties go to the larger
    partition, then offset. Adds its partition, offset, timestamp and value under ``prefix``, null without a match. A match
    without a value means that the key was deleted. Records without a key match nothing. ``buckets`` are ranges of the
    timestamps in microseconds.
    """
    found = ["timestamp", "partition", "offset", "value"]
    columns = ["partition", "offset", "timestamp", "key", "value"]
    change = F.struct(*found)
    ours = records.select(*columns, F.lit(1).alias("_ours"), F.lit(None).cast(changes.select(change).schema[0].dataType).alias("_change"))
    # A change travels once, as what is looked up; only its key and timestamp are needed beside it.
    theirs = changes.select("timestamp", "key", F.lit(0).alias("_ours"), change.alias("_change"))
    both = ours.unionByName(theirs, allowMissingColumns=True).where(F.col("key").isNotNull()).withColumn("_at", F.unix_micros("timestamp"))
    matched = prefix_aggregate(both, ["key"], ["_at", "_ours"], "_change", how="max", out="_match",
                               buckets=buckets, bucket_value=F.col("_at")).where("_ours = 1")
    every = matched.select(*columns, "_match").unionByName(
        ours.where(F.col("key").isNull()).select(*columns, F.col("_change").alias("_match")))
    return every.select(*columns, *[F.col("_match")[c].alias(prefix + c) for c in ("partition", "offset", "timestamp", "value")])


def enrich_audit_messages(spark: SparkSession, tables: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Messages of the audit topic with the value that their key had in the test topic at that moment."""
    log = read_table(spark, tables, TABLE).where(F.col("topic").isin("audit", TOPIC))
    buckets = plan_buckets(log, F.unix_micros("timestamp"), rows_per_bucket)  # of the log as it is, before copies are removed
    return with_value_at(_records(spark, tables, "audit"), _records(spark, tables), "test_", buckets)


def dedup_topic_records(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """A clean copy of the whole log with every record once, merged by its id."""
    out = output or run_folder(spark, "dedup_topic_records")
    table = MergedTable(out, ("topic", "partition", "offset"))
    table.merge(read_table(spark, tables, TABLE).select(*RECORD_COLUMNS))
    return table.read(spark).select(*RECORD_COLUMNS)


def latest_values(records: DataFrame) -> DataFrame:
    """Records with a key, as rows for a table of the latest record per partition and key."""
    return records.where(F.col("key").isNotNull()).select("partition", "key", "value", "offset", "timestamp")


def latest_value_table(path: str) -> MergedTable:
    """The table of the latest record per partition and key.

    A record without a value deletes its key. Such records are kept in the table, so that an older piece of the log
    that comes later can't bring the key back; :func:`current_values` leaves them out.
    """
    return MergedTable(path, ("partition", "key"), "offset", newest=True)


def current_values(table: DataFrame) -> DataFrame:
    """The rows of keys that have a value."""
    return table.where(F.col("value").isNotNull())


def latest_value_per_key(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The test topic's current value per partition and key, merged into the table at ``output``.

    Run it again with further pieces of the log to keep the table up to date. Pieces may overlap and come in any order.
    """
    table = latest_value_table(output or run_folder(spark, "latest_value_per_key"))
    table.merge(latest_values(read_table(spark, tables, TABLE).where(F.col("topic") == TOPIC)))
    return current_values(table.read(spark)).select("partition", "key", "value", "offset", "timestamp")


def topic_round_trip(spark: SparkSession, tables: str, output: str | None = None, format: str = "parquet",
                     sink: dict[str, str] | None = None, source: dict[str, str] | None = None) -> DataFrame:
    """Publish the test topic's keys and values to a new topic, read it back, count pairs.

    ``format`` and the options of its writer (``sink``) and reader (``source``) say where the new topic is, for example
    ``kafka`` with ``kafka.bootstrap.servers`` and ``topic`` or ``subscribe``. By default it is a folder of Parquet files.
    """
    folder = {"path": output or run_folder(spark, "topic_round_trip")} if sink is None else {}
    publish(_records(spark, tables), format, **(sink or folder))
    back = published(spark, format, **(source or folder))
    return back.groupBy("key", "value").agg(F.count(F.lit(1)).alias("cnt"))
