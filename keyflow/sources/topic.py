"""Message-log sources: a broker topic, or a captured log in the same schema.

Records have the consumer schema ``key binary, value binary, topic string,
partition int, offset bigint, timestamp timestamp, timestampType int``;
``(topic, partition, offset)`` identifies a record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import materialize

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               ending: str = "latest", **options: str) -> DataFrame:
    """A topic read in batch from ``starting`` to ``ending`` offsets.

    ``starting`` may be ``earliest``, ``latest`` or a JSON offset map such as
    the one :func:`keyflow.operators.offsets.starting_offsets_json` builds.
    Needs the Kafka connector on the classpath.
    """
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting)
              .option("endingOffsets", ending))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def parse_start(text: str) -> str | dt.datetime:
    """Where reading starts: ``latest``, ``earliest`` or an ISO 8601 time, in UTC unless it names a zone."""
    if text in ("latest", "earliest"):
        return text
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def start_options(starting: str | dt.datetime) -> dict[str, str]:
    """The Kafka source's options for a start at ``latest``, ``earliest``, a JSON offset map or a time.

    With a time, each partition starts at its first record of that time or later. One without such a record starts
    at its end.
    """
    if isinstance(starting, dt.datetime):
        return {"startingTimestamp": str(round(starting.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
    return {"startingOffsets": starting}


def stream_topic(spark: SparkSession, servers: str, topic: str, starting: str | dt.datetime = "latest",
                 max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """A topic as a stream; ``starting`` (see :func:`start_options`) is for a first run, later ones follow the checkpoint."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in start_options(starting).items():
        reader = reader.option(k, v)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def distinct_records(df: DataFrame) -> DataFrame:
    """Each record once: copies delivered twice are equal in every field."""
    return df.distinct()


def start_offsets(log: DataFrame, starting: dt.datetime) -> DataFrame:
    """For each partition of a captured log, the smallest offset (``first``) of a record stamped ``starting`` or later.

    Partitions without such a record have no row. The offsets are worked out once and stored, since a stream that starts
    from them (see :func:`from_offsets`) reads them again for each micro-batch.
    """
    return materialize(log.where(F.col("timestamp") >= F.lit(starting)).groupBy("topic", "partition").agg(F.min("offset").alias("first")), "starts")


def from_offsets(records: DataFrame, starts: DataFrame) -> DataFrame:
    """The records of a log, or of a stream of it, from the offsets ``starts`` on, whatever their timestamps."""
    return records.join(starts, ["topic", "partition"]).where(F.col("offset") >= F.col("first")).drop("first")
