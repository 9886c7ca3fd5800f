"""Publishing keyed records to a topic, and reading back what was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def publish(records: DataFrame, format: str = "kafka", **options: str) -> None:
    """Append ``key`` and ``value`` (bytes or text) to a topic with Spark's writer for ``format``.

    For Kafka the options are ``kafka.bootstrap.servers`` and ``topic``. A format that keeps files, such as Parquet,
    takes a folder as ``path`` and needs no broker.
    """
    records.select("key", "value").write.format(format).mode("append").options(**options).save()


def published(spark: SparkSession, format: str = "kafka", **options: str) -> DataFrame:
    """``key`` and ``value`` of all records of a topic, from its earliest offsets.

    Takes the options of Spark's reader for ``format``: for Kafka ``kafka.bootstrap.servers`` and ``subscribe``, for
    files ``path``.
    """
    return spark.read.format(format).options(**options).load().select("key", "value")


def publish_stream(records: DataFrame, checkpoint: str, format: str = "kafka", **options: str) -> StreamingQuery:
    """Publish a stream's ``key`` and ``value`` like :func:`publish`.

    After a failure Kafka may get records of the last micro-batch again, files don't.
    """
    return (records.select("key", "value").writeStream.format(format).options(**options)
            .option("checkpointLocation", checkpoint).start())
