"""Operators at other settings than the jobs use, against DuckDB, plus a hot key."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from keyflow.plans.records import kept_records
from tests.oracle import diff

KEPT = r"""
WITH first AS (SELECT * FROM weighted_records
               QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrival_seq) = 1),
kept AS (SELECT * FROM first WHERE key IS NOT NULL)
"""


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def kept(spark, folder):
    return kept_records(spark.read.parquet(f"{folder}/weighted_records.parquet")).cache()


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 1000])
def test_totals_are_preserved(spark, folder, rows_per_bucket):
    """Last running total = grouped sum; tumbling windows and sessions keep the total weight."""
    from keyflow.plans import records
    grouped = {r["key"]: r["weight_sum"] for r in records.grouped_weight_sum(spark, folder).collect()}
    running = records.running_weight_sum(spark, folder, rows_per_bucket=rows_per_bucket)
    latest = Window.partitionBy("key").orderBy(F.col("arrival_seq").desc())
    last = {r["key"]: r["running_sum"]
            for r in running.withColumn("rn", F.row_number().over(latest)).where("rn = 1").collect()}
    assert last == grouped
    total = sum(grouped.values())
    tumbling = records.tumbling_time_report(spark, folder).agg(F.sum("window_sum")).first()[0]
    sessions = records.session_weight_sum(spark, folder).agg(F.sum("weight_sum")).first()[0]
    assert tumbling == total and sessions == total
    sliding = records.sliding_time_sum_report(spark, folder).agg(F.sum("window_sum")).first()[0]
    assert sliding == 2 * total
