"""Sliding counts against Spark's own sliding windows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keyflow.plans import feeds


def _times(spark, n):
    base = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(w, base + dt.timedelta(milliseconds=ms)) for i in range(n) for w, ms in (("a", i * i * 37 - 9000), ("b", i % 7 * 400), ("", i * 1000))]
    return spark.createDataFrame([*rows, ("a", None), (None, base)], "word string, at timestamp")


@pytest.mark.parametrize("size, slide, block", [("5 seconds", "1 second", 4096), ("5 seconds", "1 second", 3), ("7 seconds", "3 seconds", 2), ("2 seconds", "2 seconds", 5)])
def test_sliding_counts_equal_windows(spark, monkeypatch, size, slide, block):
    monkeypatch.setattr(feeds, "BLOCK", block)
    toks = _times(spark, 60)
    w = F.window("at", size, slide)
    want = toks.groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("cnt")).select("w.start", "w.end", "word", "cnt")
    got = feeds.sliding_counts(toks, "at", "word", size, slide)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_sliding_counts_shuffle_each_token_once(spark):
    """Rows are not multiplied by the windows that they fall into before they are shuffled."""
    plan = feeds.sliding_counts(_times(spark, 2), "at", "word")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Expand" not in plan
