"""Every streaming app, fed from arriving text files or a captured log."""

import datetime as dt

import pytest

from keyflow.sources.files import stream_lines, stream_table
from keyflow.streaming import apps, jobs
from tests.test_streams import _until

LINES = ["a b", "b", "7", "7", " 7", "a b", "a b", "c"]
CLOCKED = {"sliding-word-count", "sliding-number-frequency", "session-sum", "tumbling-time-report", "sliding-time-sum", "all-windows"}


@pytest.mark.parametrize("name", sorted(n for n, (kind, _) in apps.APPS.items() if kind != "records"))
def test_line_apps(spark, scratch, name):
    kind, build = apps.APPS[name]
    spark.createDataFrame([(v,) for v in LINES], "value string").coalesce(1).write.text(f"{scratch}/in/p0")
    lines = stream_lines(spark, f"{scratch}/in/*")
    source = apps.weighted_lines(lines) if kind == "weighted" else lines
    out = build(source).select("line")
    if name in CLOCKED:
        table = name.replace("-", "_")
        query = (out.writeStream.format("memory").queryName(table).option("checkpointLocation", f"{scratch}/ck").start())
        want = {"sliding-word-count": 20, "sliding-number-frequency": 20, "session-sum": 10, "tumbling-time-report": 5, "sliding-time-sum": 20, "all-windows": 46}
        got = [r["line"] for r in _until(query, lambda: spark.table(table), want[name])]
    else:
        jobs.finish(jobs.start_files(out, f"{scratch}/out", f"{scratch}/ck"))
        got = [r["line"] for r in spark.read.parquet(f"{scratch}/out").collect()]
    if name == "sliding-word-count":
        assert "(a,3)" in got and "(b,4)" in got
    elif name == "sliding-number-frequency":
        assert "(7,3)" in got and "(,1)" in got
    elif name == "tumbling-count-report":
        assert [g for g in got if g.startswith("key:a b value: ")]
    elif name == "sliding-count-sum":
        assert sum(1 for g in got if g.startswith("(a b,")) == 1 and sum(1 for g in got if g.startswith("(7,")) == 1
    elif name == "session-sum":
        assert sorted(g.split(",")[0] for g in got if g[0] == "(") == ["( 7", "(7", "(a b", "(b", "(c"]
        assert sum(g.startswith("key:") for g in got) == 5
    elif name == "all-windows":  # 5 keys: a tumbling, two sliding windows and a session each; three and four lines fill count windows
        assert len(got) == 2 * (5 * 4 + 3) and sum("maxTimeStamp" in g for g in got) == 3
    elif name == "sliding-time-sum":
        assert sum(g.startswith("(a b,") for g in got) == 2 and sum(g.startswith("key:a b value: ") for g in got) == 2
    else:
        assert len(got) == 5


def test_equal_lines_draw_their_own_weights(spark, scratch):
    spark.createDataFrame([("same",)] * 60, "value string").coalesce(1).write.text(f"{scratch}/in/p0")
    jobs.finish(jobs.start_files(apps.weighted_lines(stream_lines(spark, f"{scratch}/in/*")), f"{scratch}/out", f"{scratch}/ck"))
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert len({r["weight"] for r in rows}) > 5
    assert sorted(r["source_pos"] for r in rows) == list(range(60))


def test_running_word_count_app(spark, scratch):
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(None, v, "test", 0, i, base + dt.timedelta(seconds=i), 0) for i, v in enumerate([b"a b", b"a", b"\xff"])]
    rows.append(rows[1])  # delivered twice
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    df = spark.createDataFrame(rows, schema)
    df.coalesce(1).write.parquet(f"{scratch}/in/p0")
    out = apps.running_word_count(stream_table(spark, f"{scratch}/in", df.schema)).select("line")
    jobs.finish(jobs.start_files(out, f"{scratch}/out", f"{scratch}/ck"))
    assert sorted(r["line"] for r in spark.read.parquet(f"{scratch}/out").collect()) == ["(a,1)", "(a,2)", "(b,1)"]
    jobs.finish(jobs.start_files(jobs.undecodable(stream_table(spark, f"{scratch}/in", df.schema)), f"{scratch}/bad", f"{scratch}/ck-bad"))
    assert [bytes(r["value"]) for r in spark.read.parquet(f"{scratch}/bad").collect()] == [b"\xff"]
