"""Sinks: merged tables, list pushes, per-file text output, topics and offsets."""

import datetime as dt

from pyspark.sql import functions as F

from keyflow.operators.offsets import consumer_lag, latest_commits, records_after_commits, resume_points, starting_offsets_json
from keyflow.sinks.lists import ListTable, list_contents, push_lists
from keyflow.sinks.topic import publish, publish_stream, published

UTC = dt.timezone.utc
REC = "record_id long, arrival_seq long, key string"


def test_latest_values_in_any_order(spark, scratch):
    """Pieces that come late, again or overlapping neither replace newer values nor bring back deleted keys."""
    import itertools
    from keyflow.plans.topics import current_values, latest_value_table, latest_values
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    log = [(b"a", b"1"), (b"b", b"1"), (None, b"x"), (b"a", None), (b"c", b""), (b"b", b"2"), (b"\xff", b"z"), (b"", b"e")]
    rows = [(0, key, value, i, base - dt.timedelta(seconds=i)) for i, (key, value) in enumerate(log)] + [(1, b"a", b"other", 0, base)]
    schema = "partition int, key binary, value binary, offset long, timestamp timestamp"
    pieces = [rows[:4], rows[3:7], rows[5:] + rows[:1]]
    for number, order in enumerate(itertools.permutations(pieces)):
        table = latest_value_table(f"{scratch}/{number}")
        for piece in [*order, order[0]]:
            table.merge(latest_values(spark.createDataFrame(piece, schema)))
        got = {(r.partition, bytes(r.key)): (bytes(r.value), r.offset) for r in current_values(table.read(spark)).collect()}
        assert got == {(0, b"b"): (b"2", 5), (0, b"c"): (b"", 4), (0, b"\xff"): (b"z", 6), (0, b""): (b"e", 7), (1, b"a"): (b"other", 0)}


def test_list_table_takes_batches_again(spark, scratch):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    schema = "list_key string, value string, topic string, partition int, offset long, timestamp timestamp"
    rows = [("l", f"v{i // 2}", "t", i % 3, i, base + dt.timedelta(seconds=i // 4)) for i in range(12)]
    lists = ListTable(f"{scratch}/lists")
    for number, (part, whole) in enumerate([(rows[:2], rows[:5]), (rows[5:6], rows[5:]), (rows[3:4], rows[2:4])]):
        for batch in (part, whole, whole):  # stopped after some values, pushed, and delivered again
            lists.push(spark.createDataFrame(batch, schema), number)
    snapshot = spark.createDataFrame([("l", 0, "old"), ("m", 0, "x")], "list_key string, position long, value string")
    got = {(r.list_key, r.position): r.value for r in lists.read(spark, snapshot).collect()}
    order = sorted(rows[:5], key=lambda r: (r[5], r[3], r[4])) + sorted(rows[5:], key=lambda r: (r[5], r[3], r[4]))
    assert got == {("l", i): v for i, v in enumerate([*(r[1] for r in reversed(order)), "old"])} | {("m", 0): "x"}


def test_list_contents(spark):
    snapshot = spark.createDataFrame([("l_words", 0, "old0"), ("l_words", 1, "old1"), ("l_words", 1, "old1"),
                                      ("l_audit", 0, "keep")], "list_key string, position long, value string")
    pushes = spark.createDataFrame([("l_words", i, v) for i, v in enumerate(["x", "y z", "x", "w"])], "list_key string, offset long, value string")
    got = sorted(tuple(r) for r in list_contents(snapshot, pushes, ["offset"]).collect())
    assert got == [("l_audit", 0, "keep"), ("l_words", 0, "w"), ("l_words", 1, "x"), ("l_words", 2, "y z"),
                   ("l_words", 3, "x"), ("l_words", 4, "old0"), ("l_words", 5, "old1")]


def test_list_contents_reads_pushes_once(spark):
    """Once put in order, pushed values are read only for their places, and they stay where they are. Lists may lack a name or pushes."""
    snapshot = spark.createDataFrame([("l", 0, "old"), (None, 0, "x"), ("m", 3, "y")], "list_key string, position long, value string")
    pushes = spark.createDataFrame([("l", 0, "a"), ("l", 1, None), (None, 2, "b"), ("n", 3, "c")], "list_key string, offset long, value string")
    lists = list_contents(snapshot, pushes, ["offset"])
    plan = lists._jdf.queryExecution().executedPlan().toString().splitlines()
    assert len([line for line in plan if "FileScan" in line and "_kf_part#" in line]) == 1
    assert not [line for line in plan if "Exchange hashpartitioning" in line and "_kf_part#" in line]
    got = {(r.list_key, r.position, r.value) for r in lists.collect()}
    assert got == {("l", 0, None), ("l", 1, "a"), ("l", 2, "old"), (None, 0, "b"), (None, 0, "x"), ("m", 3, "y"), ("n", 0, "c")}


class FileListClient:
    """A stand-in list store kept in a local JSON file, for the test only."""

    def __init__(self, path):
        self.path = path

    def push_chunk(self, list_key, values, marker):
        import fcntl
        import json
        import os
        with open(self.path + ".lock", "a") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            state = json.load(open(self.path)) if os.path.exists(self.path) else {"lists": {}, "markers": []}
            if marker in state["markers"]:
                return False
            state["markers"].append(marker)
            state["lists"][list_key] = list(reversed(values)) + state["lists"].get(list_key, [])
            json.dump(state, open(self.path, "w"))
            return True


def test_push_lists_replay_is_idempotent(spark, scratch):
    import json
    store = f"{scratch}/store.json"
    batch = spark.createDataFrame([("l_words", "x", 0), ("l_words", "y z", 1), ("l_words", "x", 2),
                                   ("l_nums", "1", 0), ("l_words", "w", 3)], "list_key string, value string, offset long")
    write = push_lists(lambda: FileListClient(store), "q", ["offset"], chunk=2)
    write(batch, 0)
    write(batch, 0)
    lists = json.load(open(store))["lists"]
    assert lists == {"l_words": ["w", "x", "y z", "x"], "l_nums": ["1"]}


def test_topic_log_round_trip(spark, scratch):
    df = spark.createDataFrame([(b"k", b"v"), (None, b"\xff"), (b"k", b"v"), (None, None)], "key binary, value binary")
    publish(df.limit(0), "parquet", path=f"{scratch}/log")
    publish(df, "parquet", path=f"{scratch}/log")
    back = published(spark, "parquet", path=f"{scratch}/log")
    assert back.count() == 4
    counts = {(r["key"], r["value"]): r["c"] for r in back.groupBy("key", "value").agg(F.count("*").alias("c")).collect()}
    assert counts == {(b"k", b"v"): 2, (None, b"\xff"): 1, (None, None): 1}
    query = publish_stream(spark.readStream.schema(df.schema).parquet(f"{scratch}/log"), f"{scratch}/ck", "parquet", path=f"{scratch}/copy")
    query.processAllAvailable()
    query.stop()
    assert published(spark, "parquet", path=f"{scratch}/copy").count() == 4


def _commits(spark, rows):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    return spark.createDataFrame([(g, t, p, o, base + dt.timedelta(minutes=m)) for g, t, p, o, m in rows],
                                 "group_id string, topic string, partition int, next_offset long, committed_at timestamp")


def test_offsets_resume_and_lag(spark):
    commits = _commits(spark, [("g", "t", 0, 5, 1), ("g", "t", 0, 3, 2), ("g", "t", 0, 3, 2), ("g", "t", 1, 9, 1),
                               ("h", "t", 1, 2, 1)])
    latest = {(r["group_id"], r["partition"]): r["committed_offset"] for r in latest_commits(commits).collect()}
    assert latest == {("g", 0): 3, ("g", 1): 9, ("h", 1): 2}
    recs = spark.createDataFrame([("t", 0, o) for o in (1, 2, 3, 4, 6)] + [("t", 1, o) for o in (0, 2, 9, 10)]
                                 + [("t", 2, 0)], "topic string, partition int, offset long")
    points = resume_points(commits, "g", "t")
    assert points == [("t", 0, 3), ("t", 1, 9)]
    read = records_after_commits(recs, points)
    assert sorted((r["partition"], r["offset"]) for r in read.collect()) == [(0, 3), (0, 4), (0, 6), (1, 9), (1, 10), (2, 0)]
    lag = {(r["group_id"], r["partition"]): (r["committed_offset"], r["end_offset"], r["lag"])
           for r in consumer_lag(recs, commits).collect()}
    assert lag == {("g", 0): (3, 7, 3), ("g", 1): (9, 11, 2), ("g", 2): (None, 1, 1),
                   ("h", 0): (None, 7, 5), ("h", 1): (2, 11, 3), ("h", 2): (None, 1, 1)}
    assert starting_offsets_json(points) == '{"t": {"0": 3, "1": 9}}'


def test_late_records_side_output(spark, data_dir, scratch):
    import os
    from keyflow.plans.records import late_arrival_flags
    flags = late_arrival_flags(spark, os.path.join(data_dir, "sf0.001"), output=scratch)
    late = spark.read.parquet(f"{scratch}/late")
    assert late.count() == flags.where("late").count() > 0


def test_a_batch_pushed_again_is_not_stored_again(spark, scratch):
    lists = ListTable(f"{scratch}/lists")
    batch = spark.range(10).selectExpr("'l' AS list_key", "CAST(id AS STRING) AS value", "'t' AS topic", "0 AS partition", "id AS offset",
                                       "timestamp_seconds(id) AS timestamp")
    for part in (batch.where("offset % 2 = 0"), batch, batch):
        lists.push(part, 0)
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/lists").count() == 10
    old = spark.createDataFrame([("l", 0, "old")], "list_key string, position long, value string")
    assert [r.value for r in lists.read(spark, old).orderBy("position").collect()] == [*map(str, range(9, -1, -1)), "old"]
