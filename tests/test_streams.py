"""Streaming jobs on small hand-made feeds: restarts, cuts, idle emission."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from keyflow.sinks.lists import push_lists
from keyflow.sources.files import stream_lines, stream_table
from keyflow.streaming import jobs
from keyflow.streaming.stateful import Shape, keyed_windows
from keyflow.streaming.clocked import with_ticks

SCHEMA = "arrival_seq long, record_id long, key string, weight int, event_ts timestamp, arrival_ts timestamp"
UTC = dt.timezone.utc


def _rows(spec):
    """(seq, record_id, key, weight) tuples with times one second apart."""
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    return [(s, r, k, w, base + dt.timedelta(seconds=s), base + dt.timedelta(seconds=s)) for s, r, k, w in spec]


# key:value records in arrival order; record 11 is a later copy of record 2
# (under another key), record 12 a copy of record 5 arriving in the same file.
FEED = _rows([(1, 1, "a", 1), (2, 2, "b", 10), (3, 3, "a", 2), (4, 4, "a", 3), (5, 5, "b", 20),
              (6, 6, "a", 4), (7, 7, "c", 9), (8, 8, "a", 5), (9, 9, "a", 6), (10, 10, "a", 7),
              (11, 2, "z", 99), (12, 5, "b", 20)])


def _since(t, base):
    """Seconds from ``base`` to ``t``; collected timestamps are naive UTC."""
    return (t.replace(tzinfo=UTC) - base).total_seconds()


def _arrive(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _dedupe(spark, src, root):
    """Run the dedupe over what arrived and return its output as a stream."""
    schema = spark.createDataFrame([], SCHEMA).schema
    jobs.finish(jobs.dedupe_stage(stream_table(spark, src, schema), f"{root}/first", f"{root}/ck-first"))
    return stream_table(spark, f"{root}/first", schema)


def _replay(spark, scratch, stage, cuts=((0, 3), (3, 8), (8, 12))):
    """Deliver FEED in files cut at ``cuts``; all queries stop and restart after each."""
    for n, (lo, hi) in enumerate(cuts):
        _arrive(spark, FEED[lo:hi], f"{scratch}/in", f"part-{n:03d}")
        stage(_dedupe(spark, f"{scratch}/in", f"{scratch}/run"), f"{scratch}/run")
    return f"{scratch}/run"


LAST = dt.datetime(2100, 1, 1, tzinfo=UTC)


def _replay_clocked(spark, scratch, rows, start, parts=6, schema="key string, weight int, arrival_ts timestamp"):
    """Deliver ``rows`` in many micro-batches with a restart after each, then one that only moves the clock."""
    types = spark.createDataFrame([], schema).schema
    cuts = [len(rows) * i // parts for i in range(parts + 1)]
    last = tuple(LAST if f.dataType.typeName() == "timestamp" else None for f in types.fields)
    for i, part in enumerate([*(rows[lo:hi] for lo, hi in zip(cuts, cuts[1:])), [last]]):
        spark.createDataFrame(part, schema).write.parquet(f"{scratch}/in/p{i}")
        jobs.finish(start(stream_table(spark, f"{scratch}/in", types)))


def test_first_arrivals_across_batches(spark, scratch):
    root = _replay(spark, scratch, lambda first, root: None)
    got = sorted((r["record_id"], r["arrival_seq"], r["key"]) for r in spark.read.parquet(f"{root}/first").collect())
    assert got == [(i, i, k) for i, k in zip(range(1, 11), "abaabacaaa")]


def test_running_totals_survive_restart(spark, scratch):
    root = _replay(spark, scratch, lambda kept, root: jobs.finish(
        jobs.running_sum_stage(kept, f"{root}/out", f"{root}/ck-out")))
    got = {}
    for r in spark.read.parquet(f"{root}/out").orderBy("arrival_seq").collect():
        got.setdefault(r["key"], []).append(r["running_sum"])
    assert got == {"a": [1, 3, 6, 10, 15, 21, 28], "b": [10, 30], "c": [9]}


def test_running_totals_are_kept_without_python(spark, scratch):
    """Null weights, a missing key, equal weights and a key that rests for a while; only Spark's aggregate has state."""
    schema = "arrival_seq long, record_id long, key string, weight int"
    parts = [[(1, 1, "a", None), (2, 2, None, 4), (3, 3, "a", 5), (4, 4, "b", -7)], [(5, 5, "b", 7), (6, 6, None, None), (7, 7, "b", 7)],
             [(8, 8, "a", 5), (9, 9, None, 1), (10, 10, "", 0)]]
    for i, part in enumerate(parts):
        df = spark.createDataFrame(part, schema)
        df.write.parquet(f"{scratch}/in/p{i}")
        query = jobs.running_sum_stage(stream_table(spark, f"{scratch}/in", df.schema), f"{scratch}/out", f"{scratch}/ck")
        jobs.finish(query)
        assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["stateStoreSave"]
    got = jobs.read_batches(spark, f"{scratch}/out").orderBy("arrival_seq").collect()
    assert [tuple(r) for r in got] == [(1, 1, "a", 0), (2, 2, None, 4), (3, 3, "a", 5), (4, 4, "b", -7), (5, 5, "b", 0), (6, 6, None, 4),
                                       (7, 7, "b", 7), (8, 8, "a", 10), (9, 9, None, 5), (10, 10, "", 0)]


@pytest.mark.parametrize("size,slide,want", [
    (3, 3, {("a", 3): 6, ("a", 6): 15}),
    (3, 2, {("a", 2): 3, ("a", 4): 9, ("a", 6): 15, ("b", 2): 30}),
])
def test_count_windows_survive_restart(spark, scratch, size, slide, want):
    root = _replay(spark, scratch, lambda kept, root: jobs.finish(
        jobs.count_window_stage(kept, f"{root}/out", f"{root}/ck-out", size, slide)))
    got = {(r["key"], r["n"]): r["window_sum"] for r in spark.read.parquet(f"{root}/out").collect()}
    assert got == want


def test_fan_out_sums_and_reports(spark, scratch):
    root = _replay(spark, scratch, lambda kept, root: jobs.finish(
        jobs.count_window_fan_out(kept, f"{root}/sums", f"{root}/reports", f"{root}/ck-out", 3, 2)))
    sums = {(r["key"], r["n"]): r["window_sum"] for r in jobs.read_batches(spark, f"{root}/sums").collect()}
    reports = {(r["key"], r["n"]): r["report"] for r in jobs.read_batches(spark, f"{root}/reports").collect()}
    assert sums == {("a", 2): 3, ("a", 4): 9, ("a", 6): 15, ("b", 2): 30}
    assert reports[("b", 2)].startswith("key:b value: 30| maxTimeStamp :9223372036854775807,")


def _until(query, table, want, timeout_s=120):
    """Let a live query run until its memory table holds ``want`` rows."""
    end = time.time() + timeout_s
    while table().count() < want and time.time() < end and query.exception() is None:
        time.sleep(0.3)
    query.stop()
    return table().collect()


def test_clocked_windows_and_sessions_emit_while_idle(spark, scratch):
    """Rows stamped on arrival; what they opened must close with no later row arriving."""
    df = spark.createDataFrame([("k", 1), ("k", 2), ("j", 5)], "key string, weight int")
    df.coalesce(1).write.parquet(f"{scratch}/in/p0")
    for name, build in [("idle_windows", lambda s: jobs.clocked_window_reports(s, 2).select("key", "window_sum", "records")),
                        ("idle_sessions", lambda s: jobs.clocked_session_lines(s, 1).select("key", "weight_sum", "records"))]:
        stamped = stream_table(spark, f"{scratch}/in", df.schema).withColumn("arrival_ts", F.current_timestamp())
        query = (build(with_ticks(stamped, "arrival_ts")).writeStream.format("memory").queryName(name)
                 .option("checkpointLocation", f"{scratch}/ck-{name}").start())
        got = _until(query, lambda: spark.table(name), 2)
        assert sorted(tuple(r) for r in got) == [("j", 5, 1), ("k", 3, 2)]


def test_clocked_sessions_survive_cuts(spark, scratch):
    """Sessions cut by micro-batches stay whole; a row exactly one gap later joins."""
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [(k, w, base + dt.timedelta(seconds=s)) for k, w, s in
            [("k", 1, 0.0), ("j", 7, 1.0), ("k", 2, 5.0), ("k", 3, 15.0), ("k", 4, 25.5), ("k", None, 30.0)]]
    _replay_clocked(spark, scratch, rows, lambda s: jobs.start_files(
        jobs.clocked_session_lines(s, 10), f"{scratch}/out", f"{scratch}/ck"))
    got = sorted((r["key"], _since(r["session_start"], base), _since(r["session_end"], base),
                  r["weight_sum"], r["records"], r["line"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("j", 1, 11, 7, 1, "(j,7)"), ("k", 0, 25, 6, 3, "(k,6)"), ("k", 25.5, 40, 4, 2, "(k,4)")]


def test_word_count_upserts_equal_batch(spark, scratch):
    from keyflow.functions.tokens import word_counts
    texts = ["a b  c", "", "   ", "b a", "The the a.", " x", "a\tb c"]
    for i, (lo, hi) in enumerate([(0, 2), (2, 5), (5, 7)]):
        spark.createDataFrame([(t,) for t in texts[lo:hi]], "value string").coalesce(1).write.text(f"{scratch}/in/p{i}")
        if i != 1:
            jobs.finish(jobs.word_count_upserts(stream_lines(spark, f"{scratch}/in/*", 1),
                                                f"{scratch}/table", f"{scratch}/ck"))
    got = sorted(tuple(r) for r in jobs.word_count_table(f"{scratch}/table").read(spark).select("word", "cnt").collect())
    want = sorted(tuple(r) for r in word_counts(spark.createDataFrame([(t,) for t in texts], "value string")).collect())
    assert got == want


def test_event_time_windows_drop_records_behind_watermark(spark, scratch):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)

    def rec(seq, rid, key, w, s):
        t = base + dt.timedelta(seconds=s)
        return (seq, rid, key, w, t, t)

    # Spark drops rows behind the watermark of the previous micro-batch, so the
    # late rows come two batches after the one that moves the watermark.
    first = [rec(1, 1, "a", 1, 0), rec(2, 2, "a", 2, 5), rec(3, 3, "a", 4, 200)]
    more = [rec(6, 6, "a", 16, 205)]
    late = [rec(4, 4, "a", 8, 1), rec(5, 1, "a", 1, 0)]
    flush = [rec(7, 7, "\u0000end", 0, 100000)]
    for i, part in enumerate([first, more, late, flush]):
        _arrive(spark, part, f"{scratch}/in", f"p{i}")
    schema = spark.createDataFrame([], SCHEMA).schema
    stream = stream_table(spark, f"{scratch}/in", schema, max_files_per_trigger=1)
    jobs.finish(jobs.start_files(jobs.event_time_windows(stream, "10 seconds", watermark="30 seconds"),
                                 f"{scratch}/out", f"{scratch}/ck"))
    got = sorted((_since(r["window_start"], base), r["window_sum"], r["records"])
                 for r in spark.read.parquet(f"{scratch}/out").where("key = 'a'").collect())
    assert got == [(0, 3, 2), (200, 20, 2)]


def test_running_word_count_stream_matches_batch(spark, scratch):
    from keyflow.plans.topics import running_word_counts, word_occurrences
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    vals = [b"a b", b"b  a", b"\xff\xfe", None, b"", b"a a", b"c "]
    rows = [(None, v, "test", i % 2, i, base + dt.timedelta(seconds=i), 0) for i, v in enumerate(vals)]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    df = spark.createDataFrame(rows, schema)
    df.coalesce(1).write.parquet(f"{scratch}/in/p0")
    stream = stream_table(spark, f"{scratch}/in", df.schema)
    jobs.finish(jobs.running_word_count_stream(stream, f"{scratch}/out", f"{scratch}/ck"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out")
                 .select("partition", "offset", "pos", "word", "running_cnt").collect())
    want = sorted(tuple(r) for r in running_word_counts(word_occurrences(df)).collect())
    assert got == want
    assert ("a", 4) in {(w, c) for _, _, _, w, c in got}


def test_running_word_count_stream_spreads_a_frequent_word(spark, scratch, monkeypatch):
    """Counts go on after a restart, and no task gets all occurrences of a word, not even through Python."""
    def state(*args):
        raise AssertionError("a word's occurrences of a micro-batch went to one task")

    monkeypatch.setattr(jobs.stateful, "running_totals", state)
    schema = "value binary, topic string, partition int, offset long, timestamp timestamp"
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    for part in range(3):
        rows = [(b"a a b" if i % 2 else b"a", "test", 0, i, base + dt.timedelta(seconds=i)) for i in range(part * 50, part * 50 + 50)]
        df = spark.createDataFrame([*rows, rows[0]], schema)
        df.write.parquet(f"{scratch}/in/p{part}")
        jobs.finish(jobs.running_word_count_stream(stream_table(spark, f"{scratch}/in", df.schema), f"{scratch}/out", f"{scratch}/ck"))
    got = jobs.read_batches(spark, f"{scratch}/out").orderBy("offset", "pos").collect()
    assert [r["running_cnt"] for r in got if r["word"] == "a"] == list(range(1, 226))
    assert [r["running_cnt"] for r in got if r["word"] == "b"] == list(range(1, 76))


def test_sliding_token_counts_stream_matches_batch(spark, scratch):
    from keyflow.functions.tokens import WHITESPACE
    from keyflow.plans.feeds import sliding_counts
    from keyflow.functions.tokens import split_tokens
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    lines = [("a b", 0.2), ("b\tb", 1.7), ("", 2.0), ("a\r", 6.5), (" a", 30.0)]
    df = spark.createDataFrame([(v, base + dt.timedelta(seconds=s)) for v, s in lines], "value string, arrived_at timestamp")
    _replay_clocked(spark, scratch, [tuple(r) for r in df.collect()], lambda s: jobs.start_files(
        jobs.sliding_token_counts(s, WHITESPACE), f"{scratch}/out", f"{scratch}/ck"), schema="value string, arrived_at timestamp")
    out = spark.read.parquet(f"{scratch}/out")
    got = sorted((r["window_start"], r["word"], r["cnt"]) for r in out.collect())
    toks = df.select("arrived_at", F.explode(split_tokens("value", WHITESPACE)).alias("word"))
    want = sorted((r["window_start"], r["word"], r["cnt"]) for r in sliding_counts(toks, "arrived_at", "word").collect())
    assert got == want
    assert "(b,2)" in {r["line"] for r in out.collect()}


def test_console_pairs_print(spark, scratch, capsys):
    df = spark.createDataFrame([("a", 1)], "key string, weight int")
    df.write.parquet(f"{scratch}/in/p0")
    jobs.finish(jobs.console_pairs(stream_table(spark, f"{scratch}/in", df.schema), "key", "weight",
                                   checkpoint=f"{scratch}/ck", trigger="availableNow"))
    assert capsys.readouterr().out == "(a,1)\n"


def test_topic_to_lists_quarantines_and_pushes(spark, scratch):
    import json
    from tests.test_sinks import FileListClient
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    vals = [b"x", b"y z", None, b"\xc3\x28", b"x", b"w"]
    rows = [(None, v, "test", 0, i, base + dt.timedelta(seconds=i), 0) for i, v in enumerate(vals)]
    rows.append(rows[1])
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    df = spark.createDataFrame(rows, schema)
    df.coalesce(1).write.parquet(f"{scratch}/in/p0")
    store = f"{scratch}/store.json"
    for i in range(2):  # the second time, a copy of a pushed record arrives in a micro-batch of its own
        push = push_lists(lambda: FileListClient(store), "t2l", ["timestamp", "partition", "offset"])
        jobs.finish(jobs.topic_to_lists(stream_table(spark, f"{scratch}/in", df.schema), push, f"{scratch}/ck", f"{scratch}/quarantine"))
        spark.createDataFrame(rows[:1], schema).write.parquet(f"{scratch}/in/again{i}")
    assert json.load(open(store))["lists"] == {"l_words": ["w", "x", "y z", "x"]}
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 2


def test_console_prints_every_line(spark, scratch, capsys):
    spark.range(3000).selectExpr("concat('line ', id) AS line").write.parquet(f"{scratch}/in")
    lines = stream_table(spark, f"{scratch}/in", spark.read.parquet(f"{scratch}/in").schema)
    jobs.finish(jobs.console_lines(lines, "line", f"{scratch}/chk", trigger="availableNow"))
    assert sorted(capsys.readouterr().out.split("\n")[:-1]) == sorted(f"line {i}" for i in range(3000))


# Kinds of windows over the made-up feed below, with sizes other than those of the jobs.
SHAPES = [Shape("time", "time", 4), Shape("sliding", "time", 6, 2), Shape("session", "session", 3), Shape("count", "count", 4, 3)]


def _plain_windows(rows):
    """Each window of SHAPES as (kind, key, start, end, n) and its rows; times are whole seconds."""
    found = {}
    for key in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == key]
        for kind, size, slide in (("time", 4, 4), ("sliding", 6, 2)):
            for start in range(-size, 200, slide):
                if held := [r for r in own if start <= r[3] < start + size]:
                    found[kind, key, start, start + size, None] = held
        session = []
        for row in [*own, None]:
            if session and (row is None or row[3] - session[-1][3] > 3):
                found["session", key, session[0][3], session[-1][3] + 3, None] = session
                session = []
            session = [*session, row]
        for n in range(3, len(own) + 1, 3):
            found["count", key, None, None, n] = own[max(0, n - 4):n]
    return found


def test_windows_of_all_kinds_and_user_functions_survive_restarts(spark, scratch):
    import random
    draw, now, rows = random.Random(3), 0, []
    for i in range(90):
        now += draw.choice([0, 0, 1, 1, 2, 5])
        rows.append((i, draw.choice("ab"), draw.choice([None, 1, 2, 5]), now))
    base = dt.datetime(1970, 1, 1, tzinfo=UTC)
    stored = [(seq, key, weight, base + dt.timedelta(seconds=at)) for seq, key, weight, at in rows]

    def contents(window, held):
        yield (window["kind"], window["key"], window["start"], window["end"], window["n"], [r["seq"] for r in held])

    def both(stream):
        jobs.finish(jobs.start_files(keyed_windows(stream, "key", "arrival_ts", "seq", "weight", SHAPES), f"{scratch}/sums", f"{scratch}/ck1"))
        return jobs.start_files(keyed_windows(stream, "key", "arrival_ts", "seq", None, SHAPES, contents, ["seq"],
                                              "kind string, key string, first long, until long, n long, seqs array<long>"), f"{scratch}/rows", f"{scratch}/ck2")

    _replay_clocked(spark, scratch, stored, both, parts=4, schema="seq long, key string, weight int, arrival_ts timestamp")
    want = _plain_windows(rows)

    def seconds(t):
        return None if t is None else round(_since(t, base))

    sums = [((r["kind"], r["key"], seconds(r["window_start"]), seconds(r["window_end"]), r["n"]), r["window_sum"])
            for r in spark.read.parquet(f"{scratch}/sums").collect()]
    assert len(sums) == len(want) and dict(sums) == {w: sum(r[2] or 0 for r in held) for w, held in want.items()}
    held = [((r["kind"], r["key"], *(None if t is None else t // 1_000_000 for t in (r["first"], r["until"])), r["n"]), r["seqs"])
            for r in spark.read.parquet(f"{scratch}/rows").collect()]
    assert len(held) == len(want) and dict(held) == {w: [r[0] for r in rows] for w, rows in want.items()}


def test_printed_lines_come_to_the_driver_compressed(spark, capsys, monkeypatch):
    rows = spark.range(2000).select(F.concat(F.lit("key:5 value: 9| window_start :2026-03-02 10:00:"), "id").alias("line"))
    fetched, kind = [], type(rows)
    fetch = kind.toLocalIterator
    monkeypatch.setattr(kind, "toLocalIterator", lambda self, *a: (fetched.append(len(r[0])) or r for r in fetch(self, *a)))
    jobs.print_lines(F.col("line"))(rows, 0)
    assert len(capsys.readouterr().out) == sum(len(r.line) + 1 for r in rows.collect()) > 5 * sum(fetched)


def test_start_offsets_read_the_log_once(spark, scratch):
    """Streams join the offsets in every micro-batch, which must not read the log again. Copies and missing starts change nothing."""
    from keyflow.sources.topic import from_offsets, start_offsets
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [("t", p, o, base + dt.timedelta(seconds=s)) for p, o, s in [(0, 0, 1), (0, 1, 9), (0, 1, 9), (0, 2, 3), (1, 0, 2)]]
    spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp").write.parquet(f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log")
    starts = start_offsets(log, base + dt.timedelta(seconds=5))
    assert not set(starts.inputFiles()) & set(log.inputFiles())
    assert sorted((r.partition, r.offset) for r in from_offsets(log, starts).collect()) == [(0, 1), (0, 1), (0, 2)]
    assert from_offsets(log, start_offsets(log, base + dt.timedelta(seconds=10))).count() == 0


def test_start_at_a_time(spark):
    """Each partition starts at its first record of that time or later and then takes older stamps too."""
    from keyflow.sources.topic import from_offsets, parse_start, start_offsets, start_options
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    stamps = {0: [0, 5, 12, 9, 20], 1: [1, 2, 3], 2: [30, 1]}
    log = spark.createDataFrame([("t", p, i * 2, base + dt.timedelta(seconds=s)) for p, all_ in stamps.items() for i, s in enumerate(all_)],
                                "topic string, partition int, offset long, timestamp timestamp")
    got = from_offsets(log, start_offsets(log, base + dt.timedelta(seconds=10)))
    assert sorted((r.partition, r.offset) for r in got.collect()) == [(0, 4), (0, 6), (0, 8), (2, 0), (2, 2)]
    assert start_options(parse_start("latest")) == {"startingOffsets": "latest"}
    at = start_options(parse_start("2026-03-02T00:00:00"))
    assert at == start_options(parse_start("2026-03-02T01:00:00+01:00"))
    assert at["startingTimestamp"] == "1772409600000" and at["startingOffsetsByTimestampStrategy"] == "latest"
