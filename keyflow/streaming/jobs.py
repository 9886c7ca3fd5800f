"""Streaming jobs: sources to keyed state to sinks, each with its own checkpoint.

Every query has a checkpoint folder, so it can be stopped and restarted (or
lose executors) without losing or repeating output. Finite replays use the
``availableNow`` trigger. Live jobs use a processing-time trigger and are
stopped by the caller.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.reports import count_report, pair_text, time_report
from keyflow.functions.text import decode_utf8, utf8_ok
from keyflow.functions.tokens import SPACE, split_tokens
from keyflow.operators.ordering import number_by_range
from keyflow.operators.windows import session_bounds, session_column
from keyflow.sinks.tables import MergedTable
from keyflow.streaming import stateful
from keyflow.streaming.clocked import clocked_sessions, clocked_windows
from keyflow.streaming.message_windows import apply_function, ended_windows, last_batch, open_windows


def start_files(df: DataFrame, path: str, checkpoint: str, trigger: str = "availableNow", interval: str = "1 second",
                name: str | None = None, each: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Append ``df`` to Parquet files at ``path`` (exactly once via the sink's log).

    With ``each``, the rows written are those it makes of a micro-batch's new and updated ones (see :func:`read_batches`).
    """
    if each:
        output = parquet_output(path)
        w = df.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: output(each(batch), batch_id))
    else:
        w = df.writeStream.outputMode("append").format("parquet").option("path", path)
    w = w.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if trigger == "availableNow" else w.trigger(processingTime=interval)
    return w.start()


def finish(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query to end and raise its error; stop it after ``timeout_s``, if given."""
    done = query.awaitTermination(timeout_s)
    if timeout_s is not None and not done:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def dedupe_stage(raw: DataFrame, out: str, checkpoint: str, id_col: str = "record_id",
                 order_col: str = "arrival_seq") -> StreamingQuery:
    """Write the first arrival of each record of the stream ``raw`` to ``<out>/batch=<id>``.

    A streaming aggregate keeps, for each id, its row with the smallest ``order_col`` and the micro-batches that
    held it. A record goes out in the first of them alone, so later copies add nothing. Copies are combined before
    the shuffle and ids are spread over all tasks. State holds one row for each id, so pass only the columns needed.
    A replayed batch overwrites its own folder; start readers of ``out`` once this query has finished.
    """
    rows = raw.withColumn("_kf_batch", F.current_timestamp())  # the same for all rows of a micro-batch
    firsts = rows.groupBy(id_col).agg(F.min_by(F.struct(*raw.columns), order_col).alias("row"),
                                      F.min("_kf_batch").alias("first"), F.max("_kf_batch").alias("last"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")

    return (firsts.where("first = last").select("row.*").writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def running_sum_stage(kept: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Per-record running weight totals per key, written to ``out`` (see :func:`read_batches`)."""
    def sums(batch: DataFrame) -> DataFrame:
        return stateful.running_totals(batch, "key", "arrival_seq", "weight", keep=["arrival_seq", "record_id", "key"], total="total")

    rows = kept.select("arrival_seq", "record_id", "key", "weight")
    return start_files(stateful.with_totals(rows, "key", "weight", "total"), out, checkpoint, each=sums)


def count_window_stage(kept: DataFrame, out: str, checkpoint: str, size: int, slide: int | None = None,
                       report: bool = False) -> StreamingQuery:
    """Count-window firings per key (optionally with report lines), appended to ``out``."""
    sums = stateful.count_windows(kept.select("key", "arrival_seq", "weight"), "key", "arrival_seq",
                                  "weight", size, slide)
    if report:
        sums = sums.withColumn("report", count_report("key", "window_sum"))
    return start_files(sums, out, checkpoint)


def fan_out(outputs: dict[str, callable]):
    """A ``foreachBatch`` function writing one computed batch to several outputs.

    The batch is persisted once, each projection is written, and the batch is
    released, so the window computation runs once per micro-batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for _, sink in outputs.items():
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def parquet_output(path: str, select: list | None = None):
    """A fan-out output appending (optionally projected) rows to ``path`` once per batch id."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        part = batch.select(*select) if select else batch
        part.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return sink


def count_window_fan_out(kept: DataFrame, sums_path: str, reports_path: str, checkpoint: str,
                         size: int, slide: int | None = None) -> StreamingQuery:
    """One count-window computation delivered as sums and as report lines.

    Each output folder holds one subfolder per micro-batch id, overwritten if
    a batch is replayed, so a retried batch writes the same files again.
    """
    sums = stateful.count_windows(kept.select("key", "arrival_seq", "weight"), "key", "arrival_seq",
                                  "weight", size, slide)
    both = sums.withColumn("report", count_report("key", "window_sum"))
    writer = fan_out({"sums": parquet_output(sums_path, ["key", "n", "window_sum"]),
                      "reports": parquet_output(reports_path, ["key", "n", "report"])})
    return (both.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def print_lines(*lines: Column):
    """A fan-out output that prints the text columns ``lines`` of each row to the console, one below the other.

    Lines come to the driver compressed, one partition at a time.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                text = "".join(f"{line}\n" for line in batch.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(text.encode())], pa.binary())], ["lines"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        for row in batch.select(F.concat_ws("\n", *lines)).mapInArrow(packed, "lines binary").toLocalIterator():
            print(zlib.decompress(row[0]).decode(), end="", flush=True)

    return sink


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written by :func:`parquet_output`, without the batch columns."""
    return spark.read.parquet(path).drop("_batch", "batch")


def clocked_window_reports(rows: DataFrame, size_s: float, slide_s: float | None = None, ts: str = "arrival_ts") -> DataFrame:
    """Processing-time windows of a stream of records (see :mod:`keyflow.streaming.clocked`) with report lines."""
    wins = clocked_windows(rows, "key", ts, "weight", size_s, slide_s)
    return wins.withColumn("report", time_report("key", "window_sum", "window_start", "window_end"))


def clocked_session_lines(rows: DataFrame, gap_s: float, ts: str = "arrival_ts") -> DataFrame:
    """Processing-time sessions of a stream of records with ``(key,sum)`` and report lines."""
    sess = clocked_sessions(rows, "key", ts, "weight", gap_s)
    return sess.select("*", pair_text("key", "weight_sum").alias("line"),
                       time_report("key", "weight_sum", "session_start", "session_end").alias("report"))


def event_time_windows(raw: DataFrame, size: str, slide: str | None = None, watermark: str = "1 minute",
                       ts: str = "event_ts") -> DataFrame:
    """Event-time window sums per key with a watermark (append mode).

    Redeliveries within the watermark are dropped by record id; records that
    arrive behind the watermark are dropped, which bounds the state.
    """
    rows = (raw.where(F.col("key").isNotNull() & F.col(ts).isNotNull())
            .withWatermark(ts, watermark).dropDuplicatesWithinWatermark(["record_id"]))
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    agg = rows.groupBy("key", win.alias("w")).agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("window_sum"),
        F.count(F.lit(1)).alias("records"))
    return agg.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "window_sum", "records")


def event_time_sessions(raw: DataFrame, gap_s: float = 10, watermark: str = "1 minute",
                        ts: str = "event_ts") -> DataFrame:
    """Event-time session sums per key with a watermark (append mode)."""
    rows = (raw.where(F.col("key").isNotNull() & F.col(ts).isNotNull())
            .withWatermark(ts, watermark).dropDuplicatesWithinWatermark(["record_id"]))
    agg = rows.groupBy("key", session_column(ts, gap_s).alias("s")).agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("window_sum"),
        F.count(F.lit(1)).alias("records"))
    return agg.select("key", *session_bounds("s"), "window_sum", "records")


def word_count_table(path: str) -> MergedTable:
    """The table that :func:`word_count_upserts` keeps: a word's largest count is its latest."""
    return MergedTable(path, ("word",), "cnt", newest=True)


def word_count_upserts(lines: DataFrame, table: str, checkpoint: str, sep: str = SPACE, console: bool = False) -> StreamingQuery:
    """Word counts of a stream of lines, kept current in the table at ``table``.

    A streaming aggregate holds each word's count in state; every micro-batch
    adds the words whose counts changed to the table (update mode), so
    a restart neither loses nor double counts a line. With ``console``, these words
    are also printed as ``(word,count)`` lines.
    """
    current = word_count_table(table)
    outputs = {"table": lambda batch, _: current.merge(batch)}
    if console:
        outputs["console"] = print_lines(pair_text("word", "cnt"))
    counts = (lines.select(F.explode(split_tokens("value", sep)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))

    return (counts.writeStream.outputMode("update").foreachBatch(fan_out(outputs))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def console_lines(df: DataFrame, line: str, checkpoint: str | None = None, trigger: str = "processingTime",
                  interval: str = "1 second", mode: str = "append") -> StreamingQuery:
    """Print every row of the text column ``line`` of a stream, whole, to the console.

    Rows come to the driver one partition at a time.
    """
    w = df.select(line).writeStream.foreachBatch(print_lines(F.col(line))).outputMode(mode)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger == "availableNow" else w.trigger(processingTime=interval)
    return w.start()


def console_pairs(df: DataFrame, first: str, second: str, checkpoint: str | None = None,
                  trigger: str = "processingTime") -> StreamingQuery:
    """Print ``(first,second)`` lines of a stream to the console."""
    return console_lines(df.select(pair_text(first, second).alias("line")), "line", checkpoint, trigger=trigger)


def sliding_token_counts(lines: DataFrame, sep: str, token: str = "word", ts: str = "arrived_at",
                         size_s: float = 5, slide_s: float = 1) -> DataFrame:
    """Token counts of a stream of stamped lines per sliding processing-time window.

    Each window is emitted once, after its end (see :mod:`keyflow.streaming.clocked`); lines without text only
    move the clock. Emits ``window_start``, ``window_end``, ``token``, ``cnt`` and the console line ``(token,cnt)``.
    """
    toks = lines.select(ts, F.explode_outer(split_tokens("value", sep)).alias(token))
    wins = clocked_windows(toks, token, ts, None, size_s, slide_s, out="cnt")
    return wins.select("window_start", "window_end", token, "cnt", pair_text(token, "cnt").alias("line"))


def clocked_window_fan_out(rows: DataFrame, sums_path: str, reports_path: str, checkpoint: str,
                           size_s: float, slide_s: float | None = None, ts: str = "arrival_ts") -> StreamingQuery:
    """Processing-time windows computed once and delivered as sums and as report lines."""
    writer = fan_out({"sums": parquet_output(sums_path, ["key", "window_start", "window_end", "window_sum"]),
                      "reports": parquet_output(reports_path, ["key", "window_start", "report"])})
    return (clocked_window_reports(rows, size_s, slide_s, ts).writeStream.foreachBatch(writer)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def topic_to_lists(records: DataFrame, push, checkpoint: str, quarantine: str, list_key: str = "l_words",
                   trigger: str = "availableNow") -> StreamingQuery:
    """Push every decodable value of a log stream onto the head of ``list_key``, once for each record.

    ``push`` takes a micro-batch and its id: :meth:`keyflow.sinks.lists.ListTable.push`, which keeps the lists as a
    table, or what :func:`keyflow.sinks.lists.push_lists` gives for a key-value store.

    Each micro-batch sets aside null and undecodable values (with their
    partition, offset and raw bytes) under ``<quarantine>/batch=<id>``, then
    pushes the rest in (timestamp, partition, offset) order. Both kinds of
    store know what a batch has pushed already, so a batch may come again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        # Dealt by record once, a batch can be merged into a table of records any number of times without another shuffle.
        batch = batch.withColumn("value_text", decode_utf8("value")).repartition("topic", "partition", "offset")
        batch.persist()
        try:
            (batch.where(F.col("value_text").isNull()).select("partition", "offset", "value")
             .write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}"))
            push(batch.where(F.col("value_text").isNotNull())
                 .select(F.lit(list_key).alias("list_key"), F.col("value_text").alias("value"),
                         "timestamp", "topic", "partition", "offset"), batch_id)
        finally:
            batch.unpersist()

    needed = records.select("topic", "partition", "offset", "timestamp", "value")
    once = needed.dropDuplicates(["topic", "partition", "offset"])  # copies of a record are equal
    w = once.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger == "availableNow" else w.trigger(processingTime="1 second")
    return w.start()


def _word_occurrences(records: DataFrame) -> DataFrame:
    text = records.select("partition", "offset", F.unix_micros("timestamp").alias("ts_us"), decode_utf8("value").alias("text"))
    return text.select("partition", "offset", "ts_us", F.posexplode(split_tokens("text", SPACE)).alias("pos", "word"))


def running_word_totals(records: DataFrame) -> DataFrame:
    """For every word occurrence of a log stream, that word's count so far: ``partition, offset, pos, word, running_cnt``.

    Copies of a record count once, and values that are not valid UTF-8 give no words (see :func:`undecodable`). Within a
    micro-batch the occurrences are ordered by timestamp, partition, offset and position; across micro-batches, by arrival.
    One task handles a word's occurrences of a micro-batch; for large ones use :func:`running_word_count_stream`.
    """
    words = _word_occurrences(records.dropDuplicates(["topic", "partition", "offset"]))
    return stateful.running_counts(words, "word", ["ts_us", "partition", "offset", "pos"], ["partition", "offset", "pos", "word"])


def running_word_count_stream(records: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """The rows of :func:`running_word_totals`, written to ``out`` (see :func:`read_batches`), for micro-batches of any size.

    A frequent word's occurrences are numbered by many tasks. Each word's total is kept in the table ``<out>-totals``. It is
    merged last, so a micro-batch that comes again is worked out again or, if it was done, left out.
    """
    totals = MergedTable(f"{out}-totals", ("word",), "batch", newest=True)
    output = parquet_output(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = last_batch(totals, spark)
        if done >= batch_id:
            return
        batch.persist()
        try:
            counted = number_by_range(_word_occurrences(batch), ["word"], ["ts_us", "partition", "offset", "pos"], "before",
                                      earlier=totals.read(spark) if done >= 0 else None)
            output(counted.select("partition", "offset", "pos", "word", (F.col("before") + 1).alias("running_cnt")), batch_id)
        finally:
            batch.unpersist()
        latest = spark.read.parquet(f"{out}/batch={batch_id}").groupBy("word").agg(F.max("running_cnt").alias("total"))
        totals.merge(latest.withColumn("batch", F.lit(batch_id).cast("long")))

    stateful.state_on_disk(records.sparkSession)
    once = records.select("topic", "partition", "offset", "timestamp", "value").dropDuplicates(["topic", "partition", "offset"])
    return once.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def undecodable(records: DataFrame) -> DataFrame:
    """The records of a log stream whose value is not valid UTF-8, to be set aside as they are."""
    return records.where(~utf8_ok("value")).select("topic", "partition", "offset", "key", "value")


# The windows over the line feed: 10 seconds of the clock, sessions that end after 10 idle seconds, and three lines.
FEED_WINDOWS = [
    stateful.Shape("tumbling_time", "time", 10),
    stateful.Shape("sliding_time", "time", 10, 5),
    stateful.Shape("session", "session", 10),
    stateful.Shape("tumbling_count", "count", 3),
    stateful.Shape("sliding_count", "count", 3, 2),
]


def feed_windows(weighted: DataFrame, ts: str, order: str | list[str]) -> DataFrame:
    """All windows of :data:`FEED_WINDOWS` over one stream of ``key, weight`` rows, with report lines.

    A row is weighed once, before it reaches the windows, so it counts the same in all of them.
    """
    sums = stateful.keyed_windows(weighted, "key", ts, order, "weight", FEED_WINDOWS)
    return sums.withColumn("report", F.when(F.col("n").isNull(), time_report("key", "window_sum", "window_start", "window_end"))
                           .otherwise(count_report("key", "window_sum")))


def feed_window_stage(weighted: DataFrame, out: str, checkpoint: str, ts: str, order: str | list[str]) -> StreamingQuery:
    """:func:`feed_windows` written to ``out`` (see :func:`read_batches`) and printed: ``(key,sum)`` and the report of each window."""
    both = fan_out({"table": parquet_output(out), "console": print_lines(pair_text("key", "window_sum"), F.col("report"))})
    return (feed_windows(weighted, ts, order).writeStream.foreachBatch(both).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def message_window_reports(windows: DataFrame) -> DataFrame:
    """A user function over ended windows of messages (see :mod:`keyflow.streaming.message_windows`).

    It gets a window's messages in order and writes their weights and a report line: ``kind, key,
    window_start, window_end, n, weights``, with the line as ``report``.
    """
    def report(window, messages):
        weights = [m["weight"] for m in messages]
        yield window["kind"], window["key"], window["start"], window["end"], window["n"], weights, sum(w or 0 for w in weights)

    found = apply_function(windows, report, "kind string, key string, start long, until long, n long, weights array<int>, total long")
    rows = found.withColumns({"window_start": F.timestamp_micros("start"), "window_end": F.timestamp_micros("until")})
    line = F.when(F.col("n").isNull(), time_report("key", "total", "window_start", "window_end")).otherwise(count_report("key", "total"))
    return rows.select("kind", "key", "window_start", "window_end", "n", "weights", line.alias("report"))


def message_window_stage(weighted: DataFrame, out: str, checkpoint: str, ts: str, order: str | list[str]) -> StreamingQuery:
    """Each key's tumbling windows of 10 seconds of ``ts`` and of three messages, reported by a user function.

    The reports are written to ``out`` (see :func:`read_batches`) and printed. Open windows are kept in ``<out>-open``; they
    are merged last, so a micro-batch that comes again is worked out again or, if it was done, left out.
    """
    table = open_windows(f"{out}-open")
    outputs = fan_out({"table": parquet_output(out), "console": print_lines(F.col("report"))})

    def write(batch: DataFrame, batch_id: int) -> None:
        if last_batch(table, batch.sparkSession) >= batch_id:
            return
        batch.persist()
        try:
            ended, state = ended_windows(table, batch, "key", ts, [order] if isinstance(order, str) else order, ["weight"], 10, 3)
            outputs(message_window_reports(ended), batch_id)
            table.merge(state.withColumn("batch", F.lit(batch_id).cast("long")))
        finally:
            batch.unpersist()

    return weighted.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def record_lines(records: DataFrame) -> DataFrame:
    """The decodable values of a log stream as lines, each record once."""
    once = records.select("topic", "partition", "offset", "value").dropDuplicates(["topic", "partition", "offset"])
    return once.select(decode_utf8("value").alias("value")).where(F.col("value").isNotNull())
