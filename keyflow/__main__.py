"""Command line: ``python -m keyflow <job> ...``.

Jobs:

* ``word-count INPUT OUTPUT`` - count space-separated tokens of the text files
  at INPUT and write ``<word> <count>`` lines to OUTPUT (overwritten).
* ``run JOB TABLES [OUTPUT]`` - run a job of :mod:`keyflow.plans` over the
  Parquet tables in TABLES and write its result as Parquet to OUTPUT, or
  print a sample when OUTPUT is omitted.
* ``stream APP --checkpoint DIR (--socket HOST:PORT | --files DIR | --kafka
  SERVERS --topic TOPIC)`` - run a streaming app of
  :mod:`keyflow.streaming.apps` and print its lines to the console; the app
  ``topic-to-list`` pushes a topic's values onto a Redis list instead
  (``--redis HOST:PORT``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from keyflow.session import build_session
from keyflow.sources.topic import parse_start


def _jobs():
    from keyflow.plans import feeds, records, topics, words
    out = {}
    for mod in (words, feeds, records, topics):
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__:
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "tables"):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyflow")
    sub = parser.add_subparsers(dest="cmd", required=True)
    wc = sub.add_parser("word-count", help="count space-separated tokens of text files")
    wc.add_argument("input")
    wc.add_argument("output")
    run = sub.add_parser("run", help="run a job over a folder of Parquet tables")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("output", nargs="?")
    st = sub.add_parser("stream", help="run a streaming app until stopped")
    st.add_argument("app")
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--socket")
    st.add_argument("--files")
    st.add_argument("--kafka")
    st.add_argument("--topic", default="test")
    st.add_argument("--starting", default="latest", type=parse_start,
                    help="where a first run starts in the topic: latest, earliest or a time such as 2026-03-05T17:40:00Z; "
                         "later runs go on from their checkpoint")
    st.add_argument("--redis", default="localhost:6379")
    args = parser.parse_args(argv)

    spark = build_session("keyflow-" + args.cmd)
    if args.cmd == "stream":
        return _stream(spark, args)
    if args.cmd == "word-count":
        from keyflow.plans.words import write_word_counts
        from keyflow.sources.files import read_lines
        write_word_counts(read_lines(spark, args.input), args.output)
        return 0
    jobs = _jobs()
    if args.job not in jobs:
        print(f"unknown job {args.job}; known: {', '.join(sorted(jobs))}", file=sys.stderr)
        return 2
    df = jobs[args.job](spark, args.tables)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(20, truncate=False)
    return 0


def _stream(spark, args) -> int:
    from keyflow.sources.files import stream_lines, stream_socket
    from keyflow.sources.topic import stream_topic
    from keyflow.streaming import apps, jobs
    if args.app == "topic-to-list":
        from keyflow.sinks.lists import RedisListClient, push_lists
        host, port = args.redis.rsplit(":", 1)
        records = stream_topic(spark, args.kafka, args.topic, args.starting)
        push = push_lists(lambda: RedisListClient(host, int(port)), "topic-to-list", ["timestamp", "partition", "offset"])
        q = jobs.topic_to_lists(records, push, f"{args.checkpoint}/push", f"{args.checkpoint}/quarantine", trigger="processingTime")
        q.awaitTermination()
        return 0
    if args.app not in apps.APPS:
        print(f"unknown app {args.app}; known: topic-to-list, {', '.join(sorted(apps.APPS))}", file=sys.stderr)
        return 2
    kind, build = apps.APPS[args.app]
    if args.kafka:
        records = stream_topic(spark, args.kafka, args.topic, args.starting)
        jobs.start_files(jobs.undecodable(records), f"{args.checkpoint}/quarantine", f"{args.checkpoint}/quarantine-log", trigger="processingTime")
        source = {"records": records, "weighted": apps.weighted_records(records),
                  "lines": records.select(F.col("value").cast("string").alias("value"))}[kind]
    else:
        if args.socket:
            host, port = args.socket.rsplit(":", 1)
            lines = stream_socket(spark, host, int(port))
        else:
            lines = stream_lines(spark, args.files)
        if kind == "records":
            print(f"{args.app} reads a topic: give --kafka", file=sys.stderr)
            return 2
        source = apps.weighted_lines(lines) if kind == "weighted" else lines
    mode = "update" if args.app in apps.UPDATING else "append"
    jobs.console_lines(build(source), "line", checkpoint=f"{args.checkpoint}/lines", mode=mode).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
