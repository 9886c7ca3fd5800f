"""Stateful streams must run when Python workers cannot import this package.

The state functions are shipped to workers by value; a worker started
outside the repository (as on a cluster without the package installed) must
still be able to run them.
"""

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent("""
    import datetime as dt, sys, tempfile
    sys.path.insert(0, {repo!r})
    from pyspark.sql import SparkSession, functions as F
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "2").config("spark.sql.session.timeZone", "UTC").getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    from keyflow.sources.files import stream_table
    from keyflow.streaming import jobs
    d = tempfile.mkdtemp(dir={scratch!r})
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, i, "k" + str(i % 2), i % 5, base + dt.timedelta(seconds=i), base + dt.timedelta(seconds=i))
            for i in range(1, 9)]
    df = spark.createDataFrame(rows, "arrival_seq long, record_id long, key string, weight int, "
                                     "event_ts timestamp, arrival_ts timestamp")
    df.coalesce(1).write.parquet(d + "/in/p0")
    s = stream_table(spark, d + "/in", df.schema)
    jobs.finish(jobs.running_sum_stage(s, d + "/run", d + "/ck1"))
    jobs.finish(jobs.count_window_stage(s, d + "/cnt", d + "/ck2", 3, 2))
    print("rows", spark.read.parquet(d + "/run").count(), spark.read.parquet(d + "/cnt").count())
""")


def test_state_functions_run_without_the_package_on_workers():
    scratch = tempfile.mkdtemp(prefix="keyflow-ship-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=REPO, scratch=scratch)], cwd=scratch,
                          env=env, capture_output=True, text=True, timeout=600)
    assert "rows 8 4" in done.stdout, done.stderr[-3000:]
