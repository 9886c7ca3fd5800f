"""Jobs without an exact SQL statement, checked against brute force or their error bounds."""

import os

import pytest

from keyflow.plans import feeds, records
from tests.oracle import duck

_SPACE_TOKENS = r"""
WITH cut AS (SELECT value, regexp_replace(value, ' +$', '') AS s FROM text_lines)
SELECT unnest(CASE WHEN value = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END) AS w
FROM cut
"""

_HOURLY_DISTINCT = r"""
WITH cut AS (SELECT arrived_at, value, regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS s
             FROM socket_lines WHERE feed = 'words'),
toks AS (SELECT arrived_at, unnest(CASE WHEN value = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                                        ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]') END) AS w FROM cut)
SELECT epoch(time_bucket(INTERVAL 1 HOUR, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'))::BIGINT AS h,
       count(DISTINCT w) AS n
FROM toks GROUP BY 1
"""


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_per_hour_within_five_percent(spark, folder):
    exact = dict(duck(folder).sql(_HOURLY_DISTINCT).fetchall())
    got = {int(r["window_start"].timestamp()): r["est_distinct"]
           for r in feeds.approx_distinct_words_per_hour(spark, folder).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= 0.05 * n


def _count_sessions_by_hand(rows, gap):
    """Per-key sessions closed after ``gap`` feed records without one for the key."""
    first = {}
    for seq, rid, key, w in sorted(rows):
        if rid not in first:
            first[rid] = (seq, key, w)
    kept = sorted((seq, key, w) for seq, key, w in first.values() if key is not None)
    last_pos, open_s, out = {}, {}, []
    for g, (seq, key, w) in enumerate(kept, start=1):
        if key in last_pos and g - last_pos[key] <= gap:
            s = open_s[key]
            s["last_position"], s["last_seq"] = g, seq
            s["weight_sum"] += w or 0
            s["records"] += 1
        else:
            s = {"key": key, "first_position": g, "last_position": g, "first_seq": seq, "last_seq": seq,
                 "weight_sum": w or 0, "records": 1}
            open_s[key] = s
            out.append(s)
        last_pos[key] = g
    return sorted(tuple(s[c] for c in ("key", "first_position", "last_position", "first_seq", "last_seq",
                                        "weight_sum", "records")) for s in out)


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 1000])
def test_count_sessions_match_brute_force(spark, data_dir, rows_per_bucket):
    folder = os.path.join(data_dir, "odd")
    raw = spark.read.parquet(f"{folder}/weighted_records.parquet")
    rows = [(r["arrival_seq"], r["record_id"], r["key"], r["weight"])
            for r in raw.select("arrival_seq", "record_id", "key", "weight").collect()]
    got = sorted(tuple(r) for r in records.count_session_window(spark, folder, rows_per_bucket).collect())
    assert got == _count_sessions_by_hand(rows, records.COUNT_SESSION_GAP)
