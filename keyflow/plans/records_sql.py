"""DuckDB statements stating what the record jobs return, over ``weighted_records``.

Each statement is the plain relational definition of one job (first arrivals,
then per-key windows or scans), used to check the Spark plans.
"""

_KEPT = r"""
WITH first AS (
  SELECT * FROM weighted_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrival_seq) = 1
), kept AS (SELECT * FROM first WHERE key IS NOT NULL)
"""

# Total weight and record count per key.
GROUPED_WEIGHT_SUM_SQL = _KEPT + r"""
SELECT key, coalesce(sum(weight), 0)::BIGINT AS weight_sum, count(*)::BIGINT AS records
FROM kept GROUP BY key
"""

# Running weight per key along arrival order.
RUNNING_WEIGHT_SUM_SQL = _KEPT + r"""
SELECT arrival_seq, record_id, key,
       coalesce(sum(weight) OVER (PARTITION BY key ORDER BY arrival_seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT AS running_sum
FROM kept
"""

# Count windows of three records firing every third record.
TUMBLING_COUNT_SUM_SQL = _KEPT + r"""
SELECT key, n, window_sum FROM (
  SELECT key, row_number() OVER w AS n,
         coalesce(sum(weight) OVER (w ROWS 2 PRECEDING), 0)::BIGINT AS window_sum
  FROM kept WINDOW w AS (PARTITION BY key ORDER BY arrival_seq))
WHERE n % 3 = 0
"""

# Count windows of at most three records firing every second record.
SLIDING_COUNT_SUM_SQL = _KEPT + r"""
SELECT key, n, window_sum FROM (
  SELECT key, row_number() OVER w AS n,
         coalesce(sum(weight) OVER (w ROWS 2 PRECEDING), 0)::BIGINT AS window_sum
  FROM kept WINDOW w AS (PARTITION BY key ORDER BY arrival_seq))
WHERE n % 2 = 0
"""

_COUNT_REPORT = r"""'key:' || key || ' value: ' || window_sum::VARCHAR
       || '| maxTimeStamp :9223372036854775807,292278994-08-17 07:12:55.807' AS report"""

# Tumbling count windows with their report lines.
TUMBLING_COUNT_REPORT_SQL = (r"SELECT key, n, window_sum, " + _COUNT_REPORT
                             + " FROM (" + TUMBLING_COUNT_SUM_SQL + ")")

# Sliding count windows with their report lines.
SLIDING_COUNT_SUM_REPORT_SQL = (r"SELECT key, n, window_sum, " + _COUNT_REPORT
                                + " FROM (" + SLIDING_COUNT_SUM_SQL + ")")

_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"

# 10-second tumbling event-time windows per key.
TUMBLING_TIME_SUM_SQL = _KEPT + rf"""
SELECT key, time_bucket(INTERVAL 10 SECOND, event_ts, {_EPOCH}) AS window_start,
       time_bucket(INTERVAL 10 SECOND, event_ts, {_EPOCH}) + INTERVAL 10 SECOND AS window_end,
       coalesce(sum(weight), 0)::BIGINT AS window_sum, count(*)::BIGINT AS records
FROM kept WHERE event_ts IS NOT NULL GROUP BY ALL
"""

# 10-second event-time windows starting every 5 seconds, per key.
SLIDING_TIME_SUM_SQL = _KEPT + rf"""
, starts AS (
  SELECT key, weight, time_bucket(INTERVAL 5 SECOND, event_ts, {_EPOCH}) - to_seconds(5 * i) AS window_start
  FROM kept, range(2) r(i) WHERE event_ts IS NOT NULL)
SELECT key, window_start, window_start + INTERVAL 10 SECOND AS window_end,
       coalesce(sum(weight), 0)::BIGINT AS window_sum, count(*)::BIGINT AS records
FROM starts GROUP BY ALL
"""

_REPORT_TIME = "strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g')"


def _time_report(start: str, end: str) -> str:
    return ("'key:' || key || ' value: ' || window_sum::VARCHAR || '| window_start :' || "
            + _REPORT_TIME.format(c=start) + " || '  window_end :' || " + _REPORT_TIME.format(c=end))


# 10-second tumbling processing-time windows per key, with report lines.
TUMBLING_TIME_REPORT_SQL = _KEPT + rf"""
, w AS (
  SELECT key, time_bucket(INTERVAL 10 SECOND, arrival_ts, {_EPOCH}) AS window_start,
         time_bucket(INTERVAL 10 SECOND, arrival_ts, {_EPOCH}) + INTERVAL 10 SECOND AS window_end,
         coalesce(sum(weight), 0)::BIGINT AS window_sum
  FROM kept GROUP BY ALL)
SELECT key, window_start, window_end, window_sum, {_time_report("window_start", "window_end")} AS report
FROM w
"""

# 10-second processing-time windows every 5 seconds per key, with report lines.
SLIDING_TIME_SUM_REPORT_SQL = _KEPT + rf"""
, starts AS (
  SELECT key, weight, time_bucket(INTERVAL 5 SECOND, arrival_ts, {_EPOCH}) - to_seconds(5 * i) AS window_start
  FROM kept, range(2) r(i)),
w AS (
  SELECT key, window_start, window_start + INTERVAL 10 SECOND AS window_end,
         coalesce(sum(weight), 0)::BIGINT AS window_sum
  FROM starts GROUP BY ALL)
SELECT key, window_start, window_end, window_sum, {_time_report("window_start", "window_end")} AS report
FROM w
"""


def _sessions(ts: str, extra_filter: str) -> str:
    return _KEPT + rf"""
, f AS (
  SELECT key, weight, {ts} AS t,
         CASE WHEN lag({ts}) OVER w IS NULL OR {ts} - lag({ts}) OVER w > INTERVAL 10 SECOND
              THEN 1 ELSE 0 END AS s
  FROM kept WHERE {extra_filter} WINDOW w AS (PARTITION BY key ORDER BY {ts})),
g AS (
  SELECT *, sum(s) OVER (PARTITION BY key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f),
sess AS (
  SELECT key, min(t) AS session_start, max(t) + INTERVAL 10 SECOND AS session_end,
         coalesce(sum(weight), 0)::BIGINT AS window_sum, count(*)::BIGINT AS records
  FROM g GROUP BY key, sid)
"""


# Event-time sessions per key with a 10-second gap.
SESSION_TIME_SUM_SQL = _sessions("event_ts", "event_ts IS NOT NULL") + r"""
SELECT key, session_start, session_end, window_sum, records FROM sess
"""

# Processing-time sessions per key with a 10-second gap.
SESSION_WEIGHT_SUM_SQL = _sessions("arrival_ts", "TRUE") + r"""
SELECT key, session_start, session_end, window_sum AS weight_sum, records FROM sess
"""

# Processing-time sessions per key with report lines.
SESSION_REPORT_SQL = _sessions("arrival_ts", "TRUE") + rf"""
SELECT key, session_start, session_end, window_sum,
       {_time_report("session_start", "session_end")} AS report
FROM sess
"""

# Lateness of each first delivery behind the latest earlier event time.
LATE_ARRIVAL_FLAGS_SQL = r"""
WITH first AS (
  SELECT * FROM weighted_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrival_seq) = 1
), m AS (
  SELECT arrival_seq, record_id, epoch_us(event_ts) AS e,
         max(epoch_us(event_ts)) OVER (ORDER BY arrival_seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM first)
SELECT arrival_seq, record_id,
       CASE WHEN mark IS NOT NULL AND e IS NOT NULL THEN greatest(mark - e, 0) END::BIGINT AS behind_us,
       CASE WHEN mark IS NOT NULL AND e IS NOT NULL THEN greatest(mark - e, 0) > 60000000 END AS late
FROM m
"""

# Contents of each 10-second event-time window per key, in arrival order.
TIME_WINDOW_CONTENTS_SQL = _KEPT + rf"""
SELECT key, time_bucket(INTERVAL 10 SECOND, event_ts, {_EPOCH}) AS window_start,
       time_bucket(INTERVAL 10 SECOND, event_ts, {_EPOCH}) + INTERVAL 10 SECOND AS window_end,
       list(record_id ORDER BY arrival_seq) AS record_ids,
       list(weight ORDER BY arrival_seq) AS weights
FROM kept WHERE event_ts IS NOT NULL GROUP BY ALL
"""

# Contents of each three-by-two count-window firing per key, in n order.
COUNT_WINDOW_CONTENTS_SQL = _KEPT + r"""
, n AS (SELECT key, record_id, weight, row_number() OVER (PARTITION BY key ORDER BY arrival_seq) AS n FROM kept),
firing AS (SELECT key, n AS m FROM n WHERE n % 2 = 0)
SELECT f.key, f.m AS n, list(r.record_id ORDER BY r.n) AS record_ids, list(r.weight ORDER BY r.n) AS weights
FROM firing f JOIN n r ON r.key = f.key AND r.n BETWEEN f.m - 2 AND f.m
GROUP BY f.key, f.m
"""

# First delivery of every record, unchanged.
DEDUP_WEIGHTED_RECORDS_SQL = r"""
SELECT record_id, arrival_seq, key, weight, event_ts, arrival_ts FROM weighted_records
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrival_seq) = 1
"""

# 10-second tumbling processing-time windows per key with records and report lines.
IDLE_WINDOW_SQL = _KEPT + rf"""
, w AS (
  SELECT key, time_bucket(INTERVAL 10 SECOND, arrival_ts, {_EPOCH}) AS window_start,
         time_bucket(INTERVAL 10 SECOND, arrival_ts, {_EPOCH}) + INTERVAL 10 SECOND AS window_end,
         coalesce(sum(weight), 0)::BIGINT AS window_sum, count(*)::BIGINT AS records
  FROM kept GROUP BY ALL)
SELECT key, window_start, window_end, window_sum, records,
       {_time_report("window_start", "window_end")} AS report
FROM w
"""

# The same running totals over the feed in which one key dominates.
HOT_KEY_RUNNING_WEIGHT_SUM_SQL = RUNNING_WEIGHT_SUM_SQL.replace("weighted_records", "hot_key_records")

# What 10-second event-time windows lose to late records under several watermark delays.
WATERMARK_DELAY_SQL = _KEPT + rf"""
, timed AS (
  SELECT key, weight, time_bucket(INTERVAL 10 SECOND, event_ts, {_EPOCH}) AS start,
         max(event_ts) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM kept WHERE event_ts IS NOT NULL),
judged AS (
  SELECT d AS delay_s, key, start, weight, coalesce(start + INTERVAL 10 SECOND <= mark - to_seconds(d), FALSE) AS lost
  FROM timed, (VALUES (0), (10), (60), (120), (7200), (21600)) delays(d)),
windows AS (
  SELECT delay_s, count(*) FILTER (lost) AS lost, sum(weight) FILTER (lost) AS weight, count(*) AS records
  FROM judged GROUP BY delay_s, key, start)
SELECT delay_s, sum(lost)::BIGINT AS lost_records, coalesce(sum(weight), 0)::BIGINT AS lost_weight,
       count(*) FILTER (lost > 0) AS short_windows, count(*) FILTER (lost = records) AS lost_windows
FROM windows GROUP BY delay_s
"""

# Each record of the hot-key feed with its processing-time session and place in it.
SESSION_CONTENTS_SQL = r"""
WITH kept AS (
  SELECT * FROM (SELECT * FROM hot_key_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY arrival_seq) = 1)
  WHERE key IS NOT NULL),
gaps AS (SELECT *, coalesce(arrival_ts - lag(arrival_ts) OVER w > INTERVAL 10 SECOND, FALSE) AS cut
         FROM kept WINDOW w AS (PARTITION BY key ORDER BY arrival_ts, arrival_seq)),
numbered AS (SELECT *, count(*) FILTER (cut) OVER (PARTITION BY key ORDER BY arrival_ts, arrival_seq) AS session FROM gaps)
SELECT arrival_seq, record_id, key, min(arrival_ts) OVER s AS session_start, max(arrival_ts) OVER s + INTERVAL 10 SECOND AS session_end,
       row_number() OVER (PARTITION BY key, session ORDER BY arrival_ts, arrival_seq) AS pos, weight
FROM numbered WINDOW s AS (PARTITION BY key, session)
"""
