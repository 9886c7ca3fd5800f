"""DuckDB statements stating what the message-log jobs return."""

_TEST = r"""
WITH rec AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'test'),
dec AS (
  SELECT *, try(decode(key)) AS key_text, try(decode(value)) AS value_text,
            (key IS NULL OR try(decode(key)) IS NOT NULL)
            AND (value IS NULL OR try(decode(value)) IS NOT NULL) AS ok
  FROM rec)
"""

# Decodable test-topic records as text.
READ_TOPIC_DECODED_SQL = _TEST + r"""
SELECT "partition", "offset", key_text, value_text, "timestamp", timestampType AS timestamp_type
FROM dec WHERE ok
"""

# Decodable test-topic values with the constant list key.
TAG_CONSTANT_KEY_SQL = _TEST + r"""
SELECT "partition", "offset", 'l_words' AS list_key, value_text AS value
FROM dec WHERE value_text IS NOT NULL
"""

# Running count of every word occurrence in log order.
RUNNING_WORD_COUNT_SQL = _TEST + r"""
, cut AS (SELECT "partition", "offset", "timestamp", value_text AS v, regexp_replace(value_text, ' +$', '') AS s
          FROM dec WHERE value_text IS NOT NULL),
arr AS (SELECT "partition", "offset", "timestamp",
               CASE WHEN v = '' THEN [''] WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ' ') END AS a
        FROM cut),
occ AS (SELECT "partition", "offset", "timestamp", (i - 1)::INTEGER AS pos, a[i] AS word
        FROM arr, range(1, len(a) + 1) t(i))
SELECT "partition", "offset", pos, word,
       count(*) OVER (PARTITION BY word ORDER BY "timestamp", "partition", "offset", pos
                      ROWS UNBOUNDED PRECEDING)::BIGINT AS running_cnt
FROM occ
"""

# The lists after pushing every decodable test-topic value onto l_words.
TOPIC_TO_LIST_SQL = _TEST + r"""
, pushes AS (SELECT "timestamp", "partition", "offset", value_text AS value FROM dec WHERE value_text IS NOT NULL),
snap AS (SELECT DISTINCT list_key, position, value FROM list_snapshot),
n AS (SELECT count(*) AS c FROM pushes)
SELECT 'l_words' AS list_key,
       (row_number() OVER (ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) - 1)::BIGINT AS position,
       value FROM pushes
UNION ALL
SELECT list_key, (position + (SELECT c FROM n))::BIGINT, value FROM snap WHERE list_key = 'l_words'
UNION ALL
SELECT list_key, position, value FROM snap WHERE list_key <> 'l_words'
"""

_LATEST = r"""
latest AS (
  SELECT group_id, topic, "partition", next_offset AS committed_offset FROM committed_offsets
  QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                             ORDER BY committed_at DESC, next_offset DESC) = 1)
"""

# Test-topic records from the group's latest commit per partition, else all.
RESUME_SQL = r"""
WITH rec AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'test'),
""" + _LATEST + r"""
SELECT r."partition", r."offset", r.key, r.value, r."timestamp"
FROM rec r LEFT JOIN (SELECT * FROM latest WHERE group_id = 'wordcount-reader' AND topic = 'test') l
  ON r."partition" = l."partition"
WHERE l.committed_offset IS NULL OR r."offset" >= l.committed_offset
"""

# Committed offset, end offset and unread records per group and partition.
CONSUMER_LAG_SQL = r"""
WITH rec AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
""" + _LATEST + r""",
stats AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM rec GROUP BY ALL),
grid AS (SELECT p.group_id, s.topic, s."partition", s.end_offset
         FROM (SELECT DISTINCT group_id, topic FROM committed_offsets) p JOIN stats s ON p.topic = s.topic)
SELECT g.group_id, g.topic, g."partition", l.committed_offset, g.end_offset::BIGINT AS end_offset,
       (SELECT count(*) FROM rec r WHERE r.topic = g.topic AND r."partition" = g."partition"
          AND (l.committed_offset IS NULL OR r."offset" >= l.committed_offset))::BIGINT AS lag
FROM grid g LEFT JOIN latest l
  ON l.group_id = g.group_id AND l.topic = g.topic AND l."partition" = g."partition"
"""

# Every record of the log once.
DEDUP_TOPIC_RECORDS_SQL = r"""
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM topic_records
"""

# Pairs of key and value of the test topic's distinct records, counted.
TOPIC_ROUND_TRIP_SQL = r"""
SELECT key, value, count(*)::BIGINT AS cnt
FROM (SELECT DISTINCT "partition", "offset", key, value FROM topic_records WHERE topic = 'test')
GROUP BY key, value
"""

# The latest record with a value per partition and key of the test topic.
LATEST_VALUE_SQL = r"""
SELECT partition, key, value, "offset", timestamp FROM (
  SELECT * FROM topic_records WHERE topic = 'test' AND key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) = 1)
WHERE value IS NOT NULL
"""

# Waits of every record for the first commit past it, per consumer group and partition.
CONSUMER_DELAY_SQL = r"""
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_records),
waits AS (
  SELECT g.group_id, r.topic, r."partition", r."offset",
         epoch_us(min(c.committed_at)) - epoch_us(any_value(r."timestamp")) AS wait
  FROM rec r JOIN (SELECT DISTINCT group_id, topic FROM committed_offsets) g USING (topic)
  LEFT JOIN committed_offsets c ON c.group_id = g.group_id AND c.topic = r.topic
       AND c."partition" = r."partition" AND c.next_offset > r."offset"
  GROUP BY ALL)
SELECT group_id, topic, "partition", count(wait)::BIGINT AS done_records, (count(*) - count(wait))::BIGINT AS pending_records,
       quantile_disc(wait, 0.5)::BIGINT AS median_wait_us, quantile_disc(wait, 0.99)::BIGINT AS p99_wait_us,
       max(wait)::BIGINT AS max_wait_us
FROM waits GROUP BY ALL
"""

# Audit messages with the latest test-topic record of their key at that time.
ENRICH_AUDIT_SQL = r"""
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM topic_records),
pairs AS (
  SELECT a."partition", a."offset", a."timestamp", a.key, a.value, t."partition" AS test_partition, t."offset" AS test_offset,
         t."timestamp" AS test_timestamp, t.value AS test_value,
         row_number() OVER (PARTITION BY a."partition", a."offset"
                            ORDER BY t."timestamp" DESC NULLS LAST, t."partition" DESC, t."offset" DESC) AS nth
  FROM rec a LEFT JOIN rec t ON t.topic = 'test' AND t.key = a.key AND t."timestamp" <= a."timestamp"
  WHERE a.topic = 'audit')
SELECT * EXCLUDE (nth) FROM pairs WHERE nth = 1
"""
