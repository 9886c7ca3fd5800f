"""Jobs over lines read from socket feeds (``socket_lines``).

The ``numbers`` feed should carry one integer from 1 to 10 per line and the
``words`` feed free text. Time is ``arrived_at``, the processing time stamped
at ingest, so windows here are processing-time windows replayed from the
stamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.tokens import WHITESPACE, split_tokens
from keyflow.functions.weights import seeded_weight
from keyflow.session import run_folder
from keyflow.sources.files import read_table

TABLE = "socket_lines"
SLIDE_SIZE, SLIDE_EVERY = "5 seconds", "1 second"
BLOCK = 4096  # sliding windows of one token that are counted together
# The texts the number feeder sends: the integers one to ten.
VALID_NUMBERS = ("1", "2", "3", "4", "5", "6", "7", "8", "9", "10")
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
WEIGHT_SEED = 42
HOUR_US = 3_600_000_000

# Stand-in weights of number-feed lines: md5 of '42:<arrival_id>', first 8 hex digits, mod 10.
SEEDED_WEIGHT_SQL = r"""
SELECT arrival_id, value AS key,
       (('0x' || substr(md5('42:' || arrival_id::VARCHAR), 1, 8))::UBIGINT % 10)::INTEGER AS weight
FROM socket_lines WHERE feed = 'numbers'
"""

# Validity of number-feed lines: one trailing CR dropped, then exactly '1'..'10'.
NUMBER_QUARANTINE_SQL = r"""
SELECT arrival_id, arrived_at, value,
       CASE WHEN v IN ('1','2','3','4','5','6','7','8','9','10') THEN v::INTEGER END AS number,
       v IN ('1','2','3','4','5','6','7','8','9','10') AS valid
FROM (SELECT *, CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END AS v
      FROM socket_lines WHERE feed = 'numbers')
"""

_WS = r"[ \t\n\x0B\f\r]"


def _sliding_sql(feed: str, token: str) -> str:
    return rf"""
WITH cut AS (
  SELECT arrived_at, value, regexp_replace(value, '{_WS}+$', '') AS s
  FROM socket_lines WHERE feed = '{feed}'),
toks AS (
  SELECT arrived_at, unnest(CASE WHEN value = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                                 ELSE regexp_split_to_array(s, '{_WS}') END) AS tok
  FROM cut),
starts AS (
  SELECT tok, time_bucket(INTERVAL 1 SECOND, arrived_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')
              - to_seconds(i) AS window_start
  FROM toks, range(5) r(i))
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, tok AS {token}, count(*)::BIGINT AS cnt
FROM starts GROUP BY ALL
"""


# Whitespace tokens of the words feed per 5-second window sliding every second.
SLIDING_WORD_COUNT_SQL = _sliding_sql("words", "word")
# Number texts of the numbers feed per 5-second window sliding every second.
SLIDING_NUMBER_FREQUENCY_SQL = _sliding_sql("numbers", "value")


def _sliding_token_counts(spark: SparkSession, tables: str, feed: str, token: str) -> DataFrame:
    lines = read_table(spark, tables, TABLE).where(F.col("feed") == feed)
    toks = lines.select("arrived_at", F.explode(split_tokens("value", WHITESPACE)).alias(token))
    return sliding_counts(toks, "arrived_at", token)


def sliding_counts(toks: DataFrame, ts: str, token: str, size: str = SLIDE_SIZE,
                   slide: str = SLIDE_EVERY) -> DataFrame:
    """Occurrences of each token per sliding window (batch form).

    An occurrence is shuffled and sorted once, not once for each window that it falls into: it adds one from its first
    window on and takes it away after its last. A frequent token's windows are dealt out in blocks.
    """
    at, width, step = F.unix_micros(ts), _micros(size), _micros(slide)
    spans = toks.where(F.col(ts).isNotNull()).select(
        token, (_whole(at - width, step) + 1).alias("_first"), _whole(at, step).alias("_last"))
    blocks = F.sequence(_whole(F.col("_first"), F.lit(BLOCK)), _whole(F.col("_last"), F.lit(BLOCK)))
    dealt = spans.select("*", F.explode(blocks).alias("_block")).repartition(token, "_block")
    start = F.greatest("_first", F.col("_block") * BLOCK)
    end = F.least(F.col("_last") + 1, (F.col("_block") + 1) * BLOCK)
    changes = dealt.select(token, "_block", F.inline(F.array(
        F.struct(start.alias("_at"), F.lit(1).alias("_change")), F.struct(end.alias("_at"), F.lit(-1).alias("_change")))))
    along = Window.partitionBy(token, "_block").orderBy("_at")
    so_far = F.sum("_change").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = changes.select(token, "_at", so_far.alias("cnt"), F.lead("_at").over(along).alias("_next"))
    out = counts.where("cnt > 0 AND _next > _at").select(token, "cnt", F.explode(F.sequence("_at", F.col("_next") - 1)).alias("_window"))
    return out.select(F.timestamp_micros(F.col("_window") * step).alias("window_start"),
                      F.timestamp_micros(F.col("_window") * step + width).alias("window_end"), token, "cnt")


def _micros(interval: str) -> Column:
    return F.expr(f"unix_micros(timestamp_seconds(0) + INTERVAL {interval})")


def _whole(value: Column, unit: Column) -> Column:
    """How many whole ``unit`` lie below ``value``, in integers."""
    return ((value - F.pmod(value, unit)) / unit).cast("bigint")


def sliding_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Whitespace tokens of the words feed per 5-second window sliding every second."""
    return _sliding_token_counts(spark, tables, "words", "word")


def sliding_number_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Each number text of the numbers feed per 5-second window sliding every second."""
    return _sliding_token_counts(spark, tables, "numbers", "value")


def approx_distinct_words_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct whitespace tokens of the words feed per hour of arrival.

    A HyperLogLog++ sketch per hour, merged across partitions: memory per
    window is fixed, however many tokens arrive.
    """
    lines = read_table(spark, tables, TABLE).where(F.col("feed") == "words")
    toks = lines.select("arrived_at", F.explode(split_tokens("value", WHITESPACE)).alias("word"))
    out = toks.groupBy(F.window("arrived_at", "1 hour").alias("_kf_w")).agg(
        F.approx_count_distinct("word", DISTINCT_RSD).alias("est_distinct"))
    return out.select(F.col("_kf_w.start").alias("window_start"), F.col("_kf_w.end").alias("window_end"),
                      F.col("est_distinct").cast("bigint"))


def seeded_weight_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Each number-feed line as a key with a reproducible weight from 0 to 9."""
    lines = read_table(spark, tables, TABLE).where(F.col("feed") == "numbers")
    return lines.select("arrival_id", F.col("value").alias("key"),
                        seeded_weight("arrival_id", WEIGHT_SEED).alias("weight"))


def check_numbers(lines: DataFrame) -> DataFrame:
    """Validate number lines: after one trailing CR is dropped, exactly '1'..'10'."""
    v = F.regexp_replace("value", "\r\\z", "")
    ok = v.isin(*VALID_NUMBERS)
    return lines.select("arrival_id", "arrived_at", "value",
                        F.when(ok, v.cast("int")).alias("number"), ok.alias("valid"))


def number_feed_quarantine(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Split number-feed lines into a clean output and a quarantine output.

    Checks run once and are written to ``<output>/checked``; the clean and
    quarantine outputs are then filtered from that table, and the checked
    table is returned.
    """
    out = output or run_folder(spark, "number_feed_quarantine")
    checked = check_numbers(read_table(spark, tables, TABLE).where(F.col("feed") == "numbers"))
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    done = spark.read.parquet(f"{out}/checked")
    done.where("valid").write.mode("overwrite").parquet(f"{out}/clean")
    done.where("NOT valid").write.mode("overwrite").parquet(f"{out}/quarantine")
    return done


def hourly_gains(toks: DataFrame, ts: str, token: str, most: int = 10) -> DataFrame:
    """Per clock hour in UTC, the ``most`` tokens whose count grew most against the hour before.

    Each count goes out twice, as its hour's own and as the next hour's previous one, so both meet in one aggregate
    instead of a join. Ranks use only the best rows of each task. Ties go to the larger count, then to the lower token.
    """
    hour = (F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(HOUR_US))).alias("hour")
    counts = toks.groupBy(hour, token).agg(F.count(F.lit(1)).alias("cnt"))
    none = F.lit(0).cast("bigint")
    both = counts.select(token, F.inline(F.array(
        F.struct("hour", F.col("cnt").alias("now"), none.alias("before")),
        F.struct((F.col("hour") + HOUR_US).alias("hour"), none.alias("now"), F.col("cnt").alias("before")))))
    grown = (both.groupBy("hour", token).agg(F.sum("now").alias("cnt"), F.sum("before").alias("prev_cnt"))
             .withColumn("gain", F.col("cnt") - F.col("prev_cnt")).where("gain > 0"))
    best = Window.partitionBy("hour").orderBy(F.desc("gain"), F.desc("cnt"), token)
    ranked = grown.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select(F.timestamp_micros("hour").alias("hour_start"), "rank", token, "cnt", "prev_cnt", "gain")


def trending_words(spark: SparkSession, tables: str) -> DataFrame:
    """The ten words of the words feed that gained most in each hour."""
    lines = read_table(spark, tables, TABLE).where(F.col("feed") == "words")
    words = lines.select("arrived_at", F.explode(F.split("value", WHITESPACE)).alias("word")).where("word <> ''")
    return hourly_gains(words, "arrived_at", "word")


# Per hour, the ten words of the words feed whose count grew most against the hour before.
TRENDING_WORDS_SQL = rf"""
WITH words AS (
  SELECT date_trunc('hour', arrived_at) AS hour, unnest(regexp_split_to_array(value, '{_WS}')) AS word
  FROM socket_lines WHERE feed = 'words'),
counts AS (SELECT hour, word, count(*) AS cnt FROM words WHERE word <> '' GROUP BY ALL)
SELECT a.hour AS hour_start, row_number() OVER (PARTITION BY a.hour ORDER BY a.cnt - coalesce(b.cnt, 0) DESC, a.cnt DESC, a.word)::INT AS rank,
       a.word, a.cnt, coalesce(b.cnt, 0) AS prev_cnt, a.cnt - coalesce(b.cnt, 0) AS gain
FROM counts a LEFT JOIN counts b ON b.word = a.word AND b.hour = a.hour - INTERVAL 1 HOUR
WHERE a.cnt > coalesce(b.cnt, 0) QUALIFY rank <= 10
"""
