"""Deal records into shards of nearly equal bytes by sampled splitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import materialize

RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 32


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many splitters are at or below ``key``, as a balanced tree of comparisons."""
    def within(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < splitters[middle], within(low, middle)).otherwise(within(middle + 1, high))

    return within(0, len(splitters))


def _splitters(sizes: DataFrame, total: int, ranges: int) -> list[int]:
    """Boundaries of ranges of about equal bytes, from keys drawn in proportion to their records' size.

    A draw depends on the record alone, so a repeated task draws the same. About
    ``ranges * SAMPLES_PER_RANGE`` keys reach the driver, whatever the input; a record of more than a
    sample's share of all bytes counts once for each share.
    """
    share = max(1, total // (ranges * SAMPLES_PER_RANGE))
    draw = F.pmod(F.xxhash64("_id", F.lit(7)), F.lit(share))
    weight = F.floor((F.col("size") + draw) / share)
    drawn = sizes.select("_key", weight.alias("weight")).where("weight > 0")
    keys = drawn.groupBy("_key").agg(F.sum("weight").alias("weight")).orderBy("_key").collect()
    cut, seen, out = sum(r.weight for r in keys) / ranges, 0, []
    for r in keys:
        if seen >= cut * (len(out) + 1) and len(out) < ranges - 1:
            out.append(r["_key"])
        seen += r.weight
    return sorted(set(out))


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                   overhead: int = 8) -> DataFrame:
    """Give every record a ``shard`` and its ``slot`` there, so that shards hold nearly equal bytes.

    Returns ``id_col, size, text_crc32, shard, slot``. A record's size is its UTF-8 length plus
    ``overhead``; a null text has no bytes and the checksum 0, as an empty one. Records are ordered by a
    hash of their text, so equal texts mostly share a shard; a border between two shards may divide them, which
    keeps the sizes equal. Ids may be null or repeated. An empty table gives an empty result.

    Splitters cut the order into ranges. A range that turns out larger than planned, such as one text with
    very many copies, is subdivided by record, so no task holds much more than its share. Exact byte counts
    per range then place every record, so shards differ by about one record.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sizes = materialize(docs.select(
        F.col(id_col).alias("_id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_key")), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    ranged = sizes.withColumn("_range", _range_of(F.col("_key"), _splitters(sizes, total, ranges)))

    planned = max(1, 2 * total // ranges)
    loads = ranged.groupBy("_range").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > planned).collect()
    parts = {r["_range"]: -(-r["bytes"] // planned) * 2 for r in loads}
    divided = F.lit(1)
    if parts:
        table = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])
        divided = F.coalesce(F.try_element_at(table, F.col("_range")), F.lit(1))
    ranged = ranged.withColumn("_part", F.pmod(F.xxhash64("_id", F.lit(11)), divided).cast("int"))

    counts = ranged.groupBy("_range", "_part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_range", "_part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_bytes"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_rows"))
    own = Window.partitionBy("_range", "_part").orderBy("_key", "_id", "size", "text_crc32")
    running = own.rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_bytes") + F.sum("size").over(running) - F.col("size") / 2
    placed = materialize(
        ranged.join(F.broadcast(starts), ["_range", "_part"])  # at most a few rows for each range
        .withColumn("_row", F.col("_rows") + F.row_number().over(own) - 1)
        .withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
        .select("_id", "size", "text_crc32", "shard", "_row"), "placed")
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("_id").alias(id_col), "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` as one Parquet folder ``shard=<n>`` per shard, rows sorted by slot. Ids must be unique."""
    placed = shard_by_bytes(docs, shards, id_col, text_col).select(id_col, "shard", "slot")
    (docs.join(placed, id_col).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
