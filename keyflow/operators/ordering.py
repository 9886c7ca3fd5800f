"""Numbering rows along a total order without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import materialize


def number_by_range(rows: DataFrame, keys: list[str], order: list[str], pos: str = "pos", size: str = "size",
                    earlier: DataFrame | None = None, sizes: bool = False) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Add each row's place ``pos`` (from 0) among the rows of its ``keys`` along ``order``, and their number ``size``.

    Ranges of the whole order go to different tasks, so a key with most of the rows is spread over many. Each task
    numbers its own rows, and the counts of the ranges before are added. ``order`` must tell all rows of a key apart.

    ``earlier`` has ``keys`` and ``total``, the number of rows that a key had before these; places then go on from there.

    With ``sizes``, also returns a table of ``keys`` and ``size``, for which the rows are not read again.
    """
    cut = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    placed = materialize(cut.withColumn("_kf_part", F.spark_partition_id()).withColumn("_kf_row", F.monotonically_increasing_id()), "ordered")
    keyed = placed.withColumn("_kf_key", F.struct(F.lit(0), *keys))  # equal also where keys are null
    ranges = keyed.groupBy("_kf_key", "_kf_part").agg(F.min("_kf_row").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy("_kf_key")
    before = F.coalesce(F.sum("rows").over(whole.orderBy("_kf_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("_kf_key", F.col("_kf_part").alias("_kf_range"), (before - F.col("first")).alias("_kf_shift"), F.sum("rows").over(whole).alias(size))
    if earlier is not None:
        known = earlier.select(F.struct(F.lit(0), *keys).alias("_kf_known"), "total")
        ranges = (ranges.join(known, ranges["_kf_key"].eqNullSafe(known["_kf_known"]), "left")
                  .withColumn("_kf_shift", F.col("_kf_shift") + F.coalesce("total", F.lit(0))).drop("_kf_known", "total"))
    # Stored, so that Spark knows how small they are before it would shuffle the rows for the join.
    ranges = materialize(ranges, "ranges")
    same = keyed["_kf_key"].eqNullSafe(ranges["_kf_key"]) & (keyed["_kf_part"] == ranges["_kf_range"])
    numbered = keyed.join(ranges, same).select(*rows.columns, (F.col("_kf_row") + F.col("_kf_shift")).alias(pos), size)
    return (numbered, ranges.select(*[F.col("_kf_key")[k].alias(k) for k in keys], size).distinct()) if sizes else numbered
