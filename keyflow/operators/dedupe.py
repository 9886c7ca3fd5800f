"""Removing redelivered records.

Two kinds of repeats occur in feeds: a *redelivery*, the same record arriving
again later (same id, later arrival), and an *exact copy* of a log record
(same topic, partition and offset, every field equal).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_arrival(df: DataFrame, id_col: str = "record_id", order_col: str = "arrival_seq") -> DataFrame:
    """Keep, for each ``id_col``, the row with the smallest ``order_col``.

    Planned as ``row_number() = 1``: Spark adds a partial group limit before
    the shuffle, so a record delivered a million times leaves each map task as
    one row, and a final limit after it.
    """
    w = Window.partitionBy(id_col).orderBy(F.col(order_col).asc())
    return (df.withColumn("_kf_rn", F.row_number().over(w))
            .where(F.col("_kf_rn") == 1).drop("_kf_rn"))


def distinct_copies(df: DataFrame) -> DataFrame:
    """One row per group of identical rows (a hash aggregate on all columns).

    Copies are combined map-side, so a hot group of copies costs one row per
    map task in the shuffle.
    """
    return df.distinct()


def distinct_by(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per distinct ``cols``; for groups of exact copies any row is the row."""
    return df.dropDuplicates(cols)
