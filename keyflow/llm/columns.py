"""Columns that expressions over array elements refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, column: Column) -> DataFrame:
    """``df`` with ``column`` computed once per row.

    Spark folds a plain column into the expressions that use it. A function applied to each element of an
    array would then compute it anew for every element. Passing it through ``explode`` prevents that.
    """
    return df.select("*", F.explode(F.array(column)).alias(name))
