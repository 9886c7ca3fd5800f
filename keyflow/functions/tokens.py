"""Tokenizing lines the way Java's ``String.split(regex)`` does.

Java keeps leading and inner empty tokens but drops trailing ones; an empty
line gives one empty token and a line made only of separators gives none.
Spark's ``split`` keeps trailing empty tokens, so the trailing run of
separators is stripped first. Everything stays a JVM column expression, so
tokenizing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The single space character U+0020.
SPACE = " "
# Java's \s class: space, tab, line feed, vertical tab, form feed, carriage
# return. No-break and ideographic spaces are not in it.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: Column | str, sep: str = SPACE) -> Column:
    """``array<string>`` of the tokens of ``line`` split on the regex ``sep``.

    A null line gives null (and so no tokens after ``explode``).
    """
    line = _col(line)
    stripped = F.regexp_replace(line, f"(?:{sep})+\\z", "")
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep, -1)))


def tokens(df: DataFrame, line: str = "value", sep: str = SPACE,
           keep: list[str] | tuple[str, ...] = (), token: str = "token",
           pos: str | None = "pos") -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``token``."""
    arr = split_tokens(line, sep)
    if pos is None:
        return df.select(*keep, F.explode(arr).alias(token))
    return df.select(*keep, F.posexplode(arr).alias(pos, token))


def word_counts(df: DataFrame, line: str = "value", sep: str = SPACE,
                word: str = "word", cnt: str = "cnt") -> DataFrame:
    """Occurrences of each distinct token over all lines.

    Plans as scan, generate, partial hash aggregate, exchange, final hash
    aggregate: hot words are combined map-side before the shuffle.
    """
    return (df.select(F.explode(split_tokens(line, sep)).alias(word))
            .groupBy(word).agg(F.count(F.lit(1)).alias(cnt)))
