"""Rebuild conversations from a log of events and render them for training.

An event belongs to a message of a conversation and has a sequence number. ``start`` opens a message,
``delta`` adds text to it, ``edit`` replaces its text, and ``regenerate`` discards it for the deltas that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.columns import with_computed

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Hide control strings in a text; ``unescape`` restores it."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def fold_messages(events: DataFrame) -> DataFrame:
    """The final messages of ``events(conv_id, seq, message, kind, role, text)``.

    Returns ``conv_id, seq, role, text``; ``seq`` is a message's first. An event delivered twice counts
    once. Null roles and texts are empty. The role is the one of the first event.
    """
    log = events.select("conv_id", "message", F.struct(
        "seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role")).alias("event"))
    folded = log.distinct().groupBy("conv_id", "message").agg(F.sort_array(F.collect_list("event")).alias("log"))
    last = F.array_max(F.transform(F.filter("log", lambda e: e["kind"] != "delta"), lambda e: e["seq"]))
    live = F.filter("log", lambda e: F.col("_last").isNull() | (e["seq"] >= F.col("_last")))
    return with_computed(folded, "_last", last).select(
        "conv_id", F.col("log")[0]["seq"].alias("seq"), F.col("log")[0]["role"].alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def render_conversations(events: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    A message is rendered as its role after a start mark, a line feed, its text, an end mark and a line
    feed. Control strings inside texts and roles are escaped, so the marks can't be forged. ``loss_spans``
    has the start and end (exclusive), in code points, of every text of ``trained_role``.
    """
    messages = fold_messages(events)
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("&#10;"))
    parts = messages.select("conv_id", "seq", "role", escape(F.col("text")).alias("body"),
                            F.concat(F.lit(START), role, F.lit("\n")).alias("head"))
    length = F.length("head") + F.length("body") + len(END) + 1
    before = F.sum("_length").over(Window.partitionBy("conv_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1))
    placed = parts.withColumn("_length", length).withColumn(
        "start", (F.coalesce(before, F.lit(0)) + F.length("head")).cast("int"))
    piece = F.struct("seq", F.concat("head", "body", F.lit(END + "\n")).alias("text"), "start",
                     (F.col("start") + F.length("body")).alias("end"), (F.col("role") == trained_role).alias("trained"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    return whole.select(
        "conv_id", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        F.transform(F.filter("pieces", lambda p: p["trained"]), lambda p: F.struct(p["start"], p["end"])).alias("loss_spans"))


def parse_conversation(formatted: Column) -> Column:
    """The ``role, text`` of each message of a rendered conversation."""
    parts = F.split(formatted, r"<\|im_end\|>\n")

    def message(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        role = F.substring(head, len(START) + 1, F.length(head))
        return F.struct(unescape(F.replace(role, F.lit("&#10;"), F.lit("\n"))).alias("role"),
                        unescape(F.substring(part, F.length(head) + 2, F.length(part))).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), message)


def conversation_digests(events: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of rendered conversations, read back from the rendered text."""
    turns = parse_conversation(F.col("formatted"))
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    rendered = with_computed(render_conversations(events).withColumnRenamed("formatted", "_whole"), "formatted", F.col("_whole"))
    read = with_computed(with_computed(rendered, "_turns", turns), "_learnt", learnt)
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("_learnt").cast("long").alias("loss_chars"), F.sha2(F.col("_learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
