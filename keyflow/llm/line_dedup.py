"""Remove passages that repeat across texts, down to the word where copies part.

Texts are cut into lines of about three words, and the lines into chunks of about three lines. Both kinds of
borders are chosen by hashes of what stands around them, so a copied passage has the same chunks wherever it
stands. Adjoining chunks that repeat form a passage, which then grows word by word as far as both copies agree.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.columns import with_computed
from keyflow.operators.sizing import broadcast_if_small
from keyflow.session import materialize

SPACES = (" ", "\n", "\t")
MARK = "\x01"
UNSPACED = r"[\x01\x{3000}-\x{9fff}]"  # texts with these can't be cut by marks
WORD_END = r"(?<=[ \n\t\x{3000}-\x{9fff}])"  # each Chinese or Japanese character is a word
REACH = 24  # words compared at first beyond each end of a passage
BLOCK = 128  # words of an earlier copy that are read together


def split_words(text: Column) -> Column:
    """The words of a text, each with one space after it; joined without a separator they give the text."""
    marked = text
    for space in SPACES:
        marked = F.replace(marked, F.lit(space), F.lit(space + MARK))
    return F.when(F.rlike(text, F.lit(UNSPACED)), F.split(text, WORD_END)).otherwise(F.split(marked, MARK))


def bare_words(text: Column) -> Column:
    """The words of ``split_words`` without the space, tab or line break after each."""
    plain = F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\t"), F.lit(" "))
    unspaced = F.transform(split_words(text), lambda w: F.rtrim(F.translate(w, "\n\t", "  ")))
    return F.when(F.rlike(text, F.lit(UNSPACED)), unspaced).otherwise(F.split(plain, " "))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _parts(values: Column) -> Column:
    """Ranges ``first, last`` that cover ``values``; each but the first starts at one below its neighbours."""
    low = F.filter(F.sequence(F.lit(1), F.size(values)), lambda i: (F.get(values, i) < F.get(values, i - 1)) & (F.get(values, i) <= F.get(values, i + 1)))
    return _with(low, lambda borders: F.zip_with(
        F.array_prepend(borders, F.lit(0)), F.array_append(borders, F.size(values)),
        lambda first, last: F.struct(first.alias("first"), last.alias("last"))))


def _hashes(values: Column, parts: Column) -> Column:
    return F.transform(parts, lambda part: F.xxhash64(F.slice(values, part["first"] + 1, part["last"] - part["first"])))


def fingerprint(lines: Column) -> Column:
    """A number that chunks with equal lines share. Others may share it too, so it only proposes copies."""
    return F.xxhash64(lines)


def _chunks_of(starts: Column, lines: Column) -> Column:
    rolling = F.transform(lines, lambda line, i: F.xxhash64(line, F.get(lines, i + 1)))
    return F.transform(_with(rolling, _parts), lambda c: F.struct(
        F.get(starts, c["first"])["first"].alias("first"), F.get(starts, c["last"] - 1)["last"].alias("last"),
        fingerprint(F.slice(lines, c["first"] + 1, c["last"] - c["first"])).alias("hash")))


def line_chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per chunk: ``id``, ``first`` and ``last`` word (exclusive), and the ``hash`` of its lines.

    A line starts at a word whose hash is below its neighbours'. A chunk starts at a line where the hash rolling
    over two lines is below its neighbours. Chunks thus have two lines or more, unless the text has only one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text <> ''")
    hashed = F.transform(bare_words(F.col("text")), lambda w: F.xxhash64(w))
    chunks = _with(hashed, lambda words: _with(_parts(words), lambda starts: _with(
        _hashes(words, starts), lambda lines: _chunks_of(starts, lines))))
    return texts.select("id", F.inline(chunks))


def _agreeing(ours: Column, theirs: Column) -> Column:
    """How many words two lists have in common from their start on."""
    same = F.zip_with(ours, theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return (F.array_position(F.array_append(same, F.lit(False)), F.lit(False)) - 1).cast("int")


def _numbered_runs(ranges: DataFrame) -> DataFrame:
    """``ranges`` with a ``run`` number: ranges of a text that overlap or adjoin share one."""
    by_text = Window.partitionBy("id").orderBy("first", "last")
    reached = F.max("last").over(by_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")
    return ranges.withColumn("apart", apart).withColumn("run", F.sum("apart").over(by_text.rowsBetween(Window.unboundedPreceding, 0)))


def _stretches(later: DataFrame) -> DataFrame:
    """Repeated chunks joined where both copies go on: ``id, first, last`` stand ``shift`` words further on in the text ``source``."""
    before = F.lag(F.struct("source", "shift", "last")).over(Window.partitionBy("id").orderBy("first"))
    apart = (~before.eqNullSafe(F.struct("source", "shift", F.col("first").alias("last")))).cast("int")
    total = F.sum("apart").over(Window.partitionBy("id").orderBy("first").rowsBetween(Window.unboundedPreceding, 0))
    return later.withColumn("apart", apart).withColumn("stretch", total).groupBy("id", "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("source").alias("source"), F.min("shift").alias("shift"))


def _place(doc: Column, first: Column, last: Column) -> Column:
    return F.struct(doc.alias("id"), first.cast("int").alias("first"), last.cast("int").alias("last"))


def _bodies(stretches: DataFrame) -> DataFrame:
    """Pairs of places that compare whole stretches.

    The earlier copy is read in blocks that start at multiples of ``BLOCK``, so it is read once for all its later copies.
    ``skip`` is the number of words in the block ahead of the copy.
    """
    start, end = F.col("first") + F.col("shift"), F.col("last") + F.col("shift")
    cut = stretches.withColumn("block", F.explode(F.sequence(start - start % BLOCK, end - 1, F.lit(BLOCK))))
    first, last = F.greatest(start, "block"), F.least(end, F.col("block") + BLOCK)
    return cut.select(_place(F.col("id"), first - F.col("shift"), last - F.col("shift")).alias("ours"),
                      _place(F.col("source"), F.col("block"), F.col("block") + BLOCK).alias("theirs"),
                      (first - F.col("block")).cast("int").alias("skip"), F.lit(None).cast("boolean").alias("ahead"))


def _ends(ends: DataFrame, reach: int) -> DataFrame:
    """Pairs of places that compare the ``reach`` words beyond each end."""
    def beyond(doc: str, at: str) -> Column:
        return _place(F.col(doc), F.when(F.col("ahead"), F.greatest(F.col(at) - reach, F.lit(0))).otherwise(F.col(at)),
                      F.when(F.col("ahead"), F.col(at)).otherwise(F.col(at) + reach))

    return ends.select(beyond("id", "at").alias("ours"), beyond("source", "source_at").alias("theirs"), F.lit(0).alias("skip"), "ahead")


def _read(docs: DataFrame, pairs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``pairs`` with the words of both places, ``our_text`` and ``their_text``. A place without words gives null."""
    theirs = pairs.select(F.col("theirs").alias("ours")).distinct()
    wanted = pairs.unionByName(theirs, allowMissingColumns=True).groupBy("ours.id").agg(F.collect_list(F.struct(*pairs.columns)).alias("places"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(
        broadcast_if_small(materialize(wanted, "places")), "id")
    words = with_computed(texts, "words", bare_words(F.col("text")))
    first, last = F.col("place.ours.first"), F.least("place.ours.last", F.size("words"))
    text = F.when(last > first, F.array_join(F.slice("words", first + 1, F.greatest(last - first, F.lit(0))), " "))
    read = materialize(words.select("words", F.explode("places").alias("place")).select("place.*", text.alias("our_text")), "read")
    other = read.where("theirs is null").select(F.col("ours").alias("theirs"), F.col("our_text").alias("their_text"))
    return read.join(other, "theirs")


def _equal_part() -> Column:
    """Whether our text is what stands in theirs after ``skip`` words."""
    size = F.col("ours.last") - F.col("ours.first")
    upto = F.call_function("substring_index", "their_text", F.lit(" "), F.col("skip") + size)
    return F.call_function("substring_index", upto, F.lit(" "), -size) == F.col("our_text")


def _copied(docs: DataFrame, stretches: DataFrame, ends: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, first, last`` of all words that equal those of an earlier copy: in the stretches and beyond the ends.

    Ends that agree throughout are compared further on.
    """
    reach, done, pairs = REACH, [], _bodies(stretches).unionByName(_ends(ends, REACH))
    while True:
        ours, theirs = (F.when(F.col("ahead"), F.reverse(F.split(c, " "))).otherwise(F.split(c, " ")) for c in ("our_text", "their_text"))
        more = F.when(F.col("ahead").isNotNull(), F.coalesce(_agreeing(ours, theirs), F.lit(0))).when(
            _equal_part(), F.col("ours.last") - F.col("ours.first")).otherwise(0)
        compared = materialize(_read(docs, pairs, id_col, text_col).select("ours", "theirs", "ahead", more.alias("more")), "compared")
        further = F.coalesce(F.col("ahead").isNotNull() & (F.col("more") == reach), F.lit(False))
        done.append(compared.where(~further & (F.col("more") > 0)))
        at = [F.when(F.col("ahead"), F.col(f"{c}.last")).otherwise(F.col(f"{c}.first")) for c in ("ours", "theirs")]
        ends = compared.where(further).select("ours.id", at[0].alias("at"), F.col("theirs.id").alias("source"), at[1].alias("source_at"), "ahead")
        if ends.isEmpty():
            break
        reach *= 8
        pairs = _ends(ends, reach)
    first = F.when(F.col("ahead"), F.col("ours.last") - F.col("more")).otherwise(F.col("ours.first"))
    return reduce(DataFrame.unionAll, done).select("ours.id", first.alias("first"), (first + F.col("more")).alias("last"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, passages``: per text, the word ranges ``first, last`` that repeat earlier ones, in order and apart.

    A chunk may be a repeat if one with an equal hash stands in a text of smaller id, or earlier in the same text.
    Only words whose bytes equal those of that earlier copy count, within the chunks and beyond them.
    """
    chunks = materialize(line_chunks(docs, id_col, text_col), "chunks")
    often = chunks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    copies = materialize(chunks.join(often, "hash", "left_semi"), "copies")
    origin = copies.groupBy("hash").agg(F.min(F.struct("id", "first")).alias("origin"))
    later = copies.join(origin, "hash").where(F.struct("id", "first") != F.col("origin")).select(
        "id", "first", "last", F.col("origin.id").alias("source"), (F.col("origin.first") - F.col("first")).alias("shift"))
    stretches = materialize(_stretches(later), "stretches")
    head = F.struct("source", (F.col("first") + F.col("shift")).alias("source_at"))
    tail = F.struct("source", (F.col("last") + F.col("shift")).alias("source_at"))
    runs = _numbered_runs(stretches).groupBy("id", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min_by(head, "first").alias("head"), F.max_by(tail, "last").alias("tail"))
    ends = runs.select("id", F.inline(F.array(
        F.struct(F.col("first").alias("at"), F.col("head.source"), F.col("head.source_at"), F.lit(True).alias("ahead")),
        F.struct(F.col("last").alias("at"), F.col("tail.source"), F.col("tail.source_at"), F.lit(False).alias("ahead"))))).where(
        "not ahead or (at > 0 and source_at > 0)")  # nothing stands ahead of a text's first word
    pieces = _copied(docs, stretches, ends, id_col, text_col)
    whole = _numbered_runs(pieces).groupBy("id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return whole.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("passages"))


def _without_passages(words: Column, passages: Column, min_chars: int) -> Column:
    """The text of the words outside of all passages that have ``min_chars`` characters."""
    # Each word but the last has a character at least, so passages of many words need no look at their text.
    long = F.filter(passages, lambda p: (p["last"] - p["first"] > min_chars) | (
        F.length(F.array_join(F.slice(words, p["first"] + 1, p["last"] - p["first"]), "")) >= min_chars))
    start = F.struct(F.lit(0).alias("first"), F.lit(0).alias("last"))
    end = F.struct(F.size(words).alias("first"), F.size(words).alias("last"))
    return F.array_join(F.flatten(F.zip_with(
        F.concat(F.array(start), long), F.concat(long, F.array(end)),
        lambda left, right: F.slice(words, left["last"] + 1, F.greatest(right["first"] - left["last"], F.lit(0))))), "")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 150,
                             removed_col: str = "removed_chars") -> DataFrame:
    """``docs`` with repeated passages cut from ``text_col``; the first copy of each stays.

    A passage counts from ``min_chars`` characters on, so short stock phrases stay. Adds ``removed_col``,
    in place of a column of that name.
    All rows and columns stay, and texts without repeats are unchanged, null ones included. A text that only
    repeats earlier ones becomes empty. Ids must be unique and not null.
    """
    found = materialize(repeated_passages(docs, id_col, text_col), "passages").select(F.col("id").alias("_id"), F.col("passages").alias("_passages"))
    joined = docs.join(broadcast_if_small(found), F.col(id_col) == F.col("_id"), "left")
    split = with_computed(joined, "_words", F.when(F.col("_passages").isNotNull(), split_words(F.col(text_col).cast("string"))))
    text = F.when(F.col("_passages").isNull(), F.col(text_col)).otherwise(_without_passages(F.col("_words"), F.col("_passages"), min_chars))
    columns = [text.alias(c) if c == text_col else F.col(c) for c in docs.columns]
    before = F.coalesce(F.length(F.col(text_col)), F.lit(0))
    return split.select(*columns, before.alias("_before")).withColumn(
        removed_col, F.col("_before") - F.coalesce(F.length(text_col), F.lit(0))).drop("_before")
