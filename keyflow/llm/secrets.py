"""Find secrets in texts and tell live-looking ones from widely copied examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.session import materialize

# Kind, pattern, the group that holds the secret, and its least length.
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("github", r"gh[pousr]_[A-Za-z0-9]{30,}", 0, 34),
    ("bearer", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*", 0, 20),
]
BASE_KINDS = ("assign", "access", "hex")


def _found(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of one kind: ``start, order, kind, end, secret``, in code points.

    A match starts after the pieces between matches and the matches before it.
    """
    fields = "array<struct<start:int,order:int,kind:string,end:int,secret:string>>"
    order = [k for k, *_ in PATTERNS].index(kind)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern)
    parts = F.arrays_zip(whole.alias("whole"), secret.alias("secret"), F.slice(gaps, 1, F.size(whole)).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(fields).alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["whole"])
        match = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
                         end.alias("end"), part["secret"].alias("secret"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found"))

    spans = F.aggregate(parts, start, step, lambda state: state["found"])
    long_enough = F.filter(spans, lambda x: F.length(x["secret"]) >= least)
    return F.when(text.rlike(pattern), long_enough).otherwise(F.array().cast(fields))


def find_secrets(text: Column) -> Column:
    """The secrets of a whole text by start and kind: ``start, order, kind, end, secret``.

    Matches of one kind don't overlap; those of different kinds may. ``text`` must not be null.
    """
    return F.sort_array(F.concat(*[_found(text, *p) for p in PATTERNS]))


def secret_ownership(spans: DataFrame, repository: str, owner: str) -> DataFrame:
    """``secret_hash, repositories, owners`` over all rows of ``spans(secret_hash, ...)``.

    Repeats are dropped before anything is counted, so a secret with very many copies is reduced where
    it is read. Null repositories and owners count as one each.
    """
    names = spans.select("secret_hash", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                         F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository")).distinct()
    owners = names.groupBy("secret_hash", "owner").agg(F.count("*").alias("repositories"))
    return owners.groupBy("secret_hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository: str = "doc_id",
                 owner: str = "source", copied_from: int = 3) -> DataFrame:
    """All secrets of every text, each marked as copied or live-looking.

    Returns ``id_col`` and ``spans``: ``start, order, kind, end, secret, owners, repositories, copied``.
    A secret found with ``copied_from`` or more owners is a widely copied example; one that stays with
    fewer looks live. Secrets are compared by SHA-256. Ids must be unique. Texts without secrets, null
    and empty ones have an empty array.
    """
    names = dict.fromkeys([id_col, repository, owner])
    kept = docs.select(*[F.col(c) for c in names], F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    found = materialize(kept.select(*names, find_secrets(F.col("_text")).alias("spans")), "spans")
    single = found.where(F.size("spans") > 0).select(*names, F.explode("spans").alias("span")).withColumn(
        "secret_hash", F.sha2(F.col("span.secret").cast("binary"), 256))
    counts = secret_ownership(single, repository, owner)
    marked = single.select(F.col(id_col).alias("_id"), "span", "secret_hash").join(counts, "secret_hash").select(
        "_id", F.struct("span.*", "owners", "repositories", (F.col("owners") >= copied_from).alias("copied")).alias("span"))
    by_text = marked.groupBy("_id").agg(F.sort_array(F.collect_list("span")).alias("marked"))
    kind = by_text.schema["marked"].dataType
    return found.select(F.col(id_col)).join(by_text, F.col(id_col) == F.col("_id"), "left").select(
        id_col, F.coalesce("marked", F.array().cast(kind)).alias("spans"))
