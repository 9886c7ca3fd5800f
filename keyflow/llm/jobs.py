"""The operators applied to the tables of a folder: functions of ``(spark, folder)``."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.edit_match import find_items
from keyflow.llm.language_id import identify_languages, in_share, train_languages
from keyflow.llm.lattice_score import score_texts
from keyflow.llm.licenses import find_licenses
from keyflow.llm.line_dedup import remove_repeated_passages
from keyflow.llm.manifest import audit_rows, row_digest
from keyflow.llm.ngram_join import similar_texts
from keyflow.llm.packing import pack_pieces, token_pieces
from keyflow.llm.secrets import BASE_KINDS, scan_secrets
from keyflow.llm.sharding import shard_by_bytes
from keyflow.llm.text_search import search_texts
from keyflow.llm.vector_join import similar_vectors
from keyflow.sources.files import read_table


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85% or more."""
    return similar_texts(read_table(spark, folder, "documents"), words=4, percent=85)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts and places of each kind, and how many look live.

    Each document counts as a repository and its source as the owner.
    """
    found = scan_secrets(read_table(spark, folder, "documents"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(places(base).cast("binary"), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: ~x["copied"])).cast("long").alias("n_live"),
        F.size(F.filter("spans", lambda x: x["copied"])).cast("long").alias("n_copied"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt into 24 shards of nearly equal bytes."""
    placed = shard_by_bytes(read_table(spark, folder, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file, from ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as tokens, packed into sequences of 2048 at most."""
    pieces = token_pieces(read_table(spark, folder, "documents"), read_tokenizer())
    listed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(listed).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that repeat earlier ones."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select("doc_id", "text", "removed_chars")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine similarity of 0.9 or more."""
    return similar_vectors(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a quarter of them is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = in_share("doc_id", 4, 2)
    known = train_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), known).select(
        "doc_id", "held_out", "lang_pred", "score", "languages")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the edits between both."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents; a seventh of them is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (~in_share("doc_id", 7, 2)).alias("trains"))
    return score_texts(docs, "trains", read_tokenizer()).select(
        "doc_id", in_share("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices of each document; the ``base`` columns are about names alone."""
    names, places = F.filter("places", lambda x: x["name"]), F.col("places")

    def labels(found):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    return find_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
        F.array_min(F.transform(names, lambda x: x["start"])).alias("first_word"),
        F.array_max(F.transform(names, lambda x: x["start"])).alias("last_word"),
        labels(names).alias("base_labels"), labels(places).alias("labels"),
        F.coalesce(F.array_max(F.transform(places, lambda x: x["share"])), F.lit(0.0)).alias("score"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A hash-tree manifest of all documents by language, and the audit of a copy in which a third were put in lower case."""
    docs = read_table(spark, folder, "documents")
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    copied = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, row_digest("doc_id", "source", "lang", "n_chars", changed))
    digests = docs.select("doc_id", "lang", row_digest("doc_id", "source", "lang", "n_chars", "text").alias("digest"), copied.alias("copied"))
    return audit_rows(digests, "lang", "doc_id", "digest", "copied")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item, the 20 documents that match its terms best."""
    return search_texts(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 20)
