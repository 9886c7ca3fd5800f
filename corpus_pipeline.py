"""Turn raw documents into packed token sequences for training.

Each stage takes ``(spark, docs, folder)`` and returns the next stage's documents, with the same columns;
the last returns token pieces and their places. ``folder`` has the tables ``documents`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.edit_match import find_items
from keyflow.llm.jobs import read_tokenizer
from keyflow.llm.language_id import identify_languages, train_languages
from keyflow.llm.line_dedup import remove_repeated_passages
from keyflow.llm.ngram_join import similar_texts
from keyflow.llm.packing import pack_pieces, token_pieces
from keyflow.operators.sizing import broadcast_if_small
from keyflow.session import materialize
from keyflow.sources.files import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose ``doc_id`` is in ``ids``."""
    return docs.join(broadcast_if_small(materialize(ids.select("doc_id").distinct(), "dropped")), "doc_id", "left_anti").select(docs.columns)


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in some language; those that are empty or have no letter go."""
    found = identify_languages(docs.select("doc_id", "text"), train_languages(docs))
    return _without(docs, found.where("lang_pred = 'und'"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that repeat earlier ones; those with nothing else go."""
    found = remove_repeated_passages(docs, removed_col="_removed")
    counted = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return found.where("_removed = 0 or trim(text) <> ''").withColumns(counted).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 80% or more."""
    return _without(docs, similar_texts(docs, words=5, percent=80).where("not is_kept"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, edited ones included."""
    return _without(docs, find_items(docs, read_table(spark, folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their ids and places in sequences of 2048 tokens."""
    return pack_pieces(token_pieces(docs, read_tokenizer()))


STAGES = [
    ("language", with_language),
    ("repeated passages", without_repeated_passages),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
