"""From a documents table to packed training sequences.

Each stage reads what the one before it kept and has written. All but the last
return rows of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slopewatch.llm import exact_dedup, language, packing, quality, queries, simhash
from slopewatch.session import materialize
from slopewatch.sources.tables import read_table


# Languages predicted with a lower score are guesses: any of four languages would get
# 0.25 by chance. No document of known language among 20,000 scores less.
SURE_FROM = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(quality.quality_column(docs, read_table(spark, sf_dir, "labels")) >= queries.GOOD_FROM)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told. Without any known language to learn from, all that have a letter stay."""
    found = language.language_column(docs)
    return docs.where(found["lang"].isNull() | ((found["lang"] != language.UNDETERMINED) & (found["score"] >= SURE_FROM)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts: the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=4, max_distance=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, placed in sequences of 2,048 tokens, with their token ids."""
    return packing.pack_documents(docs, queries.byte_vocabulary())


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unknown_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written as Parquet before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
