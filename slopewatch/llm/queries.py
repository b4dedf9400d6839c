"""The corpus operators applied to the tables of one folder.

Each function takes a session and the folder and returns one row per input row
or piece, with the columns that describe what the operator did to it.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewatch.llm import exact_dedup, html_text, language, lm_score, packing, piece_bpe, quality, search, shards, simhash, toxicity
from slopewatch.sources.tables import read_table

# Documents with at least this quality score count as good.
GOOD_FROM = 0.3
# Documents with at least this toxicity score count as toxic.
TOXIC_FROM = 0.5


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays in its place, among identical texts."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint over four-word shingles and its near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, root, "documents"), words_per_shingle=4, max_distance=4)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", language.language_column(docs, learn=~held_out).alias("found"))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learnt from four fifths of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scores = docs.select("doc_id", quality.quality_column(docs, labels, learn=~held_out).alias("score"))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, learnt from four fifths of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    scores = docs.select("doc_id", toxicity.toxicity_column(docs, labels, learn=~held_out).alias("score"))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, with their ranks and scores."""
    return search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=50)


def byte_vocabulary(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens, one row per piece."""
    return packing.pack_documents(read_table(spark, root, "documents"), byte_vocabulary(), with_ids=False)


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in the order of their ids, in 24 shards of nearly equal bytes."""
    docs = read_table(spark, root, "documents").withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 8)
    return shards.shard_rows(docs, 24, F.col("size")).select(
        "doc_id",
        F.col("size").cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, root, "pages")
    texts = pages.select("page_id", "url", html_text.main_text_column(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text"))


def target_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How much closer every document is to those labelled as good than to all documents.

    Negative differences are closer. Every document is counted and scored.
    """
    good = read_table(spark, root, "labels").where("quality = 1")
    return lm_score.loss_differences(read_table(spark, root, "documents"), good)


def piece_ids(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every document encoded with a SentencePiece model and decoded again.

    ``folder`` holds the model, by default the folder that TOKENIZER_DIR names.
    """
    model = Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    encoded = read_table(spark, root, "documents").select("doc_id", piece_bpe.encode_column(F.col("text"), model).alias("pieces"))
    return encoded.select(
        "doc_id",
        "pieces.n_tokens",
        "pieces.ids_crc32",
        F.sha2(piece_bpe.decode_column(F.col("pieces.ids"), model), 256).alias("decoded_sha256"),
    )
