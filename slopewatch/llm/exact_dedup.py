"""Exact duplicate removal that a very large group of copies cannot slow down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopewatch.llm.staging import cut_lineage


def exact_groups(df: DataFrame, text: str = "text", row_id: str = "doc_id", salts: int = 32) -> DataFrame:
    """One row per distinct text: its digest, the largest id that has it, and how many rows do.

    Copies are combined in three steps, each comparing the whole text and not
    only its digest: within each task before anything is shuffled, then per
    digest and salt, then over the salts. Rows of one task share a salt, so a
    group of any size sends one row per task, and those are spread over
    ``salts`` tasks.

    Two different texts with one SHA-256 digest would make the digest useless
    as a key; that stops the job with an error.
    """
    rows = df.select(F.col(row_id).alias("row_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "row_id",
        "text",
        F.sha2("text", 256).alias("text_sha256"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
    )
    salted = rows.groupBy("text_sha256", "salt", "text").agg(F.max("row_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    merged = (
        salted.repartition("text_sha256")
        .groupBy("text_sha256", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("n"))
    )
    one_text = F.when(F.count(F.lit(1)) > 1, F.raise_error(F.lit("two texts share a SHA-256 digest")).cast("bigint"))
    return merged.groupBy("text_sha256").agg(
        F.coalesce(one_text, F.max("keep_id")).alias("keep_id"), F.sum("n").alias("group_size")
    )


def mark_exact_duplicates(df: DataFrame, text: str = "text", row_id: str = "doc_id", salts: int = 32) -> DataFrame:
    """Per row: the id of the copy that stays, the size of its group and whether it is the one that stays.

    Returns ``row_id`` (under its own name), ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Texts are equal when identical; null counts
    as empty. Of equal texts the largest id stays. Rows that repeat both id and
    text cannot be told apart: all of them are marked as kept. Other columns
    are ignored, whatever their names, and an empty table gives an empty result.
    """
    groups = exact_groups(df, text, row_id, salts)
    copied = cut_lineage(groups.where(F.col("group_size") > 1))
    rows = df.select(
        F.col(row_id).alias("row_id"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256")
    )
    keep = F.coalesce("keep_id", "row_id")
    return rows.join(copied, "text_sha256", "left").select(
        F.col("row_id").alias(row_id),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        keep.eqNullSafe(F.col("row_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(df: DataFrame, text: str = "text", row_id: str = "doc_id", salts: int = 32) -> DataFrame:
    """One row of each distinct text, the one with the largest id, with all its columns.

    Rows go by id and text together, so an id that has two texts loses neither.
    Of rows that repeat both, any one stays. Only rows that have copies are
    looked up, so the others are never shuffled when few are dropped.
    """
    marks = mark_exact_duplicates(df, text, row_id, salts).where("group_size > 1")
    marks = cut_lineage(marks.select(F.col(row_id).alias("copy_id"), F.col("text_sha256").alias("copy_sha256"), "kept"))
    same = F.col(row_id).eqNullSafe(F.col("copy_id")) & (F.sha2(F.coalesce(F.col(text), F.lit("")), 256) == F.col("copy_sha256"))
    left = df.join(marks.where(~F.col("kept")), same, "left_anti")
    repeated = marks.where("kept").groupBy("copy_id", "copy_sha256").count().where("count > 1").drop("count")
    if repeated.isEmpty():
        return left
    again = left.join(repeated, same).dropDuplicates(["copy_id", "copy_sha256"]).drop("copy_id", "copy_sha256")
    return left.join(repeated, same, "left_anti").unionByName(again)
