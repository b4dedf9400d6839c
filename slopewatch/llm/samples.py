"""Bounded samples of labelled rows, on which the classifiers are fitted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_label(labelled: DataFrame, row_id: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all of a rarer one, chosen by a hash of the id.

    The choice is the same in every run and does not depend on how the table is
    partitioned. Rows without a label are left out.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    shares = {r[0]: per_label / r[1] for r in labelled.groupBy(label).count().collect()}
    if not shares:
        return labelled
    share = F.coalesce(*[F.when(F.col(label) == value, F.lit(part)) for value, part in shares.items()])
    return labelled.where(F.pmod(F.xxhash64(row_id), F.lit(1 << 30)) < share * (1 << 30))


def labelled_texts(
    df: DataFrame, labels: DataFrame, text: str, row_id: str, label: str, per_label: int, longest: int = 1 << 16
) -> tuple[pa.Array, np.ndarray]:
    """The texts of a sample of rows labelled 0 or 1, in the order of their ids, and whether each label is 1.

    Holds about ``per_label`` texts of each label, none longer than ``longest``
    bytes, so what reaches the driver is bounded however the table grows.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(row_id).alias("labelled_id"), F.col(label).cast("int").alias("label"))
    sample = sample_by_label(known, "labelled_id", "label", per_label)
    texts = df.select(F.col(row_id).alias("labelled_id"), F.coalesce(text, F.lit("")).alias("labelled_text"))
    short = texts.where(F.octet_length("labelled_text") <= longest)
    rows = short.join(F.broadcast(sample), "labelled_id").toArrow().sort_by([("labelled_id", "ascending"), ("label", "ascending")])
    return rows["labelled_text"].combine_chunks(), rows["label"].to_numpy() == 1
