"""Cutting lineage between the steps of a multi-step job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slopewatch.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder.

    Later steps read the written copy, so a lost executor costs a re-read
    instead of the whole history. Spark removes the files once the result is no
    longer referenced if ``spark.cleaner.referenceTracking.cleanCheckpoints``
    is on.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()
