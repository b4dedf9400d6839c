"""Writing single files from a DataFrame to whatever storage a root path names."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import ArrowInvalid, fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``root`` and the path on it; a path without a scheme is a local one.

    Raises ``ValueError`` for a scheme that is not supported.
    """
    if root.startswith(("s3a://", "s3n://")):
        root = "s3://" + root.split("://", 1)[1]
    elif root.startswith("file:") and not root.startswith("file://"):
        root = "file://" + root.removeprefix("file:")
    if "://" not in root:
        return fs.LocalFileSystem(), posixpath.abspath(root)
    try:
        return fs.FileSystem.from_uri(root)
    except ArrowInvalid as error:
        raise ValueError(f"cannot write files to {root}: {error}") from error


def inside(root: str, name: str) -> str:
    """``root/name``; raises ``ValueError`` if that lies outside ``root``."""
    target = posixpath.normpath(posixpath.join(root, name))
    if name.startswith("/") or not target.startswith(root.rstrip("/") + "/"):
        raise ValueError(f"{name!r} is not a path below the output folder")
    return target


def write_files(df: DataFrame, root: str, path_col: str, body_col: str) -> None:
    """Write ``body_col`` (text as UTF-8, or bytes) of every row to ``root/path_col`` from the executors.

    Each file is written under a temporary name and then renamed, so a reader
    never sees half of one and a repeated task changes nothing.
    """
    if ":/" not in root:  # as Spark does, take a path without a scheme to be on the default file system
        context = df.sparkSession.sparkContext
        default = context._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(context._jsc.hadoopConfiguration())
        root = default.resolve(posixpath.abspath(root)).toString()
    open_root(root)  # an unsupported root fails here, before any task starts

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_root(root)
        for batch in batches:
            for name, body in zip(*(column.to_pylist() for column in batch.columns)):
                target = inside(base, name)
                folder, last = posixpath.split(target)
                store.create_dir(folder, recursive=True)
                part = f"{folder}/.{last}.{uuid.uuid4().hex}"
                with store.open_output_stream(part) as out:
                    out.write(body.encode() if isinstance(body, str) else body)
                store.move(part, target)
            yield batch.select([0])

    # a write that keeps nothing runs the tasks, and fills in what the caller observes on ``df``
    df.select(F.col(path_col).alias("path"), body_col).mapInArrow(write_batches, "path string").write.format("noop").mode("overwrite").save()
