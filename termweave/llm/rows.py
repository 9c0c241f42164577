"""Small helpers shared by the document jobs."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.session import shared_dir

# Rows turned into Python objects at a time, so that a batch of long texts is
# never held twice.
ROWS_AT_A_TIME = 256

# The archive sent to the executors, by application.
_packages: dict[str, tempfile.TemporaryDirectory] = {}


def values(column: pa.Array) -> Iterator:
    """The column's values as Python objects, a few rows at a time."""
    for start in range(0, len(column), ROWS_AT_A_TIME):
        yield from column.slice(start, ROWS_AT_A_TIME).to_pylist()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once a session, so that their Python
    workers can run its functions without having it installed."""
    context = spark.sparkContext
    if context.applicationId not in _packages:
        # Executors fetch the archive when they need it, so it stays until this process ends.
        folder = _packages[context.applicationId] = tempfile.TemporaryDirectory(prefix="termweave-")
        code = Path(folder.name, "code", "termweave")
        shutil.copytree(Path(__file__).parents[1], code, ignore=shutil.ignore_patterns("__pycache__"))
        context.addPyFile(shutil.make_archive(str(Path(folder.name, "termweave_package")), "zip", code.parent))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder,
    where it outlives the executors that made it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``, with all their columns.

    A null doc_id matches a null one.  Rows that share a doc_id stay together."""
    ids = kept.select(F.col("doc_id").alias("_kept_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_kept_id"]), "left_semi")
