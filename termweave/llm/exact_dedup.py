"""Exact deduplication that never sends a large group of copies to one task.

A Misra-Gries style sketch of bounded size finds the digests that a large share
of the rows may carry.  Their true counts and the row that stays are computed
with partial aggregation, and this short table is broadcast: rows of large
groups are settled where they are read.  The other digests have small groups
and go through an ordinary shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.rows import stored
from termweave.sources.tables import read_table

# Any digest on more than about one in TRACKED rows is among the sketch's
# answers; at most FREQUENT of them are broadcast.
TRACKED = 20_000
FREQUENT = 1_000


def text_digest(text: str = "text") -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def group_copies(docs: DataFrame, tracked: int = TRACKED, frequent: int = FREQUENT) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are copies if they are the same, and a null text is the same as an
    empty one.  The row with the largest doc_id of a group is kept.  Where rows
    share it, one of them is; a null doc_id comes last."""
    rows = stored(
        docs.select("doc_id", F.unhex(text_digest()).alias("digest"), F.monotonically_increasing_id().alias("row"))
    )
    rows = rows.withColumn("short", F.xxhash64("digest"))
    top = rows.agg(F.expr(f"approx_top_k(short, {frequent}, {tracked})").alias("top")).first()["top"]
    candidates = [x["item"] for x in top or () if x["count"] > 1]
    group = (F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep"))
    # At most ``frequent`` rows, so the broadcast has a fixed bound.
    winners = F.broadcast(rows.where(F.col("short").isin(candidates)).groupBy("digest").agg(*group))
    settled = rows.join(winners, "digest")
    same = Window.partitionBy("digest")
    others = rows.join(winners.select("digest"), "digest", "left_anti").select(
        "digest", "doc_id", "row", "short", F.count("*").over(same).alias("group_size"),
        F.max(F.struct("doc_id", "row")).over(same).alias("keep"),
    )
    return settled.unionByName(others).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return group_copies(read_table(spark, data_dir, "documents"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, the one with the largest doc_id."""
    groups = group_copies(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    kept = docs.join(groups, docs["doc_id"].eqNullSafe(groups["_id"]) & (text_digest() == groups["_digest"]), "left_semi")
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    # Only rows that share their doc_id can have a copy left here.
    if repeated.isEmpty():
        return kept
    return kept.withColumn("_digest", text_digest()).dropDuplicates(["doc_id", "_digest"]).drop("_digest")
