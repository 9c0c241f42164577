"""Trend figures that new posts are merged into without reading older ones.

Each run stores, for every day and term of its posts, the number of occurrences
and two sketches of which documents and authors they are from.  Sketches of the
same documents merge without counting them twice, so the stored figures add up
to days, terms and everything, whichever run a post came with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.plans.timeline import dated_terms, day_of
from termweave.session import fresh_path
from termweave.sources import tables

# Sketches have two to this power cells, which errs by about 0.8%.
SKETCH_SIZE = 14


def add_trends(lines: DataFrame, lexicon: DataFrame, path: str) -> None:
    """Add the figures of new feed ``lines`` to those stored at ``path``."""
    terms = dated_terms(lines, lexicon, carry=("author_id",))
    figures = terms.groupBy(day_of(F.col("ms")).alias("day"), "term").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("doc_id", SKETCH_SIZE).alias("docs"),
        F.hll_sketch_agg("author_id", SKETCH_SIZE).alias("authors"),
    )
    figures.write.mode("append").parquet(path)


def read_trends(spark: SparkSession, path: str) -> DataFrame:
    """All stored figures: (day, term, n, est_docs, est_authors) for each day and term,
    each day (term null), each term (day null), and everything (both null)."""
    merged = lambda sketch: F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double")
    return spark.read.parquet(path).cube("day", "term").agg(
        F.sum("n").alias("n"), merged("docs").alias("est_docs"), merged("authors").alias("est_authors")
    )


def trend_rollup(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Trend figures of all posts, stored in two runs: those with an arrival time, then the others."""
    path, lines, lexicon = path or fresh_path(spark, "trends"), tables.post_lines(spark, data_dir), tables.lexicon(spark, data_dir)
    for run in (lines.where("arrived_at is not null"), lines.where("arrived_at is null")):
        add_trends(run, lexicon, path)
    return read_trends(spark, path)
