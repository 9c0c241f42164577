"""Influence of names: a mention counts for more when it comes from an influential name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import fold_case
from termweave.plans.entities import post_entities
from termweave.session import shared_dir
from termweave.sources import feed, tables

# Share of its influence that a name passes on to those it mentions.
PASSED_ON = 0.85
# Rounds between two looks at how much still changes, and the largest relative change to stop at.
ROUNDS, CHANGE = 5, 1e-5


def rank_names(names: DataFrame, links: DataFrame) -> DataFrame:
    """(name, n_fans, score) of all ``names`` (name), from distinct ``links`` (source, target).

    Names that mention nobody pass their influence on to all names alike.  That
    raises all scores by one factor, so it is left out here and made up for when
    the scores are divided by their sum."""
    shared_dir(names.sparkSession)
    out = links.groupBy("source").agg(F.count("*").alias("n_links"))
    shares = links.join(out, "source").select("source", "target", (PASSED_ON / F.col("n_links")).alias("share")).checkpoint()
    fans = shares.groupBy(F.col("target").alias("name")).agg(F.count("*").alias("n_fans"))
    names = names.distinct().join(fans, "name", "left").select("name", F.coalesce("n_fans", F.lit(0)).alias("n_fans"))
    scores = names.withColumn("score", F.lit(1.0)).checkpoint()
    while True:
        for _ in range(ROUNDS):
            passed = shares.join(scores.select(F.col("name").alias("source"), "score"), "source")
            gained = passed.groupBy(F.col("target").alias("name")).agg(F.sum(F.col("score") * F.col("share")).alias("gained"))
            new_score = 1 + F.coalesce("gained", F.lit(0.0))
            scores = scores.select("name", "n_fans", F.col("score").alias("before")).join(gained, "name", "left").withColumn("score", new_score)
        scores = scores.select("name", "n_fans", "score", "before").checkpoint()
        figures = scores.agg(F.max(F.col("score") / F.col("before") - 1).alias("change"), F.sum("score").alias("total")).first()
        if (figures["change"] or 0) <= CHANGE:
            return scores.select("name", "n_fans", (F.col("score") / F.lit(figures["total"])).alias("score"))


def mention_links(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All names of ``posts`` (screen_name, entities) and who mentions whom: (name), (source, target)."""
    writers = posts.select(fold_case(F.col("screen_name")).alias("source"), "entities")
    # The writer takes the place of the document.
    found = post_entities(writers.withColumnRenamed("source", "doc_id")).where("kind = 'mention'")
    found = found.select(F.col("doc_id").alias("source"), F.col("entity").alias("target")).distinct()
    names = writers.select(F.col("source").alias("name")).unionByName(found.select(F.col("target").alias("name"))).distinct()
    return names.where("name <> ''"), found.where("source <> '' and source <> target")


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The influence of every name that writes or is mentioned: (name, n_fans, score)."""
    return rank_names(*mention_links(feed.accepted_posts(tables.post_lines(spark, data_dir))))
