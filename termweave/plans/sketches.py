"""Bounded-memory estimates over the analysed feed: vocabulary size, document
count and the most frequent terms.

Sketches are built per partition and merged, so no task ever holds the
vocabulary: HyperLogLog for distinct counts and a frequent-items sketch for
heavy hitters, whose error is at most a fixed share of all occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import token_array
from termweave.operators.analysis import analyze_stop_then_stem
from termweave.plans.common import terms_stop_then_stem
from termweave.sources import feed, tables


def approx_distinct_terms(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct terms and distinct doc ids of the accepted posts, in one pass.

    A space, which no term can be, is added to each post's tokens and stands for
    the post itself, so posts without terms count too."""
    posts = feed.accepted_posts(tables.spread(tables.post_lines(spark, data_dir)))
    tokens = F.concat(token_array(F.col("text")), F.array(F.lit(" ")))
    terms = analyze_stop_then_stem(posts.select("doc_id", F.explode(tokens).alias("token")), tables.lexicon(spark, data_dir))
    is_post = F.col("term") == " "
    estimate = lambda value: F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")
    return terms.agg(
        estimate(F.when(~is_post, F.col("term"))).alias("est_terms"), estimate(F.when(is_post, F.col("doc_id"))).alias("est_docs")
    )


def frequent_terms(terms: DataFrame, k: int = 100, max_items_tracked: int = 10000) -> DataFrame:
    """The ``k`` terms with the highest estimated counts: (term, est_n).

    A frequent-items sketch tracking ``max_items_tracked`` items errs by at
    most about 3.5 / max_items_tracked of all occurrences."""
    top = terms.agg(F.expr(f"approx_top_k(term, {k}, {max_items_tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("bigint").alias("est_n")
    )


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent first-job terms of the accepted posts, estimated."""
    lines = tables.post_lines(spark, data_dir)
    return frequent_terms(terms_stop_then_stem(lines, tables.lexicon(spark, data_dir)), k)
