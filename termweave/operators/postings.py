"""From term occurrences to term counts, ranked postings and index text.

The long table (term, doc_id, tf) is the central relation; posting arrays,
ranked rows, fixed-size blocks and index strings are views of it.  Counting
aggregates on the map side before the shuffle, and every ordering is total:
tf descending, then doc_id ascending in its own type (numbers as numbers,
text ids by bytes)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.functions.fields import entry
from termweave.session import shared_dir


def count_terms(terms: DataFrame, term: str = "term", doc: str = "doc_id") -> DataFrame:
    """Occurrences per (term, doc_id) as ``tf``; equal ids add up."""
    return terms.groupBy(term, doc).agg(F.count(F.lit(1)).alias("tf"))


def sum_counts(counts: DataFrame, keys: tuple[str, ...] = ("term", "doc_id")) -> DataFrame:
    """Merge repeated (term, doc_id) rows by adding their tf."""
    return counts.groupBy(*keys).agg(F.sum("tf").cast("bigint").alias("tf"))


def _slices(counts: DataFrame, keys: list[str], doc: str, partitions: int | None) -> DataFrame:
    """Ordered slices of every posting list: (*keys, _range, _slice), where
    ``_slice`` is an array<struct<neg_tf, doc_id>> and the slices of a list
    follow each other by ``_range``.

    Entries are dealt out by ranges of (keys, tf descending, doc_id), so the
    documents of a frequent term are sorted by many tasks, each its own slice."""
    n = partitions or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = counts.select(*keys, (-F.col("tf")).alias("neg_tf"), F.col(doc).alias("doc_id"))
    ranged = rows.repartitionByRange(n, *keys, "neg_tf", "doc_id").withColumn("_range", F.spark_partition_id())
    return ranged.groupBy(*keys, "_range").agg(
        F.sort_array(F.collect_list(F.struct("neg_tf", "doc_id"))).alias("_slice")
    )


def collect_postings(counts: DataFrame, term: str = "term", doc: str = "doc_id", partitions: int | None = None) -> DataFrame:
    """One row per term: ``postings`` array<struct<doc_id, tf>> ordered by tf
    descending then doc_id, with ``n_docs`` and ``cf``.

    Lists are put together from ordered slices (see ``_slices``)."""
    joined = _slices(counts, [term], doc, partitions).groupBy(term).agg(
        F.sort_array(F.collect_list(F.struct("_range", "_slice"))).alias("_s")
    )
    entries = F.transform(
        F.flatten(F.transform("_s", lambda s: s["_slice"])),
        lambda x: F.struct(x["doc_id"].alias("doc_id"), (-x["neg_tf"]).alias("tf")),
    )
    return joined.select(term, entries.alias("postings")).select(
        term,
        "postings",
        F.size("postings").cast("bigint").alias("n_docs"),
        F.aggregate("postings", F.lit(0).cast("bigint"), lambda total, x: total + x["tf"]).alias("cf"),
    )


def format_postings(postings, trailing: bool = False):
    """Render a posting array as 'doc_id:tf' entries; ';' separates them, or,
    with ``trailing``, follows each of them."""
    entries = F.transform(postings, lambda x: entry(x["doc_id"], x["tf"]))
    text = F.array_join(entries, ";")
    if trailing:
        return F.when(F.size(entries) > 0, F.concat(text, F.lit(";"))).otherwise(F.lit(""))
    return text


def index_text(
    counts: DataFrame,
    trailing: bool = False,
    term="term",
    doc: str = "doc_id",
    with_size: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """The text index (term, postings) of a count table; ``term`` may be a
    tuple of key columns (such as day and term), ``with_size`` adds the
    number of entries as ``n_entries``.

    Many tasks sort and render the entries of a term that lists a large share of
    all documents; the last step only joins its rendered slices in order."""
    keys = [term] if isinstance(term, str) else list(term)
    text = F.array_join(F.transform("_slice", lambda x: entry(x["doc_id"], -x["neg_tf"])), ";")
    blocks = _slices(counts, keys, doc, partitions).select(
        *keys, F.col("_range").alias("block"), F.size("_slice").cast("bigint").alias("n_entries"), text.alias("postings")
    )
    return join_blocks(blocks, trailing, keys).select(*keys, "postings", *(["n_entries"] if with_size else []))


def sort_term_counts(counts: DataFrame, total: bool = True) -> DataFrame:
    """Counts ordered by term, then doc_id (bytes): a total order across
    partitions, or with ``total=False`` only within each partition."""
    if total:
        return counts.orderBy("term", "doc_id")
    return counts.sortWithinPartitions("term", "doc_id")


def posting_order(term: str = "term", doc: str = "doc_id") -> Window:
    """Window of a term ordered tf descending, then doc_id."""
    return Window.partitionBy(term).orderBy(F.col("tf").desc(), F.col(doc).asc())


def rank_postings(counts: DataFrame, term: str = "term", doc: str = "doc_id", partitions: int | None = None) -> DataFrame:
    """Add ``rank``, the 1-based position of each document in its term's list.

    Skew-safe: rows are range-partitioned on (term, tf desc, doc_id), so a
    term holding a large share of all rows is split over many partitions
    instead of being sorted by one task.  Each partition ranks its own slice
    of a term; a term that crosses a partition boundary (at most one per
    boundary, so at most ``partitions - 1`` terms) gets the counts of its
    earlier slices added from a small broadcast table."""
    spark = counts.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("tf").desc(), F.col(doc).asc()]
    # The partition id is stored with the rows (a reliable checkpoint in the
    # shared folder), so every branch below, and any recomputation after a
    # lost executor, sees the same split of each term.
    ranged = (
        counts.repartitionByRange(n, F.col(term), *order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", term).orderBy(*order))
    )
    # Terms at the edges of each partition; only they can span partitions.
    edges = ranged.groupBy("_pid").agg(F.min(term).alias("_first"), F.max(term).alias("_last"))
    edge_terms = edges.select(F.explode(F.array("_first", "_last")).alias(term)).distinct()
    slices = (
        ranged.join(F.broadcast(edge_terms), term, "left_semi")
        .groupBy("_pid", term)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    before = Window.partitionBy(term).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("_pid", term, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = local.join(F.broadcast(offsets), ["_pid", term], "left")
    rank = (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("bigint")
    return ranked.select(*counts.columns, rank.alias("rank"))


def rank_postings_single_sort(counts: DataFrame, term: str = "term", doc: str = "doc_id") -> DataFrame:
    """``rank`` from one window per term: simplest plan, but each term is
    sorted by a single task."""
    return counts.withColumn("rank", F.row_number().over(posting_order(term, doc)).cast("bigint"))


def top_postings(counts: DataFrame, k: int = 10, term: str = "term", doc: str = "doc_id") -> DataFrame:
    """The ``k`` first documents of every term, with rank.

    The rank filter lets the planner cut each term to ``k`` rows on the map
    side before the shuffle, so a frequent term moves no more than ``k`` rows
    per input partition."""
    return rank_postings_single_sort(counts, term, doc).where(F.col("rank") <= k)


def block_postings(counts: DataFrame, block_size: int = 1000, term: str = "term", doc: str = "doc_id") -> DataFrame:
    """Posting lists cut into blocks of ``block_size`` ranked entries:
    (term, block, n_entries, postings), so no value grows with the corpus."""
    return blocks_from_ranked(rank_postings(counts, term, doc), block_size, term, doc)


def blocks_from_ranked(ranked: DataFrame, block_size: int = 1000, term: str = "term", doc: str = "doc_id") -> DataFrame:
    """Blocks of a table that already has ``rank``; each block is one group of
    at most ``block_size`` rows."""
    r = ranked.select(
        F.col(term).alias("term"),
        F.floor((F.col("rank") - 1) / block_size).cast("bigint").alias("block"),
        F.col("rank"),
        entry(F.col(doc), F.col("tf")).alias("_e"),
    )
    g = r.groupBy("term", "block").agg(F.sort_array(F.collect_list(F.struct("rank", "_e"))).alias("_s"))
    return g.select(
        "term",
        "block",
        F.size("_s").cast("bigint").alias("n_entries"),
        F.array_join(F.transform("_s", lambda x: x["_e"]), ";").alias("postings"),
    )


def join_blocks(blocks: DataFrame, trailing: bool = False, keys: Sequence[str] = ("term",)) -> DataFrame:
    """(term, postings, n_entries) from (term, block, n_entries, postings);
    ``keys`` names the columns that tell lists apart."""
    g = blocks.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("block", "postings", "n_entries"))).alias("_b")
    )
    text = F.array_join(F.transform("_b", lambda x: x["postings"]), ";")
    if trailing:
        text = F.concat(text, F.lit(";"))
    return g.select(
        *keys,
        text.alias("postings"),
        F.aggregate("_b", F.lit(0).cast("bigint"), lambda acc, x: acc + x["n_entries"]).alias("n_entries"),
    )


def document_frequency(counts: DataFrame) -> DataFrame:
    """Per term: distinct documents ``df``, total ``cf`` and largest ``max_tf``."""
    pairs = counts.groupBy("term", "doc_id").agg(F.sum("tf").alias("tf"), F.max("tf").alias("mx"))
    return pairs.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sum("tf").cast("bigint").alias("cf"),
        F.max("mx").cast("bigint").alias("max_tf"),
    )


def document_lengths(counts: DataFrame) -> DataFrame:
    """Per document: distinct terms ``n_terms`` and total occurrences ``length``."""
    pairs = counts.groupBy("doc_id", "term").agg(F.sum("tf").alias("tf"))
    return pairs.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_terms"), F.sum("tf").cast("bigint").alias("length")
    )


def index_summary(counts: DataFrame) -> DataFrame:
    """One row of index size figures.

    Distinct counts are taken as group-bys over the (term, doc_id) pairs rather
    than several distinct aggregates at once, which would copy every row once
    per aggregate."""
    pairs = counts.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("n"), F.sum("tf").alias("tf"))
    per_term = pairs.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("n").alias("n"), F.sum("tf").alias("tf")
    )
    per_doc = pairs.groupBy("doc_id").agg(F.lit(1).alias("one"))
    a = per_term.select(
        F.col("n").alias("n_lines"),
        F.lit(1).cast("bigint").alias("n_terms"),
        F.lit(0).cast("bigint").alias("n_docs"),
        F.col("df").alias("n_pairs"),
        F.col("tf").alias("total_tf"),
        F.col("df").alias("max_df"),
    )
    b = per_doc.select(
        F.lit(0).cast("bigint").alias("n_lines"),
        F.lit(0).cast("bigint").alias("n_terms"),
        F.lit(1).cast("bigint").alias("n_docs"),
        F.lit(0).cast("bigint").alias("n_pairs"),
        F.lit(None).cast("bigint").alias("total_tf"),
        F.lit(None).cast("bigint").alias("max_df"),
    )
    u = a.unionByName(b)
    return u.agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("n_terms"), F.lit(0)).cast("bigint").alias("n_terms"),
        F.coalesce(F.sum("n_docs"), F.lit(0)).cast("bigint").alias("n_docs"),
        F.coalesce(F.sum("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
        F.sum("total_tf").cast("bigint").alias("total_tf"),
        F.max("max_df").cast("bigint").alias("max_df"),
    )
