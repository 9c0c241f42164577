"""Related terms: the terms that share a term's documents most beyond chance.

Terms found in exactly the same documents have the same related terms and scores,
so documents are compared by one name for each such group.  Most of a large
vocabulary occurs in one document only, and a long document's many rare terms
thereby count as one.

Names are numbered from the most frequent on.  Pairs of frequent names are summed
up where their documents are, as there are few different ones.  A rare name is in
few documents, so it gets the names of each.  Pairs are then counted and cut to
the best in one place for each name, and never moved one by one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.plans import sql_parts
from termweave.plans.common import terms_stop_then_stem
from termweave.session import shared_dir
from termweave.sources import tables

# A document's names are passed on in blocks of about this many.
BLOCK_NAMES = 1000
# So many of the most frequent names have their pairs summed up where the documents are.
FREQUENT_NAMES = 512
# Pairs that one task counts, about.
TASK_PAIRS = 20_000_000
# Pairs held before they are added up.
PAIRS_AT_A_TIME = 4_000_000

LISTS = "one int, others array<int>, n array<int>"


def _number_names(names: DataFrame) -> DataFrame:
    """``names`` (term, df) with a number ``id`` from 0, the most frequent first and equal ones by term."""
    placed = names.orderBy(F.desc("df"), "term").withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    before, start = [], 0
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        before.append((row["part"], start))
        start += row["count"]
    first = F.broadcast(names.sparkSession.createDataFrame(before, "_part bigint, _first bigint"))
    row = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(first, part == F.col("_part")).select("term", "df", (F.col("_first") + row).cast("int").alias("id"))


def _frequent_pairs(docs: DataFrame) -> DataFrame:
    """How many of ``docs`` (ids) hold both names, for every two frequent names, summed up by part of ``docs``."""
    size, at_a_time = FREQUENT_NAMES, PAIRS_AT_A_TIME

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            lists = batch.column(0)
            ids, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            doc = np.repeat(np.arange(len(lists)), np.diff(ends, prepend=0))
            doc, ids = doc[ids < size], ids[ids < size].astype(np.int64)
            # Each name is paired with all of its document, for some of the names at a time.
            lengths = np.bincount(doc, minlength=len(lists))
            starts, widths = (np.cumsum(lengths) - lengths)[doc], lengths[doc]
            step = max(1, at_a_time // size)
            for a in range(0, len(ids), step):
                width = widths[a : a + step]
                place = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
                pairs = np.repeat(ids[a : a + step], width) * size + ids[np.repeat(starts[a : a + step], width) + place]
                together += np.bincount(pairs, minlength=size * size)
        for one, row in enumerate(together.reshape(size, size)):
            others = np.flatnonzero(row)
            if len(others):
                yield pa.RecordBatch.from_pydict(
                    {"one": pa.array([one], pa.int32()), "others": pa.array([others], pa.list_(pa.int32())), "n": pa.array([row[others]], pa.list_(pa.int32()))}
                )

    return docs.select("ids").mapInArrow(count, LISTS)


def _best_pairs(lists: DataFrame, n_partitions: int, n_documents: int, sizes: list[tuple[int, int]], k: int) -> DataFrame:
    """The pairs of ``lists`` (one, others, n) that can be among the ``k`` best of a name: (id, other_id, n_both).

    ``sizes`` has the first name of each document frequency, and that frequency.
    Pairs of a rare and a frequent name are only listed under the rare one.  Of
    others that are equally frequent and score the same, the first ``k`` are enough."""
    size, at_a_time = FREQUENT_NAMES, PAIRS_AT_A_TIME
    firsts, frequencies = (np.array(column, dtype=np.int64) for column in zip(*sizes)) if sizes else (np.zeros(0, np.int64),) * 2

    def add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[starts], np.add.reduceat(counts, starts)

    def best(one: np.ndarray, other: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        df_one, df = (frequencies[np.searchsorted(firsts, ids, side="right") - 1] for ids in (one, other))
        together, by_chance = n.astype(float) * n_documents, df_one.astype(float) * df
        beyond = together > by_chance
        one, other, n, df = one[beyond], other[beyond], n[beyond], df[beyond]
        score = n * np.log(together[beyond] / by_chance[beyond])
        order = np.lexsort((other, -score, one))
        one, other, n, df, score = one[order], other[order], n[order], df[order], score[order]
        if not len(one):
            return
        place = np.arange(len(one))
        new_name = np.diff(one, prepend=-1) != 0
        start = np.maximum.accumulate(np.where(new_name, place, 0))
        alike = new_name | (np.diff(score, prepend=-1.0) != 0) | (np.diff(df, prepend=-1) != 0)
        alike = np.maximum.accumulate(np.where(alike, place, 0))
        end = np.append(np.flatnonzero(new_name)[1:], len(one))[np.cumsum(new_name) - 1]
        # Scores that are equal to nine decimals are decided by the terms, later.
        least = score[np.minimum(start + k, end) - 1] - 2e-9
        keep = (score >= least) & (place - alike < k)
        yield pa.RecordBatch.from_pydict({"id": one[keep].astype(np.int32), "other_id": other[keep].astype(np.int32), "n_both": n[keep]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held, limit = [], [], 0, at_a_time
        for batch in batches:
            others = batch.column(1)
            ones = np.repeat(batch.column(0).to_numpy().astype(np.int64), others.value_lengths().to_numpy())
            keys.append(ones << 32 | others.flatten().to_numpy())
            counts.append(batch.column(2).flatten().to_numpy().astype(np.int64))
            held += len(ones)
            if held > limit:
                key, count = add_up(keys, counts)
                keys, counts, held = [key], [count], len(key)
                limit = max(at_a_time, 2 * held)
        if not held:
            return
        key, n = add_up(keys, counts)
        one, other = key >> 32, key & 0xFFFFFFFF
        yield from best(one, other, n)
        mixed = (one >= size) & (other < size)
        yield from best(other[mixed], one[mixed], n[mixed])

    return lists.repartition(n_partitions, "one").mapInArrow(run, "id int, other_id int, n_both bigint")


def _near_names(docs: DataFrame, n_documents: int, names: DataFrame, k: int) -> DataFrame:
    """Pairs of ``names`` (id, df) that can be among the ``k`` best of a name, counted over ``docs`` (ids)."""
    spark = docs.sparkSession
    sizes = [tuple(row) for row in names.groupBy("df").agg(F.min("id").alias("first")).select("first", "df").orderBy("first").collect()]
    rare = F.filter("ids", lambda x: x >= FREQUENT_NAMES)
    n_pairs = docs.agg(F.sum(F.size(rare).cast("bigint") * F.size("ids"))).first()[0] or 0
    n_partitions = n_pairs // TASK_PAIRS + int(spark.conf.get("spark.sql.shuffle.partitions"))
    starts = F.sequence(F.lit(1), F.size("ids"), F.lit(BLOCK_NAMES))
    blocks = docs.select(rare.alias("rare"), F.explode(F.transform(starts, lambda at: F.slice("ids", at, BLOCK_NAMES))).alias("others"))
    lists = blocks.select(F.explode("rare").alias("one"), "others", F.transform("others", lambda _: F.lit(1)).alias("n"))
    return _best_pairs(lists.unionByName(_frequent_pairs(docs)), n_partitions, n_documents, sizes, k)


def relate_terms(terms: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms most related to each term of ``terms`` (term, doc_id): (term, related, n_both, score, rank).

    Two terms are related if they share more documents than they would by
    chance.  Scores equal to nine decimals are a tie, which the smaller term
    wins.  Repeated rows count once; a term without related ones has no rows."""
    shared_dir(terms.sparkSession)
    held = terms.select("term", "doc_id").distinct().checkpoint()
    same_documents = F.struct(
        F.count("*").alias("df"), F.bit_xor(F.xxhash64("doc_id")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "doc_id")).alias("b")
    )
    groups = held.groupBy("term").agg(same_documents.alias("docs")).checkpoint()

    # One more than k, as a term isn't related to itself.
    first = F.row_number().over(Window.partitionBy("docs").orderBy("term"))
    members = groups.withColumn("n", first).where(F.col("n") <= k + 1)
    members = members.groupBy("docs").agg(F.sort_array(F.collect_list("term")).alias("members")).checkpoint()
    names = _number_names(members.select(F.col("members")[0].alias("term"), F.col("docs.df").alias("df"))).checkpoint()
    docs = held.join(names, "term").groupBy("doc_id").agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids").checkpoint()
    # Every document has a name for each of its terms.
    n_documents = docs.count()
    near = _near_names(docs, n_documents, names, k + 1)

    # The best k + 1 terms are among the first members of the best k + 1 groups.
    by_id = members.join(names.withColumnRenamed("term", "name"), F.col("members")[0] == F.col("name")).select("id", "df", "docs", "members").checkpoint()
    one = by_id.select("id", F.col("df").alias("one_df"), "docs")
    found = near.join(by_id.select(F.col("id").alias("other_id"), "df", "members"), "other_id").join(one.drop("docs"), "id")
    together = F.col("n_both").cast("double") * n_documents
    by_chance = F.col("one_df").cast("double") * F.col("df")
    scored = found.withColumn("score", F.col("n_both") * F.log(together / by_chance))
    candidate = F.struct((-F.round("score", 9)).alias("order"), F.col("related"), F.col("n_both"), F.col("score"))
    lists = (
        scored.select("id", "n_both", "score", F.explode("members").alias("related"))
        .groupBy("id")
        .agg(F.slice(F.sort_array(F.collect_list(candidate)), 1, k + 1).alias("best"))
        .join(one, "id")
        .select("docs", "best")
        .checkpoint()
    )
    others = F.slice(F.filter("best", lambda x: x["related"] != F.col("term")), 1, k)
    ranked = groups.join(lists, "docs").select("term", F.posexplode(others).alias("at", "found"))
    return ranked.select("term", "found.related", "found.n_both", "found.score", (F.col("at") + 1).cast("bigint").alias("rank"))


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms most related to each term of the accepted posts: (term, related, n_both, score, rank)."""
    return relate_terms(terms_stop_then_stem(tables.post_lines(spark, data_dir), tables.lexicon(spark, data_dir)))


# Reference SQL (DuckDB): every pair of terms, without groups.
RELATED_TERMS_SQL = (
    sql_parts.chain_a()
    + """,
held AS (SELECT DISTINCT term, doc_id FROM terms_a),
n AS (SELECT count(DISTINCT doc_id) AS n FROM held),
f AS (SELECT term, count(*) AS df FROM held GROUP BY term),
pairs AS (
  SELECT a.term, b.term AS related, count(*) AS n_both
  FROM held a JOIN held b ON a.doc_id = b.doc_id AND a.term <> b.term GROUP BY ALL
),
scores AS (
  SELECT p.*, n_both * ln(n_both * n / (x.df * y.df)) AS score
  FROM pairs p JOIN f x ON x.term = p.term JOIN f y ON y.term = p.related, n WHERE n_both * n > x.df * y.df
),
r AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY round(score, 9) DESC, related) AS rank FROM scores)
SELECT term, related, n_both, score, rank FROM r WHERE rank <= 10"""
)
