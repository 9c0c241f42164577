"""The best documents for each of a set of queries, over whole texts.

One scan turns the documents into blocks of posting lists of the words that the
queries ask for.  Each block is searched on its own, in two ways at once.  The
scores of a query's short lists are summed up into accumulators.  These then
count as one more list, next to the long ones: documents are taken in order,
range by range, from the lists that could still lift one among the best, and
are only looked up in the others while the sum of their bounds gives them a
chance.  What was found in earlier blocks of a task raises the bar for later ones.

Scores are whole numbers, so they are the same whatever the order of summing."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.rows import ship_package, stored, values
from termweave.sources.tables import read_table, spread

BEST = 10
# Queries answered in one scan of the documents.
QUERIES = 10_000
# A list counts as short up to this share of a block's documents.
SHORT = 1 / 16
# Documents that are taken from the lists at a time.
RANGE = 2048

# A-Z become lower case and ASCII characters that are no letter or digit separate words.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

BLOCK = "lengths array<int>, terms array<int>, ends array<int>, docs array<int>, tfs array<int>, n_docs long, n_words long"


class PostingList(NamedTuple):
    """Documents of a block in ascending order, and what each one scores."""

    docs: np.ndarray
    scores: np.ndarray


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8; none for null."""
    return text.translate(_WORD_BYTES).split() if text else []


def posting_blocks(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """A row for each batch of ``docs`` (doc_id, text): the posting lists of all
    words in ``vocabulary``, and the number of documents with words and of their words.

    Documents are numbered within their block by doc_id, null first."""
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = pc.sort_indices(batch, [("doc_id", "ascending")], null_placement="at_start")
            batch = batch.take(order)
            lengths, found = [], []
            for text in values(batch.column("text").cast(pa.large_binary())):
                words = words_of(text)
                lengths.append(len(words))
                found.append(np.fromiter((i for i in map(vocabulary.get, words) if i is not None), np.int64))
            document = np.repeat(np.arange(len(found)), [len(terms) for terms in found])
            pairs, tfs = np.unique(np.concatenate([*found, np.empty(0, np.int64)]) << 32 | document, return_counts=True)
            terms, sizes = np.unique(pairs >> 32, return_counts=True)
            lists = {"lengths": lengths, "terms": terms, "ends": np.cumsum(sizes), "docs": pairs & 0xFFFFFFFF, "tfs": tfs}
            row = {"doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(batch.schema.field("doc_id").type))}
            row |= {name: pa.array([np.asarray(numbers, np.int32)], pa.list_(pa.int32())) for name, numbers in lists.items()}
            row |= {"n_docs": [int(np.count_nonzero(lengths))], "n_words": [sum(lengths)]}
            yield pa.RecordBatch.from_pydict(row)

    return docs.select("doc_id", "text").mapInArrow(index, f"doc_ids array<{id_type}>, {BLOCK}")


def merged(lists: Sequence[PostingList]) -> PostingList:
    """One list with the summed scores of all documents in ``lists``."""
    if len(lists) == 1:
        return lists[0]
    docs, place = np.unique(np.concatenate([x.docs for x in lists] or [np.empty(0, np.int64)]), return_inverse=True)
    scores = np.zeros(len(docs), np.int64)
    np.add.at(scores, place, np.concatenate([x.scores for x in lists] or [np.empty(0, np.int64)]))
    return PostingList(docs, scores)


def best_of_lists(lists: Sequence[PostingList], n_docs: int, k: int, bar: int = 1, short: float = SHORT) -> PostingList:
    """The ``k`` documents with the highest sums of scores over ``lists``, best
    first, and the first document on a tie; only those that reach ``bar``."""
    long = [x for x in lists if len(x.docs) > short * n_docs]
    accumulators = merged([x for x in lists if len(x.docs) <= short * n_docs])
    lists = sorted((x for x in (accumulators, *long) if len(x.docs)), key=lambda x: -int(x.scores.max()))
    # The most that a document can score in a list and all that follow it.
    bounds = np.cumsum([0, *(int(x.scores.max()) for x in reversed(lists))])[::-1].tolist()
    best = PostingList(np.empty(0, np.int64), np.empty(0, np.int64))
    for start in range(0, n_docs, RANGE):
        # Documents that are only in the lists from here on can't reach the bar.
        needed = sum(bound >= bar for bound in bounds[:-1])
        if not needed:
            break
        parts = []
        for x in lists[:needed]:
            a, b = np.searchsorted(x.docs, (start, start + RANGE))
            parts.append(PostingList(x.docs[a:b], x.scores[a:b]))
        docs, scores = merged(parts)
        for i in range(needed, len(lists) + 1):
            hopeful = scores + bounds[i] >= bar
            docs, scores = docs[hopeful], scores[hopeful]
            if i == len(lists) or not len(docs):
                break
            at = np.minimum(np.searchsorted(lists[i].docs, docs), len(lists[i].docs) - 1)
            scores = scores + np.where(lists[i].docs[at] == docs, lists[i].scores[at], 0)
        if len(docs):
            docs, scores = np.concatenate([best.docs, docs]), np.concatenate([best.scores, scores])
            order = np.lexsort((docs, -scores))[:k]
            best = PostingList(docs[order], scores[order])
            if len(order) == k:
                bar = max(bar, int(best.scores[-1]))
    return best


def term_weight(n_docs: int, df: int) -> int:
    """How much a word counts that ``df`` of all documents with words hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def search(docs: DataFrame, queries: Sequence[tuple[Any, Counter]], id_type: str, k: int = BEST) -> DataFrame:
    """The ``k`` best documents of each query (id, words with their number)."""
    vocabulary = {word: i for i, word in enumerate(sorted({word for _, words in queries for word in words}))}
    blocks = stored(posting_blocks(docs, vocabulary))
    size = blocks.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    n_docs, n_words = size["docs"] or 0, size["words"] or 0
    sizes = F.transform("ends", lambda end, i: end - F.coalesce(F.get("ends", i - 1), F.lit(0)))
    found = blocks.select(F.explode(F.arrays_zip("terms", sizes.alias("df")))).select("col.*").groupBy("terms").agg(F.sum("df").alias("df"))
    weights = {row["terms"]: term_weight(n_docs, row["df"]) for row in found.collect()}
    asked = [[(vocabulary[word], times) for word, times in words.items() if weights.get(vocabulary[word])] for _, words in queries]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bars: dict[int, int] = defaultdict(lambda: 1)
        for batch in batches:
            for row in range(batch.num_rows):
                column = {name: batch.column(name)[row].values for name in batch.schema.names if name not in ("n_docs", "n_words")}
                lengths, terms, ends, places, tfs = (
                    column[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in ("lengths", "terms", "ends", "docs", "tfs")
                )
                long = 25 + 75 * lengths * n_docs // n_words if n_words else lengths
                scores = 1_000_000_000 * tfs // (1000 * tfs + 8 * long[places])
                part = {t: slice(a, b) for t, a, b in zip(terms.tolist(), [0, *ends.tolist()], ends.tolist())}
                for query, words in enumerate(asked):
                    lists = [PostingList(places[part[t]], scores[part[t]] * (weights[t] * times)) for t, times in words if t in part]
                    top = best_of_lists(lists, len(lengths), k, bars[query])
                    if len(top.docs) == k:
                        bars[query] = int(top.scores[-1])
                    if len(top.docs):
                        doc_ids = column["doc_ids"].take(pa.array(top.docs))
                        numbers = np.full(len(doc_ids), query, np.int32)
                        yield pa.RecordBatch.from_pydict({"query": numbers, "doc_id": doc_ids, "score": top.scores})

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = blocks.mapInArrow(best, f"query int, doc_id {doc_type}, score long").withColumn("rank", F.row_number().over(order))
    ids = docs.sparkSession.createDataFrame([(i, query_id) for i, (query_id, _) in enumerate(queries)], f"query int, item_id {id_type}")
    return top.where(F.col("rank") <= k).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that match each row of
    ``items`` (item_id, text) best: (item_id, rank, doc_id, score).

    Documents without a common word, or only with words that all documents have,
    aren't listed.  Of equal scores the smaller doc_id comes first, and null
    before all.  Rows of ``docs`` that share a doc_id are documents of their own;
    rows of ``items`` that share an item_id are one query with all their words."""
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType.simpleString()
    texts = items.groupBy("item_id").agg(F.concat_ws("\n", F.collect_list("text")).alias("text"))
    result = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    for rows in batched(texts.toLocalIterator(), QUERIES):
        queries = [(row["item_id"], Counter(words_of(row["text"].encode()))) for row in rows]
        result = result.unionByName(search(docs, queries, id_type, k))
    return result


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rank_documents(docs, read_table(spark, data_dir, "benchmark"))
