import math
import random
import re
from collections import Counter

import numpy as np

from termweave.llm import ranked_search as search
from tests.llm.documents import odd_documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(lower)


def scored(docs, items, k=10):
    """The expected rows, from every document's score for every item."""
    bags = [(d, words(t)) for d, t in docs if words(t)]
    n, total = len(bags), sum(len(bag) for _, bag in bags)
    df = Counter(word for _, bag in bags for word in set(bag))
    rows = []
    for item_id, text in items:
        found = []
        for doc_id, bag in bags:
            tf, m = Counter(bag), 100 - 75 + 75 * len(bag) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 8 * m)) for w in words(text) if tf[w]
            )
            if score > 0:
                found.append((-score, doc_id is not None, doc_id))
        rows += [(item_id, rank, d, -s) for rank, (s, _, d) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows, key=repr)


def test_equals_scoring_every_document(spark):
    docs = odd_documents(spark, [(60 + i, prose(i % 5, "de", 30), "de") for i in range(40)])
    items = [(1, prose(0)), (2, "WORD word the, über-Über"), (3, None), (4, ""), (5, "nowhere0"), (None, prose(3, "de", 50)), (6, "one 99 t s")]
    items_df = spark.createDataFrame([(*x, 1, "y") for x in items], "item_id long, text string, doc_id int, score string")
    want = scored([(r.doc_id, r.text) for r in docs.collect()], items)
    for n in (1, 5):
        got = search.rank_documents(docs.repartition(n), items_df).collect()
        assert sorted((tuple(r) for r in got), key=repr) == want
    assert {r[0] for r in want} == {1, 2, None, 6}


def test_rows_of_one_item_and_empty_tables(spark):
    docs, one = odd_documents(spark), spark.createDataFrame([(1, "the worly"), (1, "schung the")], "item_id long, text string")
    got = search.rank_documents(docs, one).collect()
    assert sorted(map(tuple, got), key=repr) == scored([(r.doc_id, r.text) for r in docs.collect()], [(1, "the worly schung the")])
    assert search.rank_documents(docs.where("false"), one).isEmpty()
    assert search.rank_documents(docs, one.where("false")).isEmpty()


def test_blocks_of_queries(spark, monkeypatch):
    docs = odd_documents(spark)
    items = [(i, prose(i, n_words=5)) for i in range(7)]
    monkeypatch.setattr(search, "QUERIES", 3)
    got = search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == scored([(r.doc_id, r.text) for r in docs.collect()], items)


def test_best_of_lists_equals_full_sums(monkeypatch):
    rng = random.Random(8)
    monkeypatch.setattr(search, "RANGE", 16)
    for _ in range(300):
        n = rng.randint(1, 200)
        lists = []
        for _ in range(rng.randint(0, 6)):
            docs = sorted(rng.sample(range(n), rng.randint(1, n)))
            lists.append(search.PostingList(np.array(docs), np.array([rng.randint(1, rng.choice([3, 50])) for _ in docs])))
        sums = Counter()
        for x in lists:
            sums.update(dict(zip(x.docs.tolist(), x.scores.tolist())))
        bar, k = rng.choice([1, 1, 30]), rng.randint(1, 12)
        want = sorted((-s, d) for d, s in sums.items() if s >= bar)[:k]
        got = search.best_of_lists(lists, n, k, bar, short=rng.choice([0, 0.2, 1]))
        assert [(-s, d) for d, s in zip(got.docs.tolist(), got.scores.tolist())] == want
