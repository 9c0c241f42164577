"""Related terms against every pair counted in plain Python, on invented documents."""

import math
import random

from termweave.plans import related


def brute_force(rows, k):
    held = {}
    for term, doc in rows:
        held.setdefault(term, set()).add(doc)
    n = len(set().union(*held.values()))
    found = {}
    for a, docs in held.items():
        scored = []
        for b, others in held.items():
            both = len(docs & others)
            if a != b and both * n > len(docs) * len(others):
                score = both * math.log(both * n / (len(docs) * len(others)))
                scored.append((-round(score, 9), b, both))
        for rank, (order, b, both) in enumerate(sorted(scored)[:k], 1):
            found[a, b] = (both, -order, rank)
    return found


def relate(spark, rows, k):
    terms = spark.createDataFrame(rows, "term string, doc_id string")
    return {(r.term, r.related): (r.n_both, round(r.score, 9), r["rank"]) for r in related.relate_terms(terms, k).collect()}


def test_every_pair_counts_in_short_and_long_documents(spark, monkeypatch):
    monkeypatch.setattr(related, "BLOCK_NAMES", 4)
    rng = random.Random(5)
    rows = [(f"w{int(rng.paretovariate(0.8)) % 40}", str(rng.randrange(25))) for _ in range(250)]
    # One long document with many terms of its own, and a term that most documents hold.
    rows += [(f"only{i}", "3") for i in range(30)] + [("often", str(i)) for i in range(20)]
    assert relate(spark, rows, 5) == brute_force(rows, 5)


def test_frequent_and_rare_names_give_every_pair(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(f"w{int(rng.paretovariate(0.7)) % 60}", str(rng.randrange(30))) for _ in range(400)]
    want = brute_force(rows, 4)
    for n_frequent, at_a_time in ((1, 7), (5, 20), (1000, 50)):
        monkeypatch.setattr(related, "FREQUENT_NAMES", n_frequent)
        monkeypatch.setattr(related, "PAIRS_AT_A_TIME", at_a_time)
        monkeypatch.setattr(related, "TASK_PAIRS", 500)
        assert relate(spark, rows, 4) == want


def test_terms_of_the_same_documents_and_of_all_documents(spark):
    rows = [("a", "1"), ("b", "1"), ("b", "1"), ("c", "1"), ("all", "1"), ("all", "2"), ("alone", "2")]
    score = round(math.log(2), 9)
    assert relate(spark, rows, 1) == {("a", "b"): (1, score, 1), ("b", "a"): (1, score, 1), ("c", "a"): (1, score, 1)}


def test_no_documents(spark):
    assert relate(spark, [], 3) == {}
