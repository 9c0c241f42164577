"""Shared phrases, split hashtags and trend figures against plain Python."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from termweave.functions.fields import EPOCH_MS
from termweave.plans import trends
from termweave.plans.common import terms_stop_then_stem
from termweave.sources import tables


def expected_phrases(lines, min_docs=5):
    """All phrases of ``lines``, pairs of a document and its words, counted one by one."""
    docs, n = defaultdict(set), Counter()
    for doc_id, words in lines:
        for start, end in combinations(range(len(words) + 1), 2):
            if end - start > 1:
                phrase = " ".join(words[start:end])
                docs[phrase].add(doc_id)
                n[phrase] += 1
    return {(p, p.count(" ") + 1, len(d), n[p]) for p, d in docs.items() if len(d) >= min_docs}


def likeliest(text, known, total):
    """The best of all splits."""
    found = []
    for n in range(len(text)):
        for cuts in combinations(range(1, len(text)), n):
            pieces = [text[a:b] for a, b in zip((0, *cuts), (*cuts, len(text)))]
            score = sum(math.log(known.get(p, 10 ** (1 - len(p))) / total) for p in pieces)
            found.append((-round(score, 9), len(pieces), " ".join(pieces), score))
    return min(found)[2:]


def test_trends_over_two_runs(spark, sf_small, scratch):
    want = defaultdict(lambda: [0, set(), set()])
    found = terms_stop_then_stem(tables.post_lines(spark, sf_small), tables.lexicon(spark, sf_small), carry=("author_id",))
    for r in found.collect():
        if 100000 < int(r.doc_id) < 1 << 63:
            day = (EPOCH_MS + (int(r.doc_id) >> 22)) // 86_400_000
            for key in ((day, r.term), (day, None), (None, r.term), (None, None)):
                want[key][0] += 1
                want[key][1].add(r.doc_id)
                want[key][2].add(r.author_id)
    got = trends.trend_rollup(spark, sf_small, f"{scratch}/t").selectExpr("unix_date(day) as day", "term", "n", "est_docs", "est_authors").collect()
    assert len(got) == len(want)
    for r in got:
        n, docs, authors = want[r.day, r.term]
        assert r.n == n and r.est_docs == pytest.approx(len(docs), rel=0.05) and r.est_authors == pytest.approx(len(authors), rel=0.05)
