"""Learned stems, influence and bursts against plain Python."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from termweave.functions.text import DEFAULT_STOP_WORDS
from termweave.plans import influence
from termweave.sources import feed, tables


def expected_stems(held):
    """{term: stem} from {term: documents}, comparing all pairs."""
    n = len(set().union(*held.values()))
    words = [t for t in held if 3 <= len(t) <= 49 and t.isascii() and t.isalpha() and t.islower() and t not in DEFAULT_STOP_WORDS]
    by_beginning, classes = defaultdict(list), {}
    for word in sorted(words):
        by_beginning[word[:3]].append(word)
    for group in by_beginning.values():
        for a, b in combinations(group, 2):
            common = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            both = len(held[a] & held[b])
            if max(len(a), len(b)) - common <= 4 and both >= 2 and 100 * (both * n - len(held[a]) * len(held[b])) > n * (len(held[a]) + len(held[b])):
                merged = classes.get(a, {a}) | classes.get(b, {b})
                classes.update(dict.fromkeys(merged, merged))
    return {t: min(c, key=lambda w: (len(w), w)) for t, c in classes.items()}


def solved_ranks(names, links):
    names = sorted(names)
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    passed = np.zeros((n, n))
    for source, target in links:
        passed[at[target], at[source]] = 1
    out = passed.sum(0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def test_influence_equals_the_solved_equations(spark, sf_small):
    names, links = influence.mention_links(feed.accepted_posts(tables.post_lines(spark, sf_small)))
    pairs = {tuple(r) for r in links.collect()}
    want, fans = solved_ranks({r.name for r in names.collect()}, pairs), Counter(target for _, target in pairs)
    got = influence.mention_rank(spark, sf_small).collect()
    assert len(got) == len(want) and math.isclose(sum(r.score for r in got), 1)
    assert all(math.isclose(r.score, want[r.name], rel_tol=1e-3) and r.n_fans == fans[r.name] for r in got)


def test_influence_in_rings_and_without_links(spark):
    names = spark.createDataFrame([(c,) for c in "abcdefaa"], "name string")
    pairs = {("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "a"), ("e", "d")}
    links = spark.createDataFrame(sorted(pairs), "source string, target string")
    got = {r.name: r.score for r in influence.rank_names(names, links).collect()}
    assert got == pytest.approx(solved_ranks(set("abcdef"), pairs), rel=1e-3)
    assert {r.score for r in influence.rank_names(names, links.where("false")).collect()} == {1 / 6}
    assert influence.rank_names(names.where("false"), links.where("false")).isEmpty()


def expected_bursts(counts, sizes):
    """Runs of the cheapest states over all hours, for one term's posts by hour."""
    p = sum(counts.values()) / sum(sizes.values())
    if 2 * p >= 1:
        return []
    cost = lambda r, d, q: -r * math.log(q) - (d - r) * math.log(1 - q)
    best = {0: (0.0, 0, ()), 1: (math.inf, 0, ())}
    for hour in sorted(sizes):
        r, d = counts.get(hour, 0), sizes[hour]
        calm = min(best[0], best[1])
        begun, kept = (best[0][0] + 3, *best[0][1:]), best[1]
        burst = min(begun, kept)
        best = {0: (calm[0] + cost(r, d, p), calm[1], (*calm[2], 0)), 1: (burst[0] + cost(r, d, 2 * p), burst[1] + 1, (*burst[2], 1))}
    runs, before = [], 0
    for hour, state in zip(sorted(sizes), min(best.values())[2]):
        if state:
            if not before:
                runs.append([hour, hour, 0, 0.0])
            r, d = counts.get(hour, 0), sizes[hour]
            runs[-1][1:] = hour, runs[-1][2] + r, runs[-1][3] + cost(r, d, p) - cost(r, d, 2 * p)
        before = state
    return runs
