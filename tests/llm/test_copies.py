import hashlib
import random
import re

import xxhash
from pyspark.sql import functions as F

from termweave.llm import exact_dedup, line_dedup, simhash
from termweave.llm.components import connected_components
from tests.llm.documents import odd_documents, prose


def test_exact_copies(spark):
    docs = odd_documents(spark)
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    # With one frequent text broadcast and the rest shuffled, or all shuffled.
    for tracked, frequent in ((20_000, 1_000), (10, 1)):
        rows = exact_dedup.group_copies(docs, tracked, frequent).collect()
        assert len(rows) == len(texts)
        kept = {r.text_sha256 for r in rows if r.kept}
        assert len(kept) == sum(r.kept for r in rows) == len({t for _, t in texts})
        for r in rows:
            group = [d for d, t in texts if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256]
            assert (r.group_size, r.keep_id) == (len(group), max((d for d in group if d is not None), default=None))
            assert r.doc_id == r.keep_id or not r.kept


def test_one_row_of_each_text_stays(spark):
    docs = odd_documents(spark)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({r.text or "" for r in docs.collect()})
    assert exact_dedup.drop_exact_copies(docs.where("false")).isEmpty()


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    for row in odd_documents(spark).select("text").collect():
        assert simhash.fingerprint(row.text) == plain_fingerprint(row.text)


def classes(points, distance=3):
    """Smallest member that each point reaches, by comparing all pairs."""
    root = {p: p for p in points}
    changed = True
    while changed:
        changed = False
        for p in points:
            least = min(root[q] for q in points if (p ^ q).bit_count() <= distance)
            changed |= least < root[p]
            root[p] = min(root[p], least)
    return root


def random_points(n, seed=3):
    """Unsigned numbers in clusters of neighbours, some in long chains."""
    rng = random.Random(seed)
    points = [rng.getrandbits(64) for _ in range(n // 4)]
    while len(points) < n:
        near = points[-1] if rng.random() < 0.5 else rng.choice(points)
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            near ^= 1 << bit
        points.append(near)
    return sorted(set(points))


def test_links_equal_all_pairs(spark, monkeypatch):
    points = random_points(600)
    # Small shards, so that links cross many boundaries.
    monkeypatch.setattr(simhash, "COMPARED", 16)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in points]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint long"))
    root = {r.node % (1 << 64): r.root for r in connected_components(links).collect()}
    want = classes(points)
    groups = lambda key: sorted(sorted(q for q in points if key(q) == k) for k in {key(p) for p in points})
    assert groups(lambda p: root.get(p, p - (1 << 64) if p >> 63 else p)) == groups(want.get)


def test_more_fingerprints_make_more_shards_not_larger_ones():
    for n in (1, 10_000, 10**6, 10**9, 10**12):
        size, leaf = simhash.tree_size(n)
        assert leaf * min(n / size, n) <= simhash.SHARD
        assert size <= 10**7 and leaf >= 8


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    rows = connected_components(edges.union(spark.createDataFrame([(101, 100), (100, 100)], "a long, b long"))).collect()
    assert {r.node: r.root for r in rows} == {**dict.fromkeys(range(1, 60), 0), 101: 100}
    assert connected_components(edges.where("false")).isEmpty()


def test_near_copies_of_odd_documents(spark):
    docs = odd_documents(spark)
    rows = simhash.group_near_copies(docs).collect()
    assert len(rows) == docs.count()
    points = {plain_fingerprint(r.text) for r in docs.collect()}
    root = classes(sorted(points))
    for r in rows:
        group = [x.doc_id for x in rows if root[int(x.fingerprint, 16)] == root[int(r.fingerprint, 16)]]
        assert r.component_id == min((d for d in group if d is not None), default=None)
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.component_id for r in rows}
    assert simhash.drop_near_copies(docs.where("false")).isEmpty()


def close(a, b, first_edit=8):
    """Whether two lines are the same or within the edits allowed, by the whole distance table."""
    edits, length = 0, first_edit
    while length <= min(len(a), len(b)):
        edits, length = edits + 1, 4 * length
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1] <= edits


def test_repeated_lines_equal_all_pairs(spark):
    rng = random.Random(1)
    lines = ["".join(rng.choices("abcdefgh ij", k=n)) + "z" for n in (6, 7, 8, 12, 30, 33, 63, 126, 130, 200)]
    rows = []
    for doc_id in range(40):
        text = []
        for _ in range(rng.randint(0, 5)):
            line = list(rng.choice(lines))
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                at = rng.randrange(len(line))
                line[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
            text.append(rng.choice(["".join(line), "".join(line), "short", " "]))
        rows.append((doc_id, "\n".join(text) if text else None))
    seen, want, texts = [], {}, {}
    for doc_id, text in rows:
        places, kept = [], []
        for place, line in enumerate((text or "").split("\n")):
            if line.strip():
                places.append(place)
                if not any(close(line, other) for other in seen):
                    kept.append(place)
                seen.append(line)
        want[doc_id] = (len(places), len(places) - len(kept), kept)
        texts[doc_id] = text and "\n".join(x for i, x in enumerate(text.split("\n")) if i in kept or not x.strip())
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in line_dedup.first_lines(docs).collect()} == want
    assert dict(map(tuple, line_dedup.drop_repeated_lines(docs).collect())) == texts


def test_lines_that_differ_in_a_few_characters_repeat(spark):
    notice = "Copyright {} Example Press. All rights reserved."
    texts = [notice.format(2019), notice.format(2021), notice.format(1987), "Page 12 of 90", "Page 13 of 90", "cat", "car"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    repeats = lambda **options: [r.doc_id for r in line_dedup.first_lines(docs, **options).orderBy("doc_id").collect() if r.n_repeats]
    assert repeats() == [1, 4]
    assert repeats(first_edit=100) == []


def test_lines_under_one_key_are_compared_whole(spark, monkeypatch):
    """With every line under the same key, only the distance of whole lines tells them apart."""
    indexed = lambda lines, first_edit: lines.select(F.lit(1).cast("long").alias("key"), *lines.columns)
    monkeypatch.setattr(line_dedup, "_indexed", indexed)
    texts = ["a line of some words", "other words, same end", "a line of some wards", "other words, some end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.first_lines(docs).collect() if r.n_repeats} == {2, 3}


def test_lines_stay_out_of_the_join_of_their_keys(spark, monkeypatch):
    """A line has many keys, so a join by shuffle would write its text as many times."""
    plans = []

    def stored(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return df.checkpoint()

    monkeypatch.setattr(line_dedup, "stored", stored)
    monkeypatch.setattr(line_dedup, "BROADCAST_KEYS", 0)
    docs = spark.createDataFrame([(1, "a line of some words"), (2, "a line of some wards")], "doc_id long, text string")
    assert [r.doc_id for r in line_dedup.first_lines(docs).collect() if r.n_repeats] == [2]
    columns = next(p for p in plans if "Join Inner" in p).split("AS key#")[1].splitlines()[0]
    assert "place#" in columns and "line#" not in columns


def test_repeated_lines_of_odd_documents(spark):
    docs = odd_documents(spark, [(90, prose(1, "de"), "de")])
    rows = {r.doc_id: r for r in line_dedup.first_lines(docs).collect()}
    assert rows[90].n_repeats == 1 and rows[33].n_lines == 0 and rows[37].n_repeats == 0
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns
    assert line_dedup.first_lines(docs.where("false")).isEmpty()
