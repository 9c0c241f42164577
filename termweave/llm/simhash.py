"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Two fingerprints within ``distance`` bits differ in at most half as many bits
(rounded down) in one of their halves.  Each half therefore gets a
vantage-point tree with that smaller radius: a node splits the half-fingerprints
by their Hamming distance to a vantage point, and by the triangle inequality
only those at the boundary can have a partner on both sides, so only they are
sent to both.  A leaf is a shard whose members are compared with each other in
full.  Halving the radius is what makes the bounds prune: over all 64 bits, most
distances lie so close together that almost everything would be a boundary."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from termweave.llm.components import connected_components
from termweave.llm.rows import keep_documents, ship_package, stored, values
from termweave.sources.tables import read_table, spread

SHINGLE = 3
DISTANCE = 3
SEED = 42
# Fingerprints that a tree is built from, unless its shards would grow beyond SHARD.
TREE_SAMPLE = 4096
# About the most fingerprints that a shard gets besides those at its boundary.
SHARD = 1 << 20
# A shard splits further in its task while it has more members than this.
COMPARED = 2048

_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The text's SimHash as an unsigned number.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    text with fewer words than a shingle is one shingle; without words it is 0."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    n = len(words) - shingle + 1
    if n < 2:
        return xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[: n - 1]]).tolist()
    parts = map(joined.__getitem__, map(slice, starts, (ends[shingle - 1 :] - 1).tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), np.uint64, n)
    # Eight byte-wide counters are summed at once, over as many rows as a byte can count.
    blocks = np.arange(0, n, 255)
    result = 0
    for k in range(8):
        counts = np.add.reduceat((hashes >> np.uint64(k)) & _LANES, blocks).view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        for lane in np.flatnonzero(2 * counts > n).tolist():
            result |= 1 << (8 * lane + k)
    return result


def fingerprint_of(text: str = "text", shingle: int = SHINGLE) -> Column:
    """SimHash of a text column, as a signed 64-bit number."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.fromiter((fingerprint(text, shingle) for text in values(batch)), np.uint64, len(batch))
            yield pa.array(found.view(np.int64))

    return hashed(F.col(text))


class VantageTree:
    """A tree over one half (0: low, 1: high) of the fingerprints.

    ``radius`` is the most bits that partners differ by in this half."""

    def __init__(self, sample: np.ndarray, half: int, radius: int, leaf: int):
        self.half, self.radius = half, radius
        self.nodes: list[tuple[int, int, int, int] | None] = []
        self._grow(self._part(sample), leaf, np.random.default_rng(half))

    def _part(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> np.uint64(32 * self.half)).astype(np.uint32)

    def _grow(self, points: np.ndarray, leaf: int, rng: np.random.Generator) -> int:
        at = len(self.nodes)
        self.nodes.append(None)
        if len(points) > leaf:
            # The vantage point with the smallest boundary of a few tried.
            best = (0.9 * len(points), 0, 0)
            for vantage in rng.choice(points, 8):
                far = np.bitwise_count(points ^ vantage)
                middle = int(np.median(far))
                for bound in (middle - 1, middle):
                    left, right = np.count_nonzero(far <= bound), np.count_nonzero(far > bound - self.radius)
                    best = min(best, (max(left, right), int(vantage), bound))
            if best[0] < 0.9 * len(points):
                _, vantage, bound = best
                far = np.bitwise_count(points ^ np.uint32(vantage))
                near_at = self._grow(points[far <= bound], leaf, rng)
                far_at = self._grow(points[far > bound - self.radius], leaf, rng)
                self.nodes[at] = (vantage, bound, near_at, far_at)
        return at

    def shards(self, fingerprints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the indexes of the fingerprints that belong to it or lie at its boundary."""
        part, todo = self._part(fingerprints), [(0, np.arange(len(fingerprints)))]
        while todo:
            at, rows = todo.pop()
            if len(rows) and self.nodes[at]:
                vantage, bound, near_at, far_at = self.nodes[at]
                far = np.bitwise_count(part[rows] ^ np.uint32(vantage))
                todo += [(near_at, rows[far <= bound]), (far_at, rows[far > bound - self.radius])]
            elif len(rows):
                yield at, rows


def links_within(points: np.ndarray, half: int, distance: int) -> list[tuple[int, int]]:
    """Links that connect all of ``points`` within ``distance`` bits of each other, at most one a point."""
    if len(points) > COMPARED:
        tree = VantageTree(points[:: -(-len(points) // TREE_SAMPLE)], half, distance // 2, max(2, TREE_SAMPLE * COMPARED // len(points) // 2))
        shards = [rows for _, rows in tree.shards(points)]
        if len(shards) > 1 and max(map(len, shards)) < 0.95 * len(points):
            return [link for rows in shards for link in links_within(points[rows], half, distance)]
    linked = np.zeros(len(points), bool)
    for start in range(0, len(points), 256):
        near = np.bitwise_count(points[start : start + 256, None] ^ points) <= distance
        linked[start : start + 256] = np.count_nonzero(near, 1) > 1
    # A point leaves ``rest`` once reached, so a dense group costs few comparisons.
    rest, links = points[linked], []
    while len(rest):
        first, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= distance
            links += [(int(first), int(x)) for x in rest[near]]
            reached += list(rest[near])
            rest = rest[~near]
    return links


def tree_size(n: int) -> tuple[int, int]:
    """How many of ``n`` fingerprints to build the shards' tree from, and how many of these a leaf may hold.

    More fingerprints make more shards rather than larger ones."""
    sample = max(TREE_SAMPLE, -(-8 * n // SHARD))
    return sample, max(8, sample * COMPARED // (2 * n))


def link_fingerprints(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect every two rows of ``distinct`` (fingerprint) within ``distance`` bits."""
    ship_package(distinct.sparkSession)
    ranges, n = 1 << 20, max(distinct.count(), 1)
    size, leaf = tree_size(n)
    share = -(-ranges * size // n)
    sample = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(ranges)) < share)
    known = np.sort(sample.toPandas()["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    trees = [VantageTree(known, half, distance // 2, leaf) for half in (0, 1)]

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("fingerprint").to_numpy().view(np.uint64)
            for tree in trees:
                for shard, rows in tree.shards(points):
                    yield pa.RecordBatch.from_pydict(
                        {"shard": np.full(len(rows), 2 * shard + tree.half), "fingerprint": points[rows].view(np.int64)}
                    )

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        points = shard["fingerprint"].to_numpy().view(np.uint64)
        links = links_within(points, int(shard["shard"].iloc[0]) % 2, distance)
        return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return (
        distinct.select("fingerprint")
        .mapInArrow(to_shards, "shard long, fingerprint long")
        .groupBy("shard")
        .applyInPandas(compare, "a long, b long")
        .distinct()
    )


def group_near_copies(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The near-duplicate group of each row of ``docs`` (doc_id, text): (doc_id, fingerprint, component_id).

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id that such links lead to, and is
    null only if no row of the group has a doc_id.  Texts without words share
    the fingerprint 0 and are linked like any others."""
    ship_package(docs.sparkSession)
    rows = stored(docs.select("doc_id", fingerprint_of(shingle=shingle).alias("fingerprint")))
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    roots = connected_components(link_fingerprints(distinct, distance))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = grouped.join(least, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_near_copies(spread(read_table(spark, data_dir, "documents").select("doc_id", "text")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id."""
    return keep_documents(docs, group_near_copies(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))))
