"""Allow and block decisions on URLs through a cascade of Bloom filters.

A single Bloom filter knows listed keys but also lets through a few others.
Since all keys that the pages can ask for are at hand, those few are found and
put into a second filter, the listed keys that this one catches by mistake into
a third one, and so on until no mistake is left.  Walking down the filters then
gives an exact answer for every key of these pages, from a few bits for each
listed key and without a join."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.rows import stored
from termweave.session import bounded_broadcast
from termweave.sources.tables import read_table

# Action, host and path; a rule fits its host's subdomains and all paths that begin like its own.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
# Without a rule, a host with one of these words in its name is blocked.
BLOCKED_WORDS = ("adult", "bets", "casino", "gambling", "pills", "poker", "porn", "sex", "spam", "viagra", "warez", "xxx")

# A longer list of keys is joined by shuffle where the first filter's mistakes are found.
MAX_BROADCAST_KEYS = 1_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class BloomFilter:
    """A Bloom filter over the column ``key`` of ``keys``, of which there are ``n``.

    Other keys pass with a probability of about ``0.5 ** n_hashes``."""

    def __init__(self, keys: DataFrame, n: int, n_hashes: int, level: int):
        self.level, self.n_hashes = level, n_hashes
        self.words = max(1, math.ceil(n * n_hashes / math.log(2) / 64))
        place = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("place"))
        bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
        found = place.groupBy(F.expr("place div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
        bits = {row["word"]: row["bits"] for row in found}
        # One constant for the plan, whatever its length.
        self.bits = F.split(F.lit(",".join(str(bits.get(i, 0)) for i in range(self.words))), ",").cast("array<bigint>")

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.level), F.lit(i)), F.lit(64 * self.words)) for i in range(self.n_hashes)]

    def passes(self, key: Column) -> Column:
        found = F.lit(True)
        for place in self._places(key):
            found = found & (F.getbit(F.get(self.bits, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1)
        return found


def filter_cascade(listed: DataFrame, asked: DataFrame) -> Callable[[Column], Column]:
    """A test whether a key is in ``listed`` (key), exact for all keys in ``asked`` (key)."""
    listed = listed.distinct()
    inside, outside, filters = listed, asked, []
    n_inside, n_outside = inside.count(), asked.count()
    while n_inside:
        # The first filter lets about as many wrong keys through as there are right ones.
        n_hashes = max(1, round(math.log2(n_outside / n_inside))) if n_outside and not filters else 1
        filters.append(BloomFilter(inside, n_inside, n_hashes, len(filters)))
        wrong = outside.where(filters[-1].passes(F.col("key")))
        if len(filters) == 1:
            wrong = wrong.distinct().join(bounded_broadcast(listed, MAX_BROADCAST_KEYS, "the list of keys"), "key", "left_anti")
        inside, outside = stored(wrong), inside
        n_inside, n_outside = inside.count(), n_inside

    def is_listed(key: Column) -> Column:
        answer = F.lit(len(filters) % 2 == 1)
        for level in reversed(range(len(filters))):
            answer = F.when(filters[level].passes(key), answer).otherwise(F.lit(level % 2 == 1))
        return answer

    return is_listed


def url_parts(pages: DataFrame) -> DataFrame:
    """(page_id, host, path) of ``pages`` (page_id, url); both are empty if the url is null or has no ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.select(
        "page_id",
        F.translate(F.regexp_extract(url, _URL, 1), UPPER, LOWER).alias("host"),
        F.regexp_extract(url, _URL, 2).alias("path"),
    )


def _rule_keys(rules: Sequence[tuple[str, str, str]]) -> Column:
    """``action host-and-path`` of all rules that could fit a page, as an array."""
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.array(*[F.lit(n) for n in sorted({len(path) for _, _, path in rules})])
    paths = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    places = F.flatten(F.transform(hosts, lambda host: F.transform(paths, lambda path: F.concat(host, path))))
    return F.flatten(F.transform(places, lambda place: F.array(*[F.concat(F.lit(f"{a} "), place) for a in ("allow", "block")])))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """The decision on each row of ``pages`` (page_id, url): (page_id, host, path, rule, verdict).

    Of the rules that fit, the one with the longest host and path decides; if it
    is listed with both actions, ``block`` does.  Without a rule, ``rule`` is null
    and a url is blocked only for a listed word in its host."""
    spark = pages.sparkSession
    keys = [f"{action} {host}{path}" for action, host, path in rules] + [f"word {word}" for word in blocked_words]
    listed = spark.range(1).select(F.explode(F.split(F.lit("\n".join(keys)), "\n")).alias("key"))
    words = F.transform(F.split("host", "[^a-z0-9]+"), lambda word: F.concat(F.lit("word "), word))
    asked = url_parts(pages).withColumns({"_rules": _rule_keys(rules) if rules else F.array().cast("array<string>"), "_words": words})
    is_listed = filter_cascade(listed, asked.select(F.explode(F.concat("_rules", "_words")).alias("key")))
    fits = F.transform(
        F.filter("_rules", is_listed), lambda key: F.struct(F.length(key), F.substring(key, 7, 1 << 30).alias("rule"), F.left(key, F.lit(5)).alias("action"))
    )
    return asked.withColumn("_best", F.array_max(fits)).select(
        "page_id",
        "host",
        "path",
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.action", F.when(F.exists("_words", is_listed), "block").otherwise("allow")).alias("verdict"),
    )


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page's url."""
    return judge_urls(read_table(spark, data_dir, "pages"))
