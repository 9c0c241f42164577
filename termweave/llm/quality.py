"""Quality rules over whole texts, as a cascade that stops at the first failure.

Two base rules always come first: too few words, and too much of the text
inside repeated five-word passages.  How dear the other rules are and how much
they reject is measured on a sample of the documents; the cascade then runs
them by rejections per second, so most bad texts leave after the cheap rules.
The order never changes a verdict."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.sources.tables import read_table, spread

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SAMPLE_DOCUMENTS = 2000

WORD = r"[^\x20\x09-\x0D]+"
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))


def _n_symbols(text: Column) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^#*$%&|<>]+", ""))


def add_repeated_words(docs: DataFrame, wanted: Column) -> DataFrame:
    """``docs`` with ``_n_repeated``, the number of ``_words`` inside five-word windows
    that the text holds at least twice.  Windows are only made where ``wanted`` is true."""
    # A window is known by the hash of its words, and by the index of its first one.
    window = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])
    windows = docs.withColumn(
        "_windows",
        F.when(
            wanted & (F.size("_words") >= WINDOW),
            F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), window),
        ),
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ranked = windows.withColumn(
        "_ranked", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )
    alike = lambda x, j: (x["h"] == F.get("_ranked", j + 1)["h"]) | (x["h"] == F.get("_ranked", j - 1)["h"])
    found = ranked.withColumn(
        "_starts",
        F.when(
            F.col("_ranked").isNotNull(),
            F.sort_array(F.transform(F.filter("_ranked", lambda x, j: F.coalesce(alike(x, j), F.lit(False))), lambda x: x["i"])),
        ),
    )
    covered = F.transform(
        "_starts", lambda start, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", j + 1) - start, F.lit(WINDOW)))
    )
    return found.withColumn("_n_repeated", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)))


def text_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``_quality`` that holds the FEATURES of its texts.

    A null text has no words and no lines.  ``n_repeat_words`` counts the words
    inside five-word windows that the text holds at least twice."""
    words = docs.select(*[docs[c] for c in docs.columns], _words(docs[text]).alias("_words"))
    counted = add_repeated_words(words, F.lit(True)).withColumn("_lines", _lines(F.col(text)))
    features = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _n_symbols(F.col(text)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.col("_n_repeated").cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        # Keeps filters on the features above this step; pushed below it, they
        # would repeat all of its expressions for every use.
        F.monotonically_increasing_id().alias("row"),
    )
    return counted.select(*[F.col(f"`{c}`") for c in docs.columns], features.alias("_quality"))


def base_failed() -> Column:
    q = F.col("_quality")
    return (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])


def further_rules(text: str = "text") -> dict[str, Column]:
    """Rules by name; each is true for a text that it rejects."""
    q, whole = F.col("_quality"), F.col(text)
    letters = F.length(F.regexp_replace(whole, r"\P{L}+", ""))
    return {
        "symbols": 10 * q["n_symbols"] > 3 * q["n_words"],
        "word_length": (q["word_chars"] < 2 * q["n_words"]) | (q["word_chars"] > 15 * q["n_words"]),
        "repeated_lines": 10 * q["n_dup_lines"] > 3 * q["n_lines"],
        "few_letters": 2 * letters < q["word_chars"],
        "capitals": 10 * F.length(F.regexp_replace(whole, r"\P{Lu}+", "")) > 7 * letters,
    }


def order_rules(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Names of the further rules, most rejections for their cost first.

    Times each rule on about ``sample_documents`` random documents."""
    n = docs.count()
    sample = docs.select("text").sample(min(1.0, sample_documents / max(n, 1)), seed=7)
    sample = text_features(sample).persist()
    rejected = {name: F.count_if(rule) for name, rule in further_rules().items()}

    def seconds(count: Column) -> tuple[float, int]:
        began = time.perf_counter()
        found = sample.agg(count).first()[0]
        return time.perf_counter() - began, found

    idle = min(seconds(F.count_if(F.col("text").isNull()))[0] for _ in range(3))
    gain = {}
    for name, count in rejected.items():
        runs = [seconds(count) for _ in range(2)]
        gain[name] = runs[0][1] / max(min(s for s, _ in runs) - idle, 1e-4)
    sample.unpersist()
    return sorted(gain, key=gain.get, reverse=True)


def verdict(order: list[str]) -> Column:
    """True for texts that pass every rule, tried in ``order`` after the base rules."""
    rules = further_rules()
    cascade = F.when(base_failed(), False)
    for name in order:
        cascade = cascade.when(rules[name], False)
    return cascade.otherwise(True)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and verdict of every document: (doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    order = order_rules(docs)
    return text_features(spread(docs)).select(
        "doc_id",
        *[F.col("_quality")[name].alias(name) for name in FEATURES[:5]],
        base_failed().alias("base_failed"),
        verdict(order).alias("kept"),
    )


# The rules of the cascade that drops documents, but for the number of words, which always comes first.
CASCADE = ("symbols", "word_length", "repeated_lines", "few_letters", "capitals", "repeated_passages")


def try_rule(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with ``_passes`` false for the texts that a rule rejects as well.

    What the rule looks at is only worked out for texts that pass so far."""
    passes, n_words = F.col("_passes"), F.size("_words")
    if name == "repeated_passages":
        docs = add_repeated_words(docs, passes)
        rejected = 100 * F.col("_n_repeated") > MAX_REPEATED_PERCENT * n_words
    else:
        letters, chars = F.length(F.regexp_replace(text, r"\P{L}+", "")), F.length(F.array_join("_words", ""))
        feature, rejected = {
            "symbols": (_n_symbols(F.col(text)), lambda n: 10 * n > 3 * n_words),
            "word_length": (chars, lambda n: (n < 2 * n_words) | (n > 15 * n_words)),
            "repeated_lines": (_lines(F.col(text)), lambda lines: 10 * (F.size(lines) - F.size(F.array_distinct(lines))) > 3 * F.size(lines)),
            "few_letters": (F.struct(letters.alias("letters"), chars.alias("chars")), lambda n: 2 * n["letters"] < n["chars"]),
            "capitals": (
                F.struct(letters.alias("letters"), F.length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("capitals")),
                lambda n: 10 * n["capitals"] > 7 * n["letters"],
            ),
        }[name]
        docs = docs.withColumn(f"_{name}", F.when(passes, feature))
        rejected = rejected(F.col(f"_{name}"))
    return docs.withColumn("_passes", F.when(passes, ~rejected).otherwise(False))


def start_cascade(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``_words`` of its texts, and ``_passes`` true where there are enough."""
    return docs.withColumn("_words", _words(F.col("text"))).withColumn("_passes", F.size("_words") >= MIN_WORDS)


def order_cascade(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """The rules of ``CASCADE``, most rejections for their cost first.

    Each is timed with all of its work on about ``sample_documents`` random documents."""
    n = docs.count()
    sample = start_cascade(docs.select("text").sample(min(1.0, sample_documents / max(n, 1)), seed=7)).persist()

    def seconds(tried: DataFrame) -> tuple[float, int]:
        began = time.perf_counter()
        passed = tried.agg(F.count_if("_passes")).first()[0]
        return time.perf_counter() - began, passed

    runs = [seconds(sample) for _ in range(3)]
    idle, passed = min(s for s, _ in runs), runs[0][1]
    gain = {}
    for name in CASCADE:
        runs = [seconds(try_rule(sample, name)) for _ in range(2)]
        gain[name] = (passed - runs[0][1]) / max(min(s for s, _ in runs) - idle, 1e-4)
    sample.unpersist()
    return sorted(gain, key=gain.get, reverse=True)


def run_cascade(docs: DataFrame, order: list[str]) -> DataFrame:
    """``docs`` with ``_passes``, which tells the texts that pass every rule, and what was worked out on the way."""
    tried = start_cascade(docs)
    for name in order:
        tried = try_rule(tried, name)
    return tried


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    tried = run_cascade(docs, order_cascade(docs))
    # The number keeps the filter above the cascade; pushed below it, it would repeat all of its steps.
    verdict = F.struct("_passes", F.monotonically_increasing_id()).alias("_verdict")
    return tried.select(*[F.col(f"`{c}`") for c in docs.columns], verdict).where("_verdict._passes").drop("_verdict")
