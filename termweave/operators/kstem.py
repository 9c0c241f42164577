"""Krovetz-style stemming against a lexicon, as one vocabulary job.

Krovetz's stemmer (SIGIR 1993) strips inflections step by step (plurals,
past tense, progressive), then common derivational endings, and accepts a
stem as soon as it is a dictionary word; when no step finds one it keeps
the defaults of the inflectional steps (plural 's' removed, '-ied' to '-y',
'-ed' to '-e', '-ing' removed).  Krovetz's own implementation relies on
a built-in dictionary; here the caller's lexicon plays that part.

Each step's default does not depend on the dictionary, so every word the
stemmer could look up is known in advance: the job lists them in order,
looks them all up with one broadcast semi-join and keeps the first hit per
term, falling back to the default chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.operators.analysis import MAX_BROADCAST_ROWS, _checked
from termweave.session import shared_dir

STEMMABLE = r"\A[a-z]{3,49}\z"
_DOUBLED = r"([b-df-hj-np-tv-z])\1\z"
_VOWEL = r"[aeiouy]"


def _cut(w: Column, n: int) -> Column:
    return F.substring(w, F.lit(1), F.char_length(w) - n)


def _len(w: Column) -> Column:
    return F.char_length(w)


def _when(cond: Column, value: Column) -> Column:
    return F.when(cond, value)


def _plural(w: Column) -> tuple[list[Column], Column]:
    ies, es = w.endswith("ies"), w.endswith("es") & ~w.endswith("ies")
    s = w.endswith("s") & ~w.endswith("es") & ~w.endswith("ss") & ~w.endswith("ous") & (_len(w) > 3)
    try_e = es & ~w.endswith("sses")
    cands = [
        _when(ies, _cut(w, 1)),
        _when(ies, F.concat(_cut(w, 3), F.lit("y"))),
        _when(try_e, _cut(w, 1)),
        _when(es, _cut(w, 2)),
        _when(s, _cut(w, 1)),
    ]
    default = (
        F.when(ies, F.concat(_cut(w, 3), F.lit("y")))
        .when(es | s, _cut(w, 1))
        .otherwise(w)
    )
    return cands, default


def _past(w: Column) -> tuple[list[Column], Column]:
    long_enough = _len(w) > 4
    ied = long_enough & w.endswith("ied")
    root = _cut(w, 2)
    ed = long_enough & w.endswith("ed") & ~w.endswith("ied") & root.rlike(_VOWEL)
    doubled = ed & root.rlike(_DOUBLED)
    cands = [
        _when(ied, _cut(w, 1)),
        _when(ied, F.concat(_cut(w, 3), F.lit("y"))),
        _when(ed, _cut(w, 1)),
        _when(ed, root),
        _when(doubled, _cut(w, 3)),
    ]
    default = (
        F.when(ied, F.concat(_cut(w, 3), F.lit("y")))
        .when(doubled, root)
        .when(ed & w.startswith("un"), w)
        .when(ed, _cut(w, 1))
        .otherwise(w)
    )
    return cands, default


def _aspect(w: Column) -> tuple[list[Column], Column]:
    root = _cut(w, 3)
    ing = (_len(w) > 5) & w.endswith("ing") & root.rlike(_VOWEL)
    doubled = ing & root.rlike(_DOUBLED)
    cands = [_when(ing, root), _when(doubled, _cut(w, 4)), _when(ing, F.concat(root, F.lit("e")))]
    return cands, F.when(ing, root).otherwise(w)


def _derivational(w: Column) -> list[Column]:
    def ending(suffix: str, *repls: tuple[int, str]) -> list[Column]:
        ok = w.endswith(suffix) & (_len(w) > len(suffix) + 2)
        return [_when(ok, F.concat(_cut(w, cut), F.lit(add))) for cut, add in repls]

    return [
        *ending("ily", (3, "y")),
        *ending("ly", (2, "")),
        *ending("iness", (5, "y")),
        *ending("ness", (4, "")),
        *ending("ility", (5, "le")),
        *ending("ity", (3, ""), (3, "e")),
        *ending("ment", (4, "")),
        *ending("ation", (5, "e"), (5, "")),
        *ending("ion", (3, ""), (3, "e")),
        *ending("er", (2, ""), (1, "")),
        *ending("able", (4, ""), (4, "e")),
        *ending("ive", (3, ""), (3, "e")),
        *ending("al", (2, "")),
    ]


def _bind(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` bound once as a lambda variable, so a step
    that reads the previous step's result many times does not copy it."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def _step(prev: Column, rules) -> Column:
    """Append a step's candidates to ``prev.c`` and replace ``prev.w`` by its default."""

    def apply(s: Column) -> Column:
        cands, default = rules(s["w"])
        return F.struct(F.concat(s["c"], F.array(*cands)).alias("c"), default.alias("w"))

    return _bind(prev, apply)


def _with_candidates(vocab: DataFrame) -> DataFrame:
    """(term, default, c): candidate stems in lookup order and the default."""
    t = F.col("term")
    start = F.struct(F.array(t).alias("c"), t.alias("w"))
    chain = _step(_step(_step(start, _plural), _past), _aspect)
    chain = _bind(
        chain,
        lambda s: F.struct(F.concat(s["c"], F.array(*_derivational(s["w"]))).alias("c"), s["w"].alias("w")),
    )
    numbered = F.transform(chain["c"], lambda c, i: F.struct(i.alias("prio"), c.alias("cand")))
    kept = F.filter(numbered, lambda x: x["cand"].isNotNull() & (F.char_length(x["cand"]) >= 2))
    eligible = t.rlike(STEMMABLE)
    return vocab.select(
        "term",
        F.when(eligible, chain["w"]).otherwise(t).alias("default"),
        F.when(eligible, kept).otherwise(F.array().cast("array<struct<prio:int,cand:string>>")).alias("c"),
    )


def kstem_vocabulary(terms: DataFrame, lexicon: DataFrame, term: str = "term") -> DataFrame:
    """Distinct terms with their Krovetz-style stem and a changed flag."""
    shared_dir(terms.sparkSession)
    # Stored, as it is read twice and takes far longer to make than to read.
    vocab = terms.select(F.col(term).alias("term")).distinct().checkpoint()
    v = _with_candidates(vocab)
    words = lexicon.select(F.col("word").alias("cand")).distinct()
    n = lexicon.count()
    hits = (
        v.select("term", F.explode("c").alias("x"))
        .select("term", F.col("x.prio").alias("prio"), F.col("x.cand").alias("cand"))
        .join(_checked(words, n if n <= MAX_BROADCAST_ROWS else None, "lexicon"), "cand", "left_semi")
        .groupBy("term")
        .agg(F.min_by("cand", "prio").alias("hit"))
    )
    out = v.join(hits, "term", "left").select("term", F.coalesce("hit", "default").alias("stem"))
    return out.withColumn("changed", F.col("stem") != F.col("term"))
