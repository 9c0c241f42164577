"""Text analysis as DataFrame transformations: tokens, case, stop words, stems.

Every step is a built-in Spark expression or join, so analysis runs inside
generated code on the executors.  Stop lists and the stemming map are small
tables bounded by their source files; they are broadcast after a size check
so the token stream is never shuffled to apply them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import DEFAULT_STOP_WORDS, fold_case, token_array
from termweave.session import bounded_broadcast, shared_dir

# Most rows a stop list or stemming map may have and still be broadcast.
MAX_BROADCAST_ROWS = 5_000_000

# Suffix rules of the lexicon-driven stemmer, in priority order after the term
# itself: (suffix, replacement).  A rule applies when the term ends with the
# suffix and at least three letters remain after the replacement.
SUFFIX_RULES = (
    ("ies", "y"),
    ("s", ""),
    ("es", ""),
    ("ied", "y"),
    ("ed", "e"),
    ("ed", ""),
    ("ing", "e"),
    ("ing", ""),
    ("ly", ""),
)
# Only terms of this shape are stemmed.
STEMMABLE = r"\A[a-z]{3,49}\z"
MIN_STEM_LENGTH = 3


def tokenize(
    df: DataFrame,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    with_pos: bool = False,
    pos_after: int | None = None,
) -> DataFrame:
    """One row per token occurrence of ``text``: the ``keep`` columns, the
    1-based position ``pos`` when asked (placed after the first ``pos_after``
    keep columns, by default after all of them), and ``token`` (case kept)."""
    exploded = df.select(*keep, F.posexplode(token_array(F.col(text))).alias("_pos", "token"))
    if with_pos:
        cut = len(keep) if pos_after is None else pos_after
        pos = (F.col("_pos") + 1).cast("bigint").alias("pos")
        return exploded.select(*keep[:cut], pos, *keep[cut:], "token")
    return exploded.select(*keep, "token")


def lowercase(tokens: DataFrame, token: str = "token", term: str = "term") -> DataFrame:
    """Replace ``token`` with its per-code-point lower case as ``term``."""
    cols = [fold_case(F.col(token)).alias(term) if c == token else F.col(c) for c in tokens.columns]
    return tokens.select(*cols)


def drop_default_stopwords(terms: DataFrame, term: str = "term") -> DataFrame:
    """Remove the 33 default English stop words (exact match)."""
    return terms.where(~F.col(term).isin(DEFAULT_STOP_WORDS))


def _checked(small: DataFrame, bound_rows: int | None, what: str) -> DataFrame:
    if bound_rows is not None and bound_rows <= MAX_BROADCAST_ROWS:
        return F.broadcast(small)
    return bounded_broadcast(small, MAX_BROADCAST_ROWS, what)


def drop_stopwords(terms: DataFrame, words: DataFrame, term: str = "term") -> DataFrame:
    """Remove terms equal to a word of ``words`` (one ``word`` column), exactly
    and case-sensitively; the list replaces the default one."""
    w = _checked(words.select(F.col("word").alias("_stop")).distinct(), None, "stop list")
    return terms.join(w, F.col(term) == F.col("_stop"), "left_anti")


def stem_candidates(term: Column) -> Column:
    """Candidate stems of ``term`` in priority order as array<struct<prio, cand>>."""
    n = F.char_length(term)
    cands = [F.struct(F.lit(0).alias("prio"), term.alias("cand"))]
    for i, (suffix, repl) in enumerate(SUFFIX_RULES, start=1):
        ok = term.endswith(suffix) & (n - len(suffix) + len(repl) >= MIN_STEM_LENGTH)
        base = F.substring(term, F.lit(1), n - len(suffix))
        cands.append(F.when(ok, F.struct(F.lit(i).alias("prio"), F.concat(base, F.lit(repl)).alias("cand"))))
    return F.filter(F.array(*cands), lambda x: x.isNotNull())


def stem_map(lexicon: DataFrame) -> DataFrame:
    """All terms the stemmer changes, as (surface, stem), derived from the
    lexicon alone.

    A term only changes when some candidate of it is a lexicon word, and the
    candidate rules are invertible, so the changed terms are exactly the
    inflections that the rules map back onto lexicon words.  The map therefore
    has at most ``len(SUFFIX_RULES)`` rows per lexicon word, whatever the size
    of the corpus, and can be broadcast against any token stream."""
    # Repeated lexicon rows need no distinct: the semi join and the final
    # group-by per surface form absorb them without extra shuffles.
    words = lexicon.select(F.col("word")).where(F.col("word").rlike(r"\A[a-z]{3,}\z"))
    surfaces = []
    for suffix, repl in SUFFIX_RULES:
        base = F.substring(F.col("word"), F.lit(1), F.char_length("word") - len(repl))
        surfaces.append(F.when(F.col("word").endswith(repl), F.concat(base, F.lit(suffix))))
    forms = words.select(F.explode(F.array(*surfaces)).alias("surface")).where(F.col("surface").rlike(STEMMABLE))
    cands = forms.select("surface", F.explode(stem_candidates(F.col("surface"))).alias("c")).select(
        "surface", F.col("c.prio").alias("prio"), F.col("c.cand").alias("cand")
    )
    hits = cands.join(words, F.col("cand") == F.col("word"), "left_semi")
    best = hits.groupBy("surface").agg(F.min_by("cand", "prio").alias("stem"))
    return best.where(F.col("stem") != F.col("surface"))


def _lexicon_bound(lexicon: DataFrame) -> int:
    return lexicon.count() * len(SUFFIX_RULES)


def stem_terms(terms: DataFrame, lexicon: DataFrame, term: str = "term") -> DataFrame:
    """Replace each term by its stem under the lexicon-driven suffix rules."""
    m = _private_map(lexicon)
    joined = terms.join(m, F.col(term) == F.col("_map_surface"), "left")
    cols = [F.coalesce(F.col("_map_stem"), F.col(term)).alias(term) if c == term else F.col(c) for c in terms.columns]
    return joined.select(*cols)


def _private_map(lexicon: DataFrame) -> DataFrame:
    """The stemming map under column names no caller uses, checked for broadcast."""
    if "_map_surface" in lexicon.columns:  # already prepared
        return lexicon
    m = stem_map(lexicon).select(F.col("surface").alias("_map_surface"), F.col("stem").alias("_map_stem"))
    return _checked(m, _lexicon_bound(lexicon), "stemming map")


def prepare_lexicon(lexicon: DataFrame) -> DataFrame:
    """Derive, size-check and store the stemming map once, for jobs that stem
    many times with one lexicon (such as every batch of a stream).  The
    result can be passed wherever a lexicon is expected for stemming."""
    shared_dir(lexicon.sparkSession)
    m = stem_map(lexicon).select(F.col("surface").alias("_map_surface"), F.col("stem").alias("_map_stem"))
    return bounded_broadcast(m.checkpoint(eager=True), MAX_BROADCAST_ROWS, "stemming map")


def ready_stems(stems: DataFrame) -> DataFrame:
    """A ready (term, stem) table in a form that can be passed wherever a
    lexicon is expected for stemming.  Terms match exactly and once; those
    missing from the table or with an empty stem stay unchanged."""
    m = stems.where((F.col("stem") != F.col("term")) & (F.col("stem") != ""))
    m = m.select(F.col("term").alias("_map_surface"), F.col("stem").alias("_map_stem"))
    return bounded_broadcast(m, MAX_BROADCAST_ROWS, "stem table")


def stem_with_table(terms: DataFrame, stems: DataFrame, term: str = "term") -> DataFrame:
    """Replace each term by its stem from a ready (term, stem) table, such as
    the output of another stemmer; terms missing from it stay unchanged.

    The table is as large as a vocabulary, so it is broadcast only after a
    row-count check and otherwise joined by shuffle."""
    return stem_terms(terms, ready_stems(stems), term)


def stem_vocabulary(terms: DataFrame, lexicon: DataFrame, term: str = "term") -> DataFrame:
    """Distinct terms with their stem and whether stemming changed them."""
    vocab = terms.select(F.col(term).alias("term")).distinct()
    j = vocab.join(_private_map(lexicon), F.col("term") == F.col("_map_surface"), "left")
    return j.select(
        "term",
        F.coalesce(F.col("_map_stem"), F.col("term")).alias("stem"),
        F.col("_map_stem").isNotNull().alias("changed"),
    )


def analyze_stop_then_stem(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lower-case, drop the default stop words from surface forms, then stem."""
    return stem_terms(drop_default_stopwords(lowercase(tokens)), lexicon)


def analyze_stem_then_stop(tokens: DataFrame, stop_words: DataFrame | None, lexicon: DataFrame) -> DataFrame:
    """Lower-case, stem, then drop stems found in ``stop_words`` (the default
    list when None), so a word that stems to a stop word goes too."""
    stemmed = stem_terms(lowercase(tokens), lexicon)
    if stop_words is None:
        return drop_default_stopwords(stemmed)
    return drop_stopwords(stemmed, stop_words)
