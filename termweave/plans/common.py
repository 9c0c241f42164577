"""Shared steps of the post pipelines: accepted lines to analysed terms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from termweave.operators.analysis import (
    analyze_stem_then_stop,
    analyze_stop_then_stem,
    lowercase,
    tokenize,
)
from termweave.sources.feed import accepted_posts
from termweave.sources.tables import spread

TOKEN_KEYS = ("file_name", "byte_offset", "doc_id")


def post_tokens(lines: DataFrame, carry: tuple[str, ...] = (), extra: tuple[str, ...] = ()) -> DataFrame:
    """Tokens of the text field of accepted lines, with position.

    ``carry`` names post fields (such as author_id) and ``extra`` input
    columns (such as arrived_at) to keep beside file_name, byte_offset, pos
    and doc_id."""
    posts = accepted_posts(spread(lines), extra=extra)
    keep = (*TOKEN_KEYS, *carry, *extra)
    return tokenize(posts, text="text", keep=keep, with_pos=True, pos_after=2)


def post_terms(lines: DataFrame, carry: tuple[str, ...] = (), extra: tuple[str, ...] = ()) -> DataFrame:
    """Lower-cased tokens of accepted lines, unstemmed, stop words kept."""
    return lowercase(post_tokens(lines, carry, extra))


def terms_stop_then_stem(lines: DataFrame, lexicon: DataFrame, carry=(), extra=()) -> DataFrame:
    """The first job's analysis of accepted lines: default stops, then stems."""
    return analyze_stop_then_stem(post_tokens(lines, carry, extra), lexicon)


def terms_stem_then_stop(
    lines: DataFrame, stop_words: DataFrame | None, lexicon: DataFrame, carry=(), extra=()
) -> DataFrame:
    """The second job's analysis: stems, then the given stop list (default if None)."""
    return analyze_stem_then_stop(post_tokens(lines, carry, extra), stop_words, lexicon)
