"""Column expressions for word segmentation, case folding and stop words.

Tokens follow the Unicode word-boundary rules (UAX #29) as a search engine's
standard tokenizer applies them: a token is a maximal run of letters and digits,
joined by the in-word punctuation the rules allow, and only runs that hold a
letter or digit count.  Every Han or Hiragana character is a token of its own.
The whole rule set is one possessive Java regular expression, so tokenizing
stays inside Spark's generated code and never backtracks into long runs.
Most words are plain ASCII with a space or punctuation after them.  Those are
taken by a short rule of their own, since testing Unicode classes costs far more.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TOKEN_LENGTH = 255

# Word-break classes of UAX #29, written as Java character-class bodies.
# MidLetter: joins two letters.
_MID_LETTER = r":\u00B7\u0387\u05F4\u2027\uFE13\uFE55\uFF1A"
# MidNumLet and the ASCII apostrophe: join two letters or two digits.
_MID_NUM_LET = r".'\u2018\u2019\u2024\uFE52\uFF07\uFF0E"
# MidNum: joins two digits.
_MID_NUM = r",;\u037E\u0589\u060C\u060D\u066C\u07F8\u2044\uFE10\uFE14\uFE50\uFE54\uFF0C\uFF1B"
# ExtendNumLet: connector punctuation that glues words together.
_EXTEND_NUM_LET = r"_\u203F\u2040\u2054\uFE33\uFE34\uFE4D-\uFE4F\uFF3F"
# Katakana, including the kana marks the rules count as Katakana.
_KATAKANA = r"\p{IsKatakana}\u3031-\u3035\u309B\u309C\u30A0\u30FC\uFF70"

# ASCII characters that are neither letter nor digit and join nothing.
_NEVER_IN_WORD = r"[\x00-\x26\x28-\x2B\x2D\x2F<-@\[-^`{-\x7F]"
# ASCII letters and digits, where what follows surely ends the word: joining
# punctuation only counts with more of the word after it.
_PLAIN_WORD = rf"[A-Za-z0-9]++(?=[:.',;]?+(?:{_NEVER_IN_WORD}|\z))"


def _java_token_pattern() -> str:
    ext = r"[\p{M}\p{Cf}&&[^\u200B]]"
    letter = rf"[\p{{L}}\p{{Nl}}&&[^\p{{IsHan}}\p{{IsHiragana}}{_KATAKANA}]]"
    letter_or_ext = rf"[\p{{L}}\p{{Nl}}\p{{M}}\p{{Cf}}&&[^\p{{IsHan}}\p{{IsHiragana}}{_KATAKANA}\u200B]]"
    letters = rf"{letter}{letter_or_ext}*+"
    digits = rf"\p{{Nd}}[\p{{Nd}}\p{{M}}\p{{Cf}}&&[^\u200B]]*+"
    kana = rf"[{_KATAKANA}][{_KATAKANA}\p{{M}}\p{{Cf}}&&[^\u200B]]*+"
    glue = rf"[{_EXTEND_NUM_LET}][{_EXTEND_NUM_LET}\p{{M}}\p{{Cf}}&&[^\u200B]]*+"
    mid_letter = rf"[{_MID_LETTER}{_MID_NUM_LET}]{ext}*+"
    mid_num = rf"[{_MID_NUM}{_MID_NUM_LET}]{ext}*+"
    alnum = rf"(?:{letters}(?:{mid_letter}{letters})*+|{digits}(?:{mid_num}{digits})*+)++"
    block = rf"(?:{alnum}|{kana})"
    word = rf"(?:{glue})?+{block}(?:{glue}{block})*+(?:{glue})?+"
    return rf"(?!{_NEVER_IN_WORD})(?:{_PLAIN_WORD}|{word})|(?![\x00-\x7F])\p{{IsHan}}{ext}*+|(?![\x00-\x7F])\p{{IsHiragana}}{ext}*+"


def _re2_token_pattern() -> str:
    """The same rules for RE2 (DuckDB), which lacks possessive quantifiers and
    class intersection.  Greedy quantifiers give the same matches because the
    classes are disjoint, and ``[^\\P{L}...]`` spells "a letter but not ..."."""
    kata = _re2(_KATAKANA).replace(r"\p{IsKatakana}", r"\p{Katakana}")
    not_letter = rf"\P{{L}}\p{{Han}}\p{{Hiragana}}{kata}"
    ext = r"(?:\p{M}|[^\P{Cf}\x{200B}])"
    letter = rf"(?:[^{not_letter}]|\p{{Nl}})"
    letters = rf"{letter}(?:{letter}|{ext})*"
    digits = rf"\p{{Nd}}(?:\p{{Nd}}|{ext})*"
    kana = rf"[{kata}](?:[{kata}]|{ext})*"
    glue = rf"[{_re2(_EXTEND_NUM_LET)}](?:[{_re2(_EXTEND_NUM_LET)}]|{ext})*"
    mid_letter = rf"[{_re2(_MID_LETTER)}{_re2(_MID_NUM_LET)}]{ext}*"
    mid_num = rf"[{_re2(_MID_NUM)}{_re2(_MID_NUM_LET)}]{ext}*"
    alnum = rf"(?:{letters}(?:{mid_letter}{letters})*|{digits}(?:{mid_num}{digits})*)+"
    block = rf"(?:{alnum}|{kana})"
    word = rf"(?:{glue})?{block}(?:{glue}{block})*(?:{glue})?"
    return rf"{word}|\p{{Han}}{ext}*|\p{{Hiragana}}{ext}*"


def _re2(java_class_body: str) -> str:
    return re.sub(r"\\u([0-9A-Fa-f]{4})", r"\\x{\1}", java_class_body)


TOKEN_PATTERN = _java_token_pattern()
TOKEN_PATTERN_RE2 = _re2_token_pattern()

# The 33 English stop words a standard analyzer removes by default.
DEFAULT_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()


def token_array(text: Column) -> Column:
    """All tokens of ``text`` in order, tokens over 255 characters cut into
    consecutive pieces of at most 255; null text gives an empty array."""
    text, n = F.coalesce(text, F.lit("")), MAX_TOKEN_LENGTH
    matches = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    # No token holds a space, so tokens can be joined by spaces and cut by one more pattern,
    # and only a text with a long run between spaces can have one to cut.
    pieces = F.regexp_extract_all(F.array_join(matches, " "), F.lit(f"[^ ]{{1,{n}}}"), 0)
    whole = (F.char_length(text) <= n) | ~text.rlike(rf"(?:\A| )[^ ]{{{n + 1}}}")
    return F.when(whole, matches).otherwise(pieces)


def fold_case(term: Column) -> Column:
    """Lower-case per code point with the simple Unicode mapping: dotted
    capital I becomes a plain 'i' and every capital sigma a medial sigma."""
    # Plain ASCII, which has one byte for each character, holds neither of the two.
    is_ascii = F.octet_length(term) == F.char_length(term)
    return F.when(is_ascii, F.lower(term)).otherwise(F.lower(F.translate(term, "\u0130\u03a3", "i\u03c3")))
