"""SQL building blocks for reference queries over the line tables.

The reference SQL states what each query returns in plain DuckDB SQL over
views named after the tables (post_lines, count_lines, index_lines,
stopword_lines, lexicon, documents).  It stems forwards from the vocabulary,
where the Spark plans derive the stemming map from the lexicon, so the two
cross-check each other."""

from __future__ import annotations

from termweave.functions.text import DEFAULT_STOP_WORDS, MAX_TOKEN_LENGTH, TOKEN_PATTERN_RE2
from termweave.operators.analysis import MIN_STEM_LENGTH, SUFFIX_RULES


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


DEFAULT_STOPS_SQL = "(" + ", ".join(_quote(w) for w in DEFAULT_STOP_WORDS) + ")"

# Accepted feed lines with their six fields, and every line with its reason.
FEED_CTES = r"""
split_lines AS (
  SELECT file_name, byte_offset, arrived_at, line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM post_lines
),
classified AS (
  SELECT *, CASE
      WHEN len(f) <> 6 THEN 'field_count'
      WHEN NOT regexp_full_match(f[1], '[0-9]+') THEN 'doc_id_not_numeric'
      WHEN NOT regexp_full_match(f[2], '[0-9]+') THEN 'author_not_numeric'
      WHEN TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'author_out_of_range'
      WHEN TRY_CAST(f[2] AS BIGINT) <= 100000 THEN 'author_not_above_threshold'
    END AS reason
  FROM split_lines
),
accepted AS (
  SELECT file_name, byte_offset, arrived_at, f[1] AS doc_id, f[2] AS author_id,
         f[3] AS screen_name, f[4] AS display_name, f[5] AS text, f[6] AS entities
  FROM classified WHERE reason IS NULL
)"""

# Valid saved counts (doc_id above the threshold, tf typed).
COUNT_CTES = r"""
count_split AS (
  SELECT file_name, byte_offset, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM count_lines
),
count_parsed AS (
  SELECT file_name, byte_offset, f[1] AS term, f[2] AS doc_id, f[3] AS tf
  FROM count_split WHERE len(f) = 3
),
count_valid AS (
  SELECT file_name, byte_offset, term, doc_id, TRY_CAST(tf AS BIGINT) AS tf
  FROM count_parsed
  WHERE regexp_full_match(doc_id, '[0-9]+') AND regexp_full_match(tf, '[0-9]+')
    AND TRY_CAST(doc_id AS BIGINT) IS NOT NULL AND TRY_CAST(tf AS BIGINT) IS NOT NULL
    AND TRY_CAST(doc_id AS BIGINT) > 100000
)"""

# Valid entries of saved index lines with their position among valid pieces.
INDEX_CTES = r"""
index_split AS (
  SELECT file_name, byte_offset, left(line, instr(line, chr(9)) - 1) AS term,
         list_filter(string_split(substr(line, instr(line, chr(9)) + 1), ';'),
                     lambda p: p <> '' AND regexp_full_match(p, '[0-9]+:[0-9]+')
                          AND TRY_CAST(split_part(p, ':', 1) AS BIGINT) IS NOT NULL
                          AND TRY_CAST(split_part(p, ':', 2) AS BIGINT) IS NOT NULL) AS pieces
  FROM index_lines WHERE instr(line, chr(9)) > 0
),
index_entries AS (
  SELECT file_name, byte_offset, position, term, split_part(piece, ':', 1) AS doc_id,
         CAST(split_part(piece, ':', 2) AS BIGINT) AS tf
  FROM (SELECT file_name, byte_offset, term, unnest(pieces) AS piece,
               generate_subscripts(pieces, 1) AS position FROM index_split)
)"""

STOP_LIST_CTES = r"""
stop_words AS (
  SELECT DISTINCT list_name, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
  FROM stopword_lines WHERE NOT starts_with(line, '#')
),
stop_words_nonempty AS (SELECT list_name, word FROM stop_words WHERE word <> ''),
stop_main AS (SELECT DISTINCT word FROM stop_words_nonempty WHERE list_name = 'main')"""


def tokens_cte(name: str, source: str, keys: str) -> str:
    """``name``(keys..., pos, token): tokens of ``source``.text with positions."""
    n = MAX_TOKEN_LENGTH
    return f"""
{name} AS (
  SELECT {keys}, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos
  FROM (
    SELECT {keys}, flatten([[substr(x, 1 + {n} * i, {n}) for i in range(0, CAST(ceil(length(x) / {n}) AS BIGINT))]
                            for x in regexp_extract_all(coalesce(text, ''), {_quote(TOKEN_PATTERN_RE2)})]) AS toks
    FROM {source}
  )
)"""


def stems_cte(name: str, vocab_source: str) -> str:
    """``name``(term, stem): stems of the distinct ``term`` values of
    ``vocab_source`` that some rule changes or keeps via the lexicon."""
    parts = [
        "SELECT term, 0 AS prio, term AS cand FROM stem_vocab WHERE regexp_full_match(term, '[a-z]{3,49}')"
    ]
    for i, (suffix, repl) in enumerate(SUFFIX_RULES, start=1):
        parts.append(
            f"SELECT term, {i}, left(term, length(term) - {len(suffix)}) || {_quote(repl)} FROM stem_vocab "
            f"WHERE regexp_full_match(term, '[a-z]{{3,49}}') AND suffix(term, {_quote(suffix)}) "
            f"AND length(term) - {len(suffix)} + {len(repl)} >= {MIN_STEM_LENGTH}"
        )
    union = "\n    UNION ALL ".join(parts)
    return f"""
stem_vocab AS (SELECT DISTINCT term FROM {vocab_source}),
stem_lex AS (SELECT DISTINCT word FROM lexicon),
stem_cands AS (
    {union}
),
{name} AS (
  SELECT c.term, arg_min(c.cand, c.prio) AS stem
  FROM stem_cands c JOIN stem_lex l ON c.cand = l.word GROUP BY c.term
)"""


def post_terms_ctes(carry: str = "", extra: str = "") -> str:
    """CTEs ending in ``post_terms``(file_name, byte_offset, pos, doc_id, [carry,] term):
    lower-cased tokens of accepted lines, with ``post_stems`` over them."""
    keys = _keys(carry, extra)
    return (
        "WITH "
        + FEED_CTES.strip()
        + ","
        + tokens_cte("post_tokens", "accepted", keys)
        + f""",
post_terms AS (SELECT {keys}, pos, lower(token) AS term FROM post_tokens),"""
        + stems_cte("post_stems", "post_terms")
    )


def _keys(carry: str = "", extra: str = "") -> str:
    return "file_name, byte_offset, doc_id" + "".join(f", {c}" for c in (carry, extra) if c)


def chain_a_part(carry: str = "", extra: str = "") -> str:
    """CTE ``terms_a``: default stop words on surface forms, then stems."""
    cols = ", ".join("t." + k.strip() for k in _keys(carry, extra).split(","))
    return f"""
terms_a AS (
  SELECT {cols}, t.pos, coalesce(s.stem, t.term) AS term
  FROM post_terms t LEFT JOIN post_stems s ON t.term = s.term
  WHERE t.term NOT IN {DEFAULT_STOPS_SQL}
)"""


def chain_b_part(carry: str = "", stops: str = "main") -> str:
    """CTEs ending in ``terms_b``: stems, then the 'main' (or default) list on stems."""
    cols = ", ".join("t." + k.strip() for k in _keys(carry).split(","))
    stop_filter = (
        "term NOT IN (SELECT word FROM stop_main)" if stops == "main" else f"term NOT IN {DEFAULT_STOPS_SQL}"
    )
    return (
        STOP_LIST_CTES
        + f""",
stemmed AS (
  SELECT {cols}, t.pos, coalesce(s.stem, t.term) AS term
  FROM post_terms t LEFT JOIN post_stems s ON t.term = s.term
),
terms_b AS (SELECT * FROM stemmed WHERE {stop_filter})"""
    )


def chain_a(carry: str = "", extra: str = "") -> str:
    """CTEs ending in ``terms_a``, the first job's analysis."""
    return post_terms_ctes(carry, extra) + "," + chain_a_part(carry, extra)


def chain_b(carry: str = "", stops: str = "main") -> str:
    """CTEs ending in ``terms_b``, the second job's analysis."""
    return post_terms_ctes(carry) + "," + chain_b_part(carry, stops)


def chains_a_and_b() -> str:
    """CTEs with both ``terms_a`` and ``terms_b``."""
    return post_terms_ctes() + "," + chain_a_part() + "," + chain_b_part()


def created_ms_sql(doc_id: str) -> str:
    """SQL for the creation time (ms) encoded in a post id."""
    return (
        f"CASE WHEN TRY_CAST({doc_id} AS BIGINT) > 100000 "
        f"THEN 1577836800000 + (TRY_CAST({doc_id} AS BIGINT) >> 22) END"
    )
