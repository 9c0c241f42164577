"""Small made-up documents for the training-data tests, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, fingerprint string, n_words string"

SYLLABLES = {"en": ["the", "ing", "wor", "ly", "sh", "er"], "de": ["sch", "ung", "über", "keit", "ein"], "es": ["ción", "ado", "que", "ñar", "los"]}


def prose(seed, lang="en", n_words=60):
    rng = random.Random(f"{seed} {lang}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n_words))


def odd_documents(spark, rows=()):
    """Documents with copies, near copies, nulls, repeated rows, a very long
    text, and extra columns whose names the jobs use themselves."""
    texts = [(i, prose(i, lang), lang) for i, lang in enumerate(["en", "de", "es"] * 8)]
    long = "\n".join(prose(i, "en", 400) for i in range(100))
    texts += [
        (30, prose(0), "en"), (31, prose(0), "en"), (32, prose(0) + " end", None), (33, None, "en"), (34, "", "de"),
        (35, " \n\t ", None), (36, "!? 123 ###", "en"), (37, long, "en"), (38, "one", "en"), (None, prose(50), "en"),
        (39, "a  b \n c\t\x0b d  <|endoftext|> it's 99% MIT License", "en"), (40, "word " * 300, "en"), (41, prose(60, "de").upper(), "de"),
        (42, prose(70), "en"), (42, prose(70), "en"), (None, None, None), *rows,
    ]
    return spark.createDataFrame([(d, t, lang, None, 0, "x", "y", "z") for d, t, lang in texts], SCHEMA)


def by_row(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
