"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts, up to three bytes deep, holds how
often each byte followed.  A context gives the bytes it has seen their share of
its counts and leaves the rest to an escape, which passes to the next shorter
context without the bytes already ruled out (method C).  Once the counts are
frozen, each byte's code length depends on the three bytes before it alone, so
the trees are unrolled into one table and a text's exact code length under
every language is a sum of table entries.  The shortest code wins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.rows import ship_package, values
from termweave.sources.tables import read_table, spread

UNDETERMINED = "und"
CONTEXT = 3
# About this many labelled documents of each language are learned from.
SAMPLE_DOCUMENTS = 1500
# Bytes scored at a time, which bounds the memory that a long text takes.
BLOCK = 1 << 20

SPACE = 32
# ASCII letters and all bytes of longer characters stay; the rest is a space.
_FOLDED = np.array([b if b >= 128 or chr(b).isalpha() else SPACE for b in range(256)], np.uint8)


def folded_bytes(text: str) -> np.ndarray:
    """The text's UTF-8 bytes in lower case, each run of non-letters as one
    space, after as many spaces as the longest context needs."""
    raw = _FOLDED[np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)]
    keep = raw != SPACE
    keep[1:] |= keep[:-1].copy()
    return np.concatenate([np.full(CONTEXT, SPACE, np.uint8), raw[keep]])


def _grams(codes: np.ndarray, base: int) -> np.ndarray:
    """Each byte with the bytes before it, as one number."""
    n = len(codes) - CONTEXT
    out = np.zeros(n, np.int64)
    for k in range(CONTEXT + 1):
        out *= base
        out += codes[k : k + n]
    return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(values(batch.column("lang")), values(batch.column("text")), strict=True):
            texts.setdefault(lang, []).append(_grams(folded_bytes(text), 256))
        for lang, grams in texts.items():
            gram, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram, "n": n})


class LanguageModel:
    """Code lengths in bits of every byte after every learned context."""

    def __init__(self, langs: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray):
        """Row i says that in ``langs[lang[i]]`` the four bytes ``gram[i]`` occur ``n[i]`` times."""
        self.langs = langs
        if not langs:
            return
        parts = [(gram >> (8 * k)) & 255 for k in range(CONTEXT, -1, -1)]
        seen = np.unique(np.concatenate([*parts, np.array([SPACE])]))
        # The last symbol stands for every byte that was never learned.
        self.base = base = len(seen) + 1
        self.symbol = np.full(256, base - 1, np.uint8)
        self.symbol[seen] = np.arange(len(seen))
        coded = np.zeros(len(gram), np.int64)
        for part in parts:
            coded = coded * base + self.symbol[part]

        every = np.arange(base**CONTEXT)
        self.row = np.zeros(len(every), np.int32)
        share = np.full((1, len(langs), base), 1 / base)
        contexts, tables, above = np.zeros(1, np.int64), [], 0
        for depth in range(CONTEXT + 1):
            context = coded // base % base**depth
            found, at = np.unique(context, return_inverse=True)
            counts = np.zeros((len(found), len(langs), base))
            np.add.at(counts, (at, lang, coded % base), n)
            shorter = found % base ** max(depth - 1, 0)
            share = self._blend(counts, share[np.searchsorted(contexts, shorter)])
            place = np.minimum(np.searchsorted(found, every % base**depth), len(found) - 1)
            hit = found[place] == every % base**depth
            self.row[hit] = above + place[hit]
            tables.append(-np.log2(share).astype(np.float32).transpose(0, 2, 1).reshape(-1, len(langs)))
            contexts, above = found, above + len(found)
        self.bits = np.concatenate(tables)

    @staticmethod
    def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Shares of the symbols after each context, given those after the context one byte shorter."""
        total, kinds = counts.sum(-1, keepdims=True), (counts > 0).sum(-1, keepdims=True)
        left = np.where(counts > 0, 0, shorter)
        open_share = left.sum(-1, keepdims=True)
        escape = np.where(open_share > 0, kinds, 0)
        whole = total + escape
        seen = counts / np.maximum(whole, 1)
        escaped = np.where(total > 0, escape / np.maximum(whole, 1), 1) * left / np.where(open_share > 0, open_share, 1)
        return np.where(counts > 0, seen, escaped)

    def code_lengths(self, text: str) -> tuple[np.ndarray, int]:
        """Bits that the text takes under each language, and its folded bytes."""
        codes = self.symbol[folded_bytes(text)]
        bits, n = np.zeros(len(self.langs)), len(codes) - CONTEXT
        for start in range(0, n, BLOCK):
            gram = _grams(codes[start : start + BLOCK + CONTEXT], self.base)
            bits += self.bits[self.row[gram // self.base].astype(np.int64) * self.base + gram % self.base].sum(0, dtype=np.float64)
        return bits, n

    def judge(self, text: str | None) -> tuple[str, float, float | None]:
        """Language, its probability among the learned ones, and bits a byte."""
        if not text or not self.langs or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, None
        bits, n = self.code_lengths(text)
        best = int(bits.argmin())
        return self.langs[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()), float(bits[best] / n)

    @property
    def plain_bits(self) -> float:
        """Bits a byte without any knowledge of the language."""
        return float(np.log2(self.base)) if self.langs else 0.0


def learn_languages(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """A model of each language in ``labelled`` (doc_id, text, lang).

    Rows without text or lang are left out.  Of a language with more than
    ``sample_documents`` rows, about that many are taken, picked by a hash of
    doc_id; the same rows give the same model.  Without rows the model knows no
    language and answers ``und``."""
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    n_rows = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not n_rows:
        return LanguageModel([], *np.zeros((3, 0), np.int64))
    ranges = 1 << 20
    limit = F.create_map(*[F.lit(x) for k, n in n_rows.items() for x in (k, -(-ranges * sample_documents // n))])
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(ranges)) < limit[F.col("lang")])
    grams = (
        sample.select("lang", "text")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .orderBy("lang", "gram")
        .toArrow()
    )
    langs = sorted(set(grams.column("lang").to_pylist()))
    lang = np.searchsorted(np.array(langs, object), np.array(grams.column("lang").to_pylist(), object))
    return LanguageModel(langs, lang, grams.column("gram").to_numpy(), grams.column("n").to_numpy())


def language_of(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """The language of a text column: struct (lang, score, bits).

    ``lang`` is ``und`` with score 0 and null bits if the text is null or has no
    letter.  ``score`` is the language's probability among the learned ones if
    all are equally likely beforehand; a tie goes to the first in order.
    ``bits`` is the code length for each byte of letters and word gaps."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, bits double")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            lang, score, bits = zip(*map(model.judge, values(batch)), strict=True) if len(batch) else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(bits, pa.float64())],
                names=["lang", "score", "bits"],
            )

    return judged(F.col(text))


def is_held_out() -> Column:
    """True for the fifth of all documents that the model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document: (doc_id, held_out, lang_pred, score, bits).

    The model learns from documents that aren't held out, so the held-out rows
    show how well it does on new ones."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.where(~is_held_out()))
    return (
        spread(docs.select("doc_id", "text"))
        .select("doc_id", is_held_out().alias("held_out"), language_of(spark, model).alias("_found"))
        .select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score", "_found.bits")
    )


def keep_known_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents written in a language that ``labelled`` teaches.

    Dropped are texts without a letter, and texts that no learned language
    codes in fewer bits than a code that knows no language."""
    spark = docs.sparkSession
    model = learn_languages(labelled)
    found = docs.select(*[docs[c] for c in docs.columns], language_of(spark, model).alias("_language"))
    return found.where(F.col("_language.bits") < F.lit(model.plain_bits)).drop("_language")
