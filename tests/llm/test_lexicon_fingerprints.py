import hashlib
import re

from pyspark.sql import functions as F

from termweave.llm import lexicon_fingerprints as prints
from tests.llm.documents import odd_documents, prose

SUBSETS = 1 << prints.SUBSET_BITS


def words_of(text):
    return {w for w in re.split(r"[\x00-/:-@\[-`{-\x7F]+", (text or "").lower()) if w}


def subset(signature):
    return int(signature[:3], 16)


def test_edited_texts_and_signatures(spark):
    docs = odd_documents(spark).where("doc_id is null or doc_id <> 42")
    rows = {r.doc_id: r for r in prints.compare_with_edits(docs.where("doc_id is not null or text is not null")).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id is not null or text is not null").collect()}
    assert rows.keys() == texts.keys()
    ids = sorted(texts, key=lambda i: (i is not None, i))
    for doc_id, next_id in zip(ids, ids[1:] + ids[:1]):
        row, text = rows[doc_id], texts[doc_id]
        taken = len(text) // 4
        edited = text[: len(text) - taken] + texts[next_id][:taken]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_next == alike(row.fingerprint, rows[next_id].fingerprint)
        assert row.near_edited == alike(row.fingerprint, row.edited_fingerprint)
        assert (row.fingerprint == "") == (not words_of(text))
    same = {t: set() for t in texts.values()}
    for doc_id, text in texts.items():
        same[text].add(rows[doc_id].fingerprint)
    assert all(len(found) == 1 for found in same.values())


def alike(one, other):
    parts = [{subset(x): x for x in re.findall(".{8}", f)} for f in (one, other)]
    compared = sorted(parts[0].keys() | parts[1].keys())[: prints.SIGNATURES]
    return sum(parts[0].get(s) == parts[1].get(s) for s in compared) / len(compared) if compared else 1.0


def test_signatures_hash_the_words_of_the_lexicon_by_subset(spark):
    docs = spark.createDataFrame([(i, prose(i % 7, n_words=300)) for i in range(20)], "doc_id long, text string")
    texts = {r.doc_id: words_of(r.text) for r in docs.collect()}
    hashes = {r.w: r.h for r in docs.select(F.explode(F.split("text", " ")).alias("w")).select("w", F.xxhash64("w").bitwiseAND(-2).alias("h")).collect()}
    n_docs = {w: sum(w in words for words in texts.values()) for w in hashes}
    lexicon = {r.word for r in prints.middle_words(docs, band=(0.1, 0.5)).collect()}
    assert lexicon == {hashes[w] for w, n in n_docs.items() if 2 <= n <= 10}
    lexicon = {r.word for r in prints.middle_words(docs).collect()}
    for row in prints.compare_with_edits(docs).collect():
        used = {(hashes[w] % 2**64) // (2**64 // SUBSETS) for w in texts[row.doc_id] if hashes[w] in lexicon}
        found = re.findall(".{8}", row.fingerprint)
        assert len(found) == min(len(used), prints.SIGNATURES) if used else len(found) == 1
        assert not used or {subset(s) for s in found} <= used


def test_a_changed_text_is_nearer_than_another(spark):
    docs = spark.createDataFrame([(i, prose(i, n_words=200)) for i in range(60)], "doc_id long, text string")
    rows = prints.compare_with_edits(docs).collect()
    assert all(r.near_edited > r.near_next + 0.2 for r in rows)


def test_repeated_ids_and_no_documents(spark):
    docs = odd_documents(spark)
    found = prints.compare_with_edits(docs).groupBy("doc_id").count().collect()
    assert dict(found) == dict(docs.groupBy("doc_id").count().collect())
    assert prints.compare_with_edits(docs.where("false")).isEmpty()
    (only,) = prints.compare_with_edits(docs.where("doc_id = 1")).collect()
    assert only.near_next == 1
