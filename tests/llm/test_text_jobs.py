import re
from collections import Counter

import pytest

from termweave.llm import language, licenses, quality
from tests.llm.documents import odd_documents, prose


def test_language_of_new_texts(spark):
    rows = [(100 * n + i, prose(1000 * n + i, lang, 40), lang) for n, lang in enumerate(["en", "de", "es"]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id % 5 <> 0"))
    found = docs.where("doc_id % 5 = 0").select("lang", language.language_of(spark, model).alias("f")).collect()
    assert all(r.lang == r.f.lang and 0 < r.f.score <= 1 for r in found)


def test_language_of_odd_texts(spark):
    docs = odd_documents(spark)
    model = language.learn_languages(docs)
    assert model.langs == ["de", "en", "es"]
    assert all(model.judge(text) == ("und", 0.0, None) for text in (None, "", " \n", "!? 123 ###"))
    kept = language.keep_known_languages(docs, docs)
    assert kept.columns == docs.columns
    assert {33, 34, 35, 36} & {r.doc_id for r in kept.collect()} == set()
    unknown = docs.where("doc_id = 0").selectExpr("1 as doc_id", f"'{'привет мир ' * 20}' as text")
    assert language.keep_known_languages(unknown, docs).isEmpty()


def test_language_without_labels(spark):
    docs = odd_documents(spark)
    model = language.learn_languages(docs.where("false"))
    assert model.judge("hello") == ("und", 0.0, None)
    assert language.keep_known_languages(docs, docs.where("false")).isEmpty()


def test_shares_after_each_context_sum_to_one(spark):
    model = language.learn_languages(odd_documents(spark))
    sums = (2.0 ** -model.bits.reshape(-1, model.base, len(model.langs))).sum(1)
    assert abs(sums - 1).max() < 1e-4


def expected_features(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    n = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_quality_features(spark):
    repeated = "a b c d e f a b c d e g\nsame line\n\nsame line\n #|x"
    docs = odd_documents(spark, [(50, repeated, "en"), (51, "x y " * 4, "en")])
    for row in quality.text_features(docs).collect():
        assert tuple(row["_quality"])[:5] == expected_features(row.text), row.doc_id


def test_order_of_rules_changes_no_verdict(spark):
    docs = quality.text_features(odd_documents(spark))
    names = list(quality.further_rules())
    one, other = (docs.select(quality.verdict(order)).collect() for order in (names, names[::-1]))
    assert one == other


def test_cascade_gives_the_same_verdicts_in_any_order(spark):
    docs = odd_documents(spark, [(50, "SHOUTING " * 3 + prose(5).upper(), "en"), (51, prose(6) + " #|" * 40, "en"), (52, "same line here\n" * 9, "en")])
    features = quality.text_features(docs)
    want = [r.kept for r in features.select(quality.verdict(list(quality.further_rules())).alias("kept")).collect()]
    for order in (quality.CASCADE, quality.CASCADE[::-1]):
        assert [r._passes for r in quality.run_cascade(docs, order).collect()] == want
    assert sorted(quality.order_cascade(docs)) == sorted(quality.CASCADE)
    for row in features.select("_quality", quality.base_failed().alias("failed")).collect():
        n_words, _, _, _, repeated, *_ = row._quality
        assert row.failed == (n_words < 10 or 100 * repeated > 20 * n_words)


def test_texts_rejected_early_get_no_windows(spark):
    docs = odd_documents(spark, [(50, prose(6) + " #|" * 40, "en")])
    rows = {r.doc_id: r for r in quality.run_cascade(docs, ["symbols", "repeated_passages"]).collect()}
    assert rows[1]._passes and rows[1]._windows
    # One has too many symbols, the other too few words.
    assert rows[50]._windows is None and rows[38]._symbols is None


def test_good_documents_stay(spark):
    docs = odd_documents(spark)
    kept = quality.keep_good_documents(docs)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and set(range(24)) <= ids
    assert not ids & {33, 34, 35, 36, 38, 40, 41}
    assert quality.keep_good_documents(docs.where("false")).isEmpty()


def test_license_phrases_stand_in_consecutive_words(spark):
    docs = odd_documents(spark, [(60, "MIT-license; Apache\nLicense, général public license, General Public License", "en"), (61, "submit license", "en")])
    rows = {r.doc_id: r for r in licenses.scan_texts(docs).collect()}
    found = rows[60]
    assert (found.n_words, found.n_base, found.first_word, found.last_word, found.base_labels) == (10, 3, 0, 7, "apache,gpl,mit")
    assert rows[61].n_base == 0 and rows[61].first_word is None and rows[61].score == 0
    assert rows[33].n_words == 0 and rows[33].labels == ""
    assert licenses.scan_texts(docs.where("false")).isEmpty()


@pytest.mark.parametrize(
    "text, postfix, free",
    [
        ("mit", "mit", True),
        ("mit or gpl-2.0-only and apache-2.0", "mit gpl-2.0-only apache-2.0 and or", True),
        ("(mit or gpl-2.0-only) and gpl-3.0-only with classpath-exception-2.0", "mit gpl-2.0-only or gpl-3.0-only classpath-exception-2.0 with and", False),
        ("mit and", None, None),
        ("(mit", None, None),
        ("", None, None),
    ],
)
def test_license_expressions(text, postfix, free):
    found = licenses.parse_expression(text)
    assert (found and " ".join(found)) == postfix
    if found:
        assert licenses.evaluate(found)[1] is free
