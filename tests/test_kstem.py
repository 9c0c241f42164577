from termweave.operators.kstem import kstem_vocabulary

LEXICON = ["fly", "horse", "box", "stop", "run", "hope", "calorie", "happy", "quick", "develop", "nation", "sing"]
EXPECTED = {
    "flies": "fly",
    "calories": "calorie",
    "horses": "horse",
    "boxes": "box",
    "cats": "cat",
    "stopped": "stop",
    "running": "run",
    "hoping": "hope",
    "singing": "sing",
    "happiness": "happy",
    "quickly": "quick",
    "development": "develop",
    "nations": "nation",
    "famous": "famous",
    "glass": "glass",
    "unrelated": "unrelated",
    "fly": "fly",
    "lamp's": "lamp's",
    "été": "été",
    "ox": "ox",
}


def test_krovetz_style_stems(spark):
    lex = spark.createDataFrame([(w,) for w in LEXICON], "word string")
    terms = spark.createDataFrame([(t,) for t in EXPECTED] + [("flies",)], "term string")
    got = {r.term: (r.stem, r.changed) for r in kstem_vocabulary(terms, lex).collect()}
    assert {t: s for t, (s, _) in got.items()} == EXPECTED
    assert all(c == (s != t) for t, (s, c) in got.items())
