"""Quality and language models: held-out accuracy on made-up text."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from scanlens.llm.language import with_language
from scanlens.llm.quality import saving, with_quality
from tests.llm.conftest import table


def sentence(seed, syllables, words=50):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(syllables) for _ in range(pick.randint(1, 3))) for _ in range(words))


def test_quality_separates_held_out_noise(spark):
    good = [sentence(i, ["the", "and", "ing", "er", "on", "st"]) for i in range(80)]
    noise = [" ".join(w.upper() + "!!" for w in t.split()) for t in (sentence(900 + i, ["the", "and", "ing"]) for i in range(40))]
    docs = table(spark, good + noise + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(120) if i % 4] + [(1, None), (999, 1)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in with_quality(docs, labels).collect()}
    held_out = [i for i in range(120) if i % 4 == 0]
    assert all((scores[i] >= 0.5) == (i < 80) for i in held_out)
    assert scores[120] == scores[121] and 0 <= scores[120] <= 1
    assert {r["score"] for r in with_quality(docs, labels.where("quality = 1")).collect()} == {0.5}
    assert with_quality(docs.limit(0), labels).count() == 0


def test_quality_does_not_fade_with_length():
    phrases = [sentence(i, ["the", "and", "ing", "er", "on", "st"], 12) for i in range(3000)]
    good, bad = " ".join(phrases).encode(), sentence(1, ["qu", "xo", "zz"], 3000).encode()
    text = " ".join(random.Random(3).choices(phrases, k=60_000))
    assert saving(text, good, bad) > 0.8 * saving(text[:30_000], good, bad) > 0


def test_language_of_held_out_texts(spark):
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["schr", "ung", "ein"], "cc": ["жа", "ро", "ни"]}
    rows = [(i, sentence(i, sounds[lang], 12), lang) for i, lang in enumerate(list(sounds) * 40)]
    docs = spark.createDataFrame(rows + [(500, None, "aa"), (501, "123 ½ ² Ⅷ ...", "aa"), (502, "", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in with_language(docs, docs.where("doc_id % 3 <> 1 or doc_id > 40")).collect()}
    assert all(found[i][0] == lang for i, _, lang in rows)
    assert all(found[i] == ("und", 0.0) for i in (500, 501, 502))
    nothing = with_language(docs, docs.where(F.lit(False)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}
    assert with_language(docs.limit(0), docs).count() == 0


def test_language_scores_do_not_fade_with_length(spark):
    sounds = {"aa": ["ka", "lo", "mi", "re", "tu"], "bb": ["schr", "ung", "ein", "der", "lo"]}
    rows = [(i, sentence(i, sounds[lang], 40), lang) for i, lang in enumerate(list(sounds) * 40)]
    texts = [(100, sentence(100, sounds["aa"], 400), None), (101, sentence(101, sounds["aa"], 200_000), None)]
    docs = spark.createDataFrame(rows + texts, "doc_id long, text string, lang string")
    short, long = with_language(docs, docs).where("doc_id >= 100").orderBy("doc_id").collect()
    assert short["lang_pred"] == long["lang_pred"] == "aa" and abs(short["score"] - long["score"]) < 0.1
