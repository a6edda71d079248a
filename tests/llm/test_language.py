import random

from panelkit.llm.language import fit_languages, identify_languages

#: Made-up languages, each with its own syllables.
SYLLABLES = {"aa": ["tho", "en", "shi", "ru"], "bb": ["çao", "lém", "os", "ri"], "cc": ["жи", "вот", "на", "ру"]}


def invented(lang: str, seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_texts(spark):
    langs = list(SYLLABLES)
    rows = [(i, invented(langs[i % 3], i, 5 + i % 60), langs[i % 3], 1.0) for i in range(450)]
    odd = [(900, None, "aa", 0.0), (901, "", None, 0.0), (902, "12 !?", "bb", 0.0), (903, "z", None, 0.0), (None, "tho", "aa", 0.0)]
    odd += [(904, invented("bb", 904, 100_000), None, 0.0), (5, rows[5][1], "cc", 1.0), (905, "qqq xxx www " * 20, None, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    model = fit_languages(docs.where("doc_id < 300 OR doc_id >= 900"), max_rows=80)
    assert set(model.languages) == set(langs)
    got = identify_languages(docs, model)
    assert got.columns == ["doc_id", "lang_pred", "score", "rejected"] and got.count() == len(rows + odd)
    found = {r["doc_id"]: r for r in got.collect()}
    assert sum(found[i]["lang_pred"] == langs[i % 3] for i in range(300, 450)) >= 148
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (900, 901, 902))
    assert found[904]["lang_pred"] == "bb" and found[903]["lang_pred"] in langs
    assert found[905]["rejected"] and sum(found[i]["rejected"] for i in range(300, 450)) < 15


def test_no_training_texts(spark, documents):
    docs = documents([(1, "some words"), (2, None)])
    model = fit_languages(docs.where("text IS NULL"))
    assert model is None
    assert {r["lang_pred"] for r in identify_languages(docs, model).collect()} == {"und"}
    assert identify_languages(docs.limit(0), fit_languages(docs)).count() == 0
