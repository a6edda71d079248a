import random

from words import prose

from panelkit.llm.quality import MIN_POSTERIOR, quality_posteriors
from panelkit.llm.toxicity import fit_toxicity, score_toxicity

#: Made-up insults that mark a text as toxic in these tests.
INSULTS = ["zorgbrain", "flobhead", "gruntlewit"]


def test_toxicity_on_held_out_texts(spark, documents):
    rng, texts, labels = random.Random(1), {}, {}
    for i in range(400):
        words = prose(i, rng.randint(20, 200)).split()
        labels[i] = int(i % 4 == 0)
        for _ in range(3 * labels[i]):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s", "!"]))
        texts[i] = " ".join(words)
    df = documents((texts | {900: None, 901: "", 902: "x", 903: "long text " * 20_000}).items(), label="1", score="2")
    known = spark.createDataFrame([(i, y) for i, y in labels.items() if i < 300] + [(None, 1), (5000, 1), (900, None)], "doc_id long, toxic int")
    model = fit_toxicity(df, known)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(df, model).collect()}
    assert len(scores) == 404 and all(0 <= x <= 1 for x in scores.values())
    assert sum((scores[i] >= 0.5) == labels[i] for i in range(300, 400)) >= 95
    none = fit_toxicity(df, known.where("toxic = 0"))
    assert none.score("zorgbrain") < 0.5


def test_quality_joins_text_and_site(spark):
    rows, labels = [], []
    for i in range(300):
        bad = i % 5 == 0
        text = " ".join(w + "###" for w in prose(i, 60).split()) if bad else prose(i, 60)
        rows.append((i, text, "bad.example" if bad else f"site{i % 3}", "en", "x"))
        labels.append((i, int(not bad)))
    rows += [(1000, None, None, None, None), (1001, "", "lone", "fr", None), (1001, "", "lone", "fr", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, site string")
    known = spark.createDataFrame(labels[:200], "doc_id long, quality int")
    got = quality_posteriors(docs, known)
    assert got.columns == [*docs.columns, "p_text", "p_site", "posterior"]
    found = {r["doc_id"]: r for r in got.collect()}
    assert got.count() == len(rows)
    assert all((found[i]["posterior"] >= MIN_POSTERIOR) == (i % 5 > 0) for i in range(300))
    assert found[0]["p_site"] < 0.2 < 0.8 < found[1]["p_site"]
    assert quality_posteriors(docs.limit(0), known).count() == 0
    assert quality_posteriors(docs, known.limit(0)).count() == len(rows)
