import unicodedata

from panelkit.plans.documents import document_accent_fold


def python_fold(text):
    return "".join(ch for ch in unicodedata.normalize("NFD", text) if not 0x300 <= ord(ch) <= 0x36F)


def test_fold_matches_unicodedata_on_documents(spark, sf001):
    rows = document_accent_fold(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    assert len(rows) == len(texts)
    changed = 0
    for r in rows:
        text = texts[r.doc_id]
        if text is None:
            assert r.text_folded is None and r.changed is None
            continue
        assert r.text_folded == python_fold(text)
        assert r.changed == (r.text_folded != text)
        changed += r.changed
    assert changed > 0


def test_fold_is_idempotent(spark):
    from panelkit.functions.text import fold_accents

    df = spark.createDataFrame([("Ŝtraße Ærø ḉ",), (None,)], "t string").select(fold_accents("t").alias("f"))
    twice = df.select(fold_accents("f").alias("g")).collect()
    assert [r.g for r in twice] == [r.f for r in df.collect()]
