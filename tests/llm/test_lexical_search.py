import math
import random
from collections import Counter

import pytest
from words import prose

from panelkit.llm import lexical_search
from panelkit.llm.lexical_search import ranked_search, text_terms


def brute_force(docs, queries, results):
    docs = [(i, Counter(text_terms((t or "").encode()))) for i, t in docs if i is not None]
    docs = [(i, c, sum(c.values())) for i, c in docs if c]
    total, df = sum(n for *_, n in docs), Counter(t for _, c, _ in docs for t in c)
    found = []
    for item, text in queries:
        scores = []
        for i, held, n in docs:
            length = 75 + 25 * n * len(docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * length))
                for t in text_terms(text.encode())
                if t in held
            )
            scores += [(-score, i)] * (score > 0)
        found += [(item, k, i, -score) for k, (score, i) in enumerate(sorted(scores)[:results], 1)]
    return sorted(found)


def test_terms():
    assert text_terms("Ab-ÀÉ1_x\x7fZ\n中文!".encode()) == [b"ab", "ÀÉ1".encode(), b"x", b"z", "中文".encode()]


@pytest.mark.parametrize("per_pass", [lexical_search.TERMS_PER_PASS, 10])
def test_equals_scoring_every_document(spark, documents, monkeypatch, per_pass):
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", per_pass)
    rng = random.Random(1)
    common = prose(0, 40).split()
    rows = [(i, " ".join(rng.choices(common, k=rng.randint(1, 60)) + prose(i % 150, 20).split())) for i in range(400)]
    rows += [(500, None), (501, ""), (502, "..."), (None, common[0]), (503, " ".join(common) * 3000), (504, rows[0][1])]
    queries = [(k, " ".join(rng.choices(common, k=12)) + " " + prose(k, 5)) for k in range(12)]
    asked = spark.createDataFrame([*queries, (None, common[0]), (90, None), (91, "?"), (92, "unknownterm")], "item_id long, text string")
    got = ranked_search(documents(rows, rank="1", score="2"), asked, results=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, queries, 7)


def test_empty_tables(spark, documents):
    asked = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked_search(documents([]), asked).count() == 0
    assert ranked_search(documents([(1, "word")]), asked.limit(0)).count() == 0
