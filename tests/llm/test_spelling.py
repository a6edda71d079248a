import random
from collections import Counter

from panelkit.llm.spelling import near_words, spelling_variants, text_words


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character sets ``a`` and ``b`` apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_force(counts, factor):
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(found, key=lambda o: (-counts[o], o)) for w, found in near.items() if found}
    form = {w: o for w, o in best.items() if counts[o] >= factor * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def test_equals_comparing_all_words(spark):
    rng, words = random.Random(2), Counter()
    for _ in range(150):
        word = "".join(rng.choices("abé𝔞", k=rng.randint(4, 14)))
        for _ in range(4):
            words[word] += rng.choice([1, 2, 3, 5, 30, 200])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "b", "ab"]) + word[at + rng.randint(0, 1) :]
    rows = [(w, 0) for w in words.elements()] + [(None, 0), ("", 0)] * 9
    got = spelling_variants(spark.createDataFrame(rows, "word string, n int"), min_length=4, min_count=2, factor=3)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    kept = {w: n for w, n in words.items() if len(w) >= 4 and n >= 2}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(kept) and set(found) == brute_force(kept, 3)
    assert any(r[1] and r[1] != r[2] for r in found)  # a chain of forms
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_common_endings_bring_few_words_together(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("bcdfghjklmnpqrst", k=6)) + "ations" for _ in range(3000)}
    pairs = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    assert {(r["word"], r["other"]) for r in pairs} == {(a, b) for a in words for b in near_by_deletion(words, a)}


def near_by_deletion(words, word):
    letters = "bcdfghjklmnpqrstaions"
    edits = {word[:k] + c + word[k + 1 :] for k in range(len(word)) for c in letters}
    return (edits & words) - {word}


def test_words_of_texts(documents):
    docs = documents([(1, "École ABC-déf x\nstraßE"), (2, None), (3, ""), (4, "日本 123")], run="7").select("doc_id", "text")
    assert [r["run"] for r in text_words(docs, min_length=3).collect()] == ["École", "abc", "déf", "straße"]
