import hashlib

from panelkit.llm.exact_dedup import mark_exact_duplicates


def rows_of(df):
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in df.collect()}


def test_groups_match_brute_force_with_hot_and_rare_texts(documents):
    texts = {i: "hot text" if i % 3 else f"text {i // 6}" for i in range(600)} | {600: None, 601: "", 602: "ß", 603: "ss"}
    got = rows_of(mark_exact_duplicates(documents(texts.items(), keep_id="1", group_size="'x'"), frequent=5, counters=64))
    groups = {}
    for i, text in texts.items():
        groups.setdefault(text or "", []).append(i)
    for i, text in texts.items():
        ids = groups[text or ""]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert got[i] == (max(ids), len(ids), i == max(ids), digest)


def test_every_row_comes_back(documents):
    df = documents([(1, "a"), (1, "a"), (None, "a"), (None, "b")])
    got = sorted(((r["doc_id"], r["kept"]) for r in mark_exact_duplicates(df).collect()), key=str)
    assert got == [(1, True), (1, True), (None, False), (None, True)]
    assert mark_exact_duplicates(documents([])).count() == 0
