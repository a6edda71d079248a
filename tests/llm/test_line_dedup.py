from words import edited, prose

from panelkit.llm.line_dedup import drop_recurring_lines, recurring_lines

NOTICE = "Copyright held by the made up press of Nowhere"


def table():
    """Made-up documents: a notice, a line with a variable field, and thirty copies of one document."""
    texts = {i: f"{prose(i, 60, 20)}\n{NOTICE}\nSeen by visitor number {i * 37} on this very page" for i in range(20)}
    texts |= {20 + i: f"{prose(20 + i, 40, 20)}\nThis page was written for you by {prose(900 + i, 3)}" for i in range(10)}
    copied = prose(99, 100, 20)
    texts |= {100 + i: edited(copied, i, i % 2) for i in range(30)}
    return texts | {200: None, 201: "", 202: "\n\n", 203: f"{NOTICE}\n" * 50}


def test_recurring_templates_are_cut_and_copies_are_not(documents):
    texts = table()
    df = documents(texts.items(), recurring="1", template="2", line="3")
    kept = {r["doc_id"]: r["text"] for r in drop_recurring_lines(df).collect()}
    assert drop_recurring_lines(df).columns == df.columns
    for i in range(20):
        assert kept[i] == prose(i, 60, 20)
    for i in range(20, 30):
        assert kept[i] == prose(i, 40, 20)
    for i in (*range(100, 130), 200, 201, 202):
        assert kept[i] == texts[i]
    assert kept[203] == ""


def test_listed_lines(documents):
    rows = recurring_lines(documents(table().items())).where("doc_id = 3").orderBy("line").collect()
    assert [r["line"] for r in rows] == [3, 4]
    assert all(r["documents"] >= 15 for r in rows)
    assert recurring_lines(documents([])).count() == 0
    assert drop_recurring_lines(documents([(None, "a b c"), (1, "a b c"), (1, "a b c")])).count() == 3


def cut_lines(df):
    return {(r["doc_id"], r["line"]) for r in recurring_lines(df).collect()}


def test_names_and_short_lines_are_cut(documents):
    """Made-up names stand in fields at the end, at the start and in both halves of a line."""
    names = [prose(700 + i, 2) for i in range(40)]
    texts = {
        i: "\n".join([
            prose(i, 90, 30),
            f"Posted by {names[i]}",
            "Read more",
            f"{names[i]} wrote this entry for our weekly letter",
            f"On this day {names[i]} met the whole group and {names[39 - i]} answered all of them",
            "}",
            f"{i} 17",
        ])
        for i in range(40)
    }
    assert cut_lines(documents(texts.items())) == {(i, line) for i in range(40) for line in (3, 4, 5, 6)}


def test_a_notice_is_cut_from_many_copies_too(documents):
    """One of the documents with the notice has many near copies, whose other lines stay."""
    texts = {i: f"{prose(i, 60, 20)}\n{NOTICE}" for i in range(60)}
    copied = prose(99, 100, 20)
    texts |= {1000 + i: f"{edited(copied, i, i % 2)}\n{NOTICE}" for i in range(300)}
    assert cut_lines(documents(texts.items())) == {(i, text.count("\n")) for i, text in texts.items()}


def test_sentences_that_begin_alike_stay(documents):
    texts = {i: f"It is {prose(i, 2)}\n" + "\n".join(f"It is {prose(1000 * k + i, 2 + k)}" for k in range(1, 12)) for i in range(60)}
    assert cut_lines(documents(texts.items())) == set()
