from words import prose

from panelkit.llm.decontamination import drop_leaks, find_leaks

QUESTION = "If Anna buys 12 apples for 3 dollars and Anna sells 12 apples to Bert at twice the price how much does Anna earn"
CHANGED = QUESTION.replace("Anna", "Carla").replace("12", "40").replace("Bert", "Dora").replace("3 dollars", "8 euros")
MIXED = QUESTION.replace("Anna", "Carla", 1).replace("Anna", "Dora", 1).replace("12", "40", 1)


def test_copies_and_changed_questions_are_found(spark, documents):
    items = [(1, QUESTION), (2, prose(500, 30)), (3, None), (4, "too short")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = {
        1: f"{prose(1)} {QUESTION} {prose(2)}",
        2: f"{prose(3)}\n{CHANGED}? {prose(4)}",
        3: f"{prose(5)} {MIXED}",
        4: f"{QUESTION} and {prose(500, 30)}".upper(),
        5: " ".join(QUESTION.split()[:12]) + prose(6),
        6: None, 7: "", 8: prose(7, 4000), 9: f"{prose(500, 30)} " * 40, 10: "Anna 12 " * 300,
    }
    df = documents(texts.items(), item_id="1", words="'x'", at="0")
    found = {(r["doc_id"], r["item_id"]): r["exact"] for r in find_leaks(df, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (4, 1), (4, 2), (9, 2)}
    assert found[1, 1] and not found[2, 1]
    kept = drop_leaks(df, benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 5, 6, 7, 8, 10]
    assert set(kept.columns) == set(df.columns)


def test_odd_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, QUESTION), (1, QUESTION)], "item_id long, text string")
    assert find_leaks(documents([]), benchmark).count() == 0
    assert find_leaks(documents([(1, QUESTION)]), benchmark.limit(0)).count() == 0
    df = documents([(1, QUESTION), (1, QUESTION), (None, QUESTION)])
    assert find_leaks(df, benchmark).count() == 1
    assert drop_leaks(df, benchmark).count() == 1


def test_questions_without_plain_windows_are_found_as_they_stand(spark, documents):
    items = {1: "Who wrote Hamlet?", 2: "Compute 17 * 23 + 4 * 9", 3: "地球から月までの距離は何キロですか", 4: "Anna", 5: "?", 6: "Anna Bert Carla Dora Emil Fritz"}
    benchmark = spark.createDataFrame(items.items(), "item_id long, text string")
    texts = {i: f"{prose(i, 50)}. {text} {prose(i + 50, 50)}" for i, text in items.items()}
    texts |= {10: "who wrote it? Hamlet", 11: "compute 17 23 9 4", 12: "月までの距離", 13: None, 14: "前の" + items[3] + "後の", 15: "Anna Bert Carla Dora Emil"}
    texts |= {16: "who wrote hamlet " * 2000}
    found = find_leaks(documents(texts.items()), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.where("exact").collect()} == {(1, 1), (16, 1), (2, 2), (3, 3), (14, 3), (6, 6)}
