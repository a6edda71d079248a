import random

from pyspark.sql import functions as F

from panelkit.operators.ranking import rank_all, top_k, top_k_per_group


def make(spark, n=500, seed=3):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["a", "b", "c"]), float(rnd.randint(0, 40))) for i in range(n)]
    return spark.createDataFrame(rows, "id int, g string, score double"), rows


def test_rank_all_matches_sort(spark):
    df, rows = make(spark)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = {r.id: r.rank for r in rank_all(df.repartition(5), order).collect()}
    expected = sorted(rows, key=lambda r: (-r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


def test_top_k_with_ties(spark):
    df, rows = make(spark)
    got = [(r.rank, r.id) for r in top_k(df, 20, [F.col("score").desc(), F.col("id").asc()]).collect()]
    expected = sorted(rows, key=lambda r: (-r[2], r[0]))[:20]
    assert got == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_top_k_returns_all_when_fewer(spark):
    df, _ = make(spark, n=7)
    assert top_k(df, 20, [F.col("id").asc()]).count() == 7


def test_top_k_per_group(spark):
    df, rows = make(spark)
    got = sorted((r.g, r.rank, r.id) for r in top_k_per_group(df, ["g"], 5, [F.col("score").desc(), F.col("id").asc()]).collect())
    expected = []
    for g in "abc":
        best = sorted([r for r in rows if r[1] == g], key=lambda r: (-r[2], r[0]))[:5]
        expected += [(g, i + 1, r[0]) for i, r in enumerate(best)]
    assert got == sorted(expected)
