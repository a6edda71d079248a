import datetime as dt

from pyspark.sql import functions as F

from panelkit.operators.nearest import nearest_in_time
from panelkit.plans.award_race import award_race_by_export
from panelkit.plans.modelling import score_holdout

SCHEMA = "league string, exported_at timestamp, source_file string"


def at(day):
    return None if day is None else dt.datetime(2024, 1, day)


def test_nearest_in_time(spark):
    rows = [("A", 1, "r1"), ("A", 4, "r4"), ("A", 6, "r6"), ("A", 9, "r9"), ("A", None, "none"), ("B", 5, "lone"), ("A", 4, "r4")]
    others = [("A", 2, "x2"), ("A", 6, "x6"), ("A", 6, "y6"), ("A", 8, "x8"), ("A", None, "z"), ("C", 5, "c"), ("A", 9, None)]
    left, right = (spark.createDataFrame([(k, at(t), v) for k, t, v in x], SCHEMA) for x in (rows, others))
    got = nearest_in_time(left, right, ["league"], "exported_at", "source_file", "near")
    assert got.columns == [*left.columns, "near"]
    # r4 is as near to day 2 as to day 6, where the greater name counts.
    want = [("lone", None), ("none", None), ("r1", "x2"), ("r4", "y6"), ("r4", "y6"), ("r6", "y6"), ("r9", "x8")]
    assert sorted((r.source_file, r.near) for r in got.collect()) == want
    assert nearest_in_time(left, right.limit(0), ["league"], "exported_at", "source_file", "near").where("near IS NOT NULL").count() == 0


def test_last_exports_give_the_holdout_predictions(spark, sf001):
    race = award_race_by_export(spark, sf001).cache()
    newest = race.groupBy("league").agg(F.max(F.struct("exported_at", "source_file")).alias("n")).select("league", "n.source_file")
    key = ["league", "row_index", "player_additional"]
    last = {tuple(r[c] for c in key): r.prediction for r in race.join(newest, ["league", "source_file"]).collect()}
    assert last == {tuple(r[c] for c in key): r.prediction for r in score_holdout(spark, sf001).collect()}
    assert race.select("source_file").distinct().count() > newest.count()
    places = race.groupBy("league", "source_file").agg(F.max("rank").alias("last"), F.countDistinct("rank").alias("n"), F.count("*").alias("rows"))
    assert places.where("last <> n OR n <> rows").isEmpty()
