import math

import pytest
from pyspark.sql import functions as F

from panelkit.plans.features import FEATURES
from panelkit.plans.modelling import eligible_predictions, feature_rows, split
from panelkit.plans.scouting import error_margin, explain_predictions, percentiles, player_percentiles, possible_ranks, ranking_uncertainty


def test_percentiles_of_small_groups(spark):
    rows = [("A", 1.0, 5.0), ("A", 1.0, -0.0), ("A", 3.0, 0.0), ("A", 2.0, 9.0), ("A", 2.0, 9.0), ("B", 7.0, 7.0)]
    got = percentiles(spark.createDataFrame(rows, "league string, x double, y double"), ["x", "y"], ["league"])
    want = [(0, 50), (0, 0), (100, 0), (50, 75), (50, 75), (0, 0)]
    assert sorted((r.league, *r.percentiles) for r in got.collect()) == sorted((row[0], *w) for row, w in zip(rows, want, strict=True))


def test_percentiles_move_small_groups_whole_and_spread_large_ones(spark):
    rows = [("A", float(i % 7), float(-i)) for i in range(20)] + [("B", 1.0, 2.0), ("B", 0.0, 2.0), ("C", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "league string, x double, y double")
    results = [percentiles(df, ["x", "y"], ["league"], whole_rows=n) for n in (100, 5, 1)]
    small, *others = (sorted(tuple(map(str, r)) for r in result.collect()) for result in results)
    assert len(small) == len(rows) and others == [small, small]
    plans = [result._jdf.queryExecution().optimizedPlan().toString() for result in results]
    assert ["Generate" in plan for plan in plans] == [False, True, True]  # one row for each value


def test_player_percentiles_against_brute_force(spark, sf001):
    groups: dict = {}
    for r in feature_rows(spark, sf001, seasons=None).collect():
        groups.setdefault((r.league, r.season), []).append(r)
    got = {(r.league, r.season, r.row_index, r.player_additional): r.percentiles for r in player_percentiles(spark, sf001).collect()}
    assert len(got) == sum(map(len, groups.values()))
    for key, rows in list(groups.items())[:6]:
        for r in rows[:20]:
            want = [100 * sum(o[f] < r[f] for o in rows) / max(1, len(rows) - 1) for f in FEATURES]
            assert got[(*key, r.row_index, r.player_additional)] == pytest.approx(want)


def test_contributions_add_up_to_the_prediction(spark, sf001):
    train, _ = split(feature_rows(spark, sf001))
    mean = train.agg(F.avg("label")).first()[0]
    key = ["league", "row_index", "player_additional"]
    total = explain_predictions(spark, sf001).groupBy(*key).agg(F.sum("contribution").alias("s"), F.count("*").alias("n"))
    got = {tuple(r[c] for c in key): (r.s + mean, r.n) for r in total.collect()}
    want = {tuple(r[c] for c in key): (r.prediction, 38) for r in eligible_predictions(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for player, (prediction, n) in got.items():
        assert n == 38 and prediction == pytest.approx(want[player][0], abs=1e-6)


def test_error_margin(spark):
    def margin(n):
        return error_margin(spark.createDataFrame([(float(i), 0.0) for i in range(n, 0, -1)], "label double, prediction double"))

    assert [margin(n) for n in (0, 8, 9, 10, 99)] == [None, None, 9.0, 10.0, 90.0]


def test_possible_ranks(spark):
    rows = [("A", x) for x in (9.0, 7.0, 5.0, 5.0, 1.0)] + [("B", 3.0)]
    df = spark.createDataFrame(rows, "league string, prediction double")
    got = sorted((r.league, -r.prediction, r.best_rank, r.worst_rank) for r in possible_ranks(df, 1.0).collect())
    assert got == [("A", -9.0, 1, 2), ("A", -7.0, 1, 4), ("A", -5.0, 2, 4), ("A", -5.0, 2, 4), ("A", -1.0, 5, 5), ("B", -3.0, 1, 1)]
    assert possible_ranks(df, None).where("lower IS NULL AND upper IS NULL AND best_rank IS NULL AND worst_rank IS NULL").count() == 6


def test_ranking_uncertainty_against_brute_force(spark, sf001):
    rows = ranking_uncertainty(spark, sf001).collect()
    assert rows
    for r in rows[:50]:
        league = [o for o in rows if o.league == r.league]
        assert r.best_rank == 1 + sum(o.lower > r.upper for o in league)
        assert r.worst_rank == sum(o.upper >= r.lower for o in league)
        assert math.isclose(r.upper - r.prediction, r.prediction - r.lower, abs_tol=1e-9)
