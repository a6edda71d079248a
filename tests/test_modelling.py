import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
import compare
from panelkit.plans import modelling
from panelkit.plans.features import FEATURES, LEAGUE_FEATURES, build_feature_table
from panelkit.sources.tables import read_table


@pytest.fixture(scope="module")
def frame(spark, sf001):
    """The linked feature rows, built by DuckDB from the reference SQL of the two cleaned tables."""
    own = [c for c in FEATURES if c in LEAGUE_FEATURES]
    other = [f"b.{c}" for c in FEATURES if c not in own]
    values = [*[f"a.{c}" for c in own], *other, "b.ws"]
    return compare.duckdb_frame(
        sf001,
        f"WITH a AS ({compare.plan_sql('clean_league_stats')}), b AS ({compare.plan_sql('clean_provider_stats')}) "
        f"SELECT a.league, a.season, a.row_index, a.player, a.team, b.pos, b.player_additional, "
        f"{', '.join(f'a.{c}' for c in own)}, {', '.join(other)}, b.ws AS label "
        f"FROM a JOIN b USING (league, season, player) "
        f"WHERE a.gp >= 10 AND {' AND '.join(f'{v} IS NOT NULL AND isfinite({v})' for v in values)}",
    )


def test_build_feature_table(spark, sf001, frame):
    got = build_feature_table(spark, sf001).toPandas()
    keys = ["league", "season", "row_index", "player_additional"]
    assert len(got) == len(frame) and not got.duplicated(keys).any()
    both = got.merge(frame, on=[*keys, "player", "team"], suffixes=("", "_expected"))
    assert len(both) == len(frame)
    assert np.allclose(np.stack(both["features"]), both[FEATURES].to_numpy(float))
    assert np.allclose(both["label"], both["label_expected"])


def test_holdout_labels_never_reach_the_fit(spark, sf001, tmp_path):
    for table in ("league_players", "ref_advanced", "ref_pergame"):
        lines = read_table(spark, sf001, table)
        if table == "ref_advanced":  # made-up win shares for the holdout season
            lines = lines.withColumn("ws", F.when(F.col("season").startswith("2023"), F.lit("99.5")).otherwise(F.col("ws")))
        lines.write.parquet(str(tmp_path / f"{table}.parquet"))
    columns = ["model", "ordinal"]
    a, b = (modelling.coefficient_report(spark, d).toPandas().sort_values(columns) for d in (sf001, str(tmp_path)))
    assert np.allclose(a["coefficient"], b["coefficient"], atol=1e-9)


def test_scored_holdout_reports(spark, sf001, frame):
    train, test = split(frame)
    b, B = brute.ridge(*xy(train), 0.01)
    test = test.assign(prediction=b + test[FEATURES].to_numpy(float) @ B)
    keys = ["league", "season", "row_index", "player_additional"]
    got = modelling.score_holdout(spark, sf001).toPandas().merge(test, on=keys, suffixes=("", "_expected"))
    assert len(got) == len(test) and np.allclose(got["prediction"], got["prediction_expected"], atol=1e-8)
    linear, ridge = (job(spark, sf001).toPandas() for job in (modelling.leaderboard_linear, modelling.leaderboard_ridge))
    assert linear.equals(ridge)
    ordered = test.sort_values(["prediction", "player", "player_additional"], ascending=[False, True, True])
    top = {league: rows["player_additional"].tolist()[:5] for league, rows in ordered.groupby("league")}
    boards = modelling.leaderboard_per_league(spark, sf001).toPandas().sort_values("rank")
    assert {league: rows["player_additional"].tolist() for league, rows in boards.groupby("league")} == top
    for row in modelling.holdout_metrics_by_league(spark, sf001).collect():
        part = test[test.league == row.league]
        rmse, r2 = brute.metrics(part["label"].to_numpy(float), part["prediction"].to_numpy(float))
        assert row.n_test == len(part) and abs(row.rmse - rmse) < 1e-8
        assert (row.r2 is None) == (r2 is None) and (r2 is None or abs(row.r2 - r2) < 1e-6)
    worst = modelling.residual_outliers(spark, sf001).toPandas().sort_values("rank")
    expected = (test["label"] - test["prediction"]).abs().sort_values(ascending=False)[:20]
    assert np.allclose(worst["residual"].abs(), expected, atol=1e-8)


def xy(pdf):
    return pdf[FEATURES].to_numpy(float), pdf["label"].to_numpy(float)


def split(pdf):
    return pdf[pdf.season.between(2019, 2022)], pdf[pdf.season == 2023]


def expected_board(test, b, B, k=20):
    t = test.copy()
    t["prediction"] = b + t[FEATURES].to_numpy(float) @ B
    t = t[t.gp >= 65].sort_values(["prediction", "league", "player", "player_additional"],
                                  ascending=[False, True, True, True])
    return t.head(k)


@pytest.mark.parametrize("job,solver", [
    (modelling.leaderboard_ridge, lambda X, y: brute.ridge(X, y, 0.01)),
    (modelling.leaderboard_lasso, lambda X, y: brute.lasso(X, y, 0.01)),
])
def test_leaderboards(spark, sf001, frame, job, solver):
    train, test = split(frame)
    b, B = solver(*xy(train))
    exp = expected_board(test, b, B)
    got = job(spark, sf001).orderBy("rank").toPandas()
    assert got["rank"].tolist() == list(range(1, len(exp) + 1))
    assert got["player_additional"].tolist() == exp["player_additional"].tolist()
    assert np.allclose(got["prediction"], exp["prediction"], rtol=1e-6, atol=1e-6)
    assert np.allclose(got["label"], exp["label"])


def test_compare_models_and_coefficients(spark, sf001, frame):
    train, test = split(frame)
    X, y = xy(train)
    Xt, yt = xy(test)
    fits = {"linear": brute.ridge(X, y, 0.01), "ridge": brute.ridge(X, y, 0.01), "lasso": brute.lasso(X, y, 0.01)}
    got = {r.model: r for r in modelling.compare_models(spark, sf001).collect()}
    for name, (b, B) in fits.items():
        rmse, r2 = brute.metrics(yt, b + Xt @ B)
        assert got[name].n_train == len(y) and got[name].n_test == len(yt)
        assert abs(got[name].rmse - rmse) < 1e-6 and abs(got[name].r2 - r2) < 1e-6
    coefs = modelling.coefficient_report(spark, sf001).toPandas()
    for name, (b, B) in fits.items():
        part = coefs[coefs.model == name].sort_values("ordinal")
        assert part["feature"].tolist() == ["intercept"] + FEATURES
        assert np.allclose(part["coefficient"].to_numpy(), np.concatenate([[b], B]), atol=1e-6)


def test_rolling_backtest(spark, sf001, frame):
    got = {r.test_season: r for r in modelling.rolling_season_backtest(spark, sf001).collect()}
    for s in range(2017, 2024):
        train, test = frame[frame.season < s], frame[frame.season == s]
        b, B = brute.ridge(*xy(train), 0.01)
        rmse, r2 = brute.metrics(test["label"].to_numpy(float), b + test[FEATURES].to_numpy(float) @ B)
        assert got[s].n_train == len(train) and got[s].n_test == len(test)
        assert abs(got[s].rmse - rmse) < 1e-8 and abs(got[s].r2 - r2) < 1e-8


def test_regparam_sweep(spark, sf001, frame):
    train, test = split(frame)
    X, y = xy(train)
    Xt, yt = xy(test)
    got = {(r.model, r.reg_param): r for r in modelling.regparam_sweep(spark, sf001).collect()}
    assert len(got) == 10
    for lam in (0.0, 0.01, 1.0):
        for model, solver in (("ridge", brute.ridge), ("lasso", brute.lasso)):
            b, B = solver(X, y, lam)
            rmse, _ = brute.metrics(yt, b + Xt @ B)
            assert abs(got[(model, lam)].rmse - rmse) < 1e-6
            assert got[(model, lam)].n_nonzero == int(np.sum(np.abs(B) > 1e-6))


def test_eligible_predictions_rank_everyone(spark, sf001, frame):
    train, test = split(frame)
    b, B = brute.ridge(*xy(train), 0.01)
    exp = expected_board(test, b, B, k=len(test))
    got = modelling.eligible_predictions(spark, sf001).orderBy("rank").toPandas()
    assert got["rank"].tolist() == list(range(1, len(exp) + 1))
    assert got["player_additional"].tolist() == exp["player_additional"].tolist()
