import numpy as np
import pytest

from panelkit.plans import careers
from panelkit.plans.features import FEATURES


@pytest.fixture(scope="module")
def panel(spark, sf001):
    return careers.player_career_panel(spark, sf001).toPandas().set_index(["player_additional", "season"]).sort_index()


def test_seasons_are_chained_without_gaps(panel):
    assert panel.index.is_unique
    chained = 0
    for (player, season), row in panel.iterrows():
        if (player, season + 1) in panel.index:
            after = panel.loc[(player, season + 1)]
            assert row.next_label == after.label and list(after.prev_features) == list(row.features)
            assert after.prev_label == row.label
            chained += 1
        else:
            assert np.isnan(row.next_label)
    assert chained > 100


def test_forecast_is_fitted_on_known_seasons_only(spark, sf001, panel):
    got = careers.forecast_next_season(spark, sf001).toPandas()
    known = panel[panel.next_label.notna() & panel.index.get_level_values("season").isin(range(2018, 2022))]
    import brute

    b, B = brute.ridge(np.stack(known.features), known.next_label.to_numpy(), 0.01)
    asked = panel[panel.index.get_level_values("season") >= 2022]
    assert len(got) == len(asked)
    for row in got.itertuples():
        source = asked.loc[(row.player_additional, row.target_season - 1)]
        assert abs(row.prediction - (b + np.array(source.features) @ B)) < 1e-7 and row.last_ws == source.label


def test_correlations(spark, sf001):
    got = careers.feature_correlations(spark, sf001)
    rows = careers.feature_rows(spark, sf001, careers.TRAIN_SEASONS).select(*FEATURES, "label").toPandas()
    expected = np.corrcoef(rows.to_numpy(float).T)
    names = [*FEATURES, "label"]
    found = {(r.feature_a, r.feature_b): r.correlation for r in got.collect()}
    assert len(found) == 741
    assert all(abs(c - expected[names.index(a), names.index(b)]) < 1e-9 for (a, b), c in found.items())
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    assert careers.correlations(flat, ["a", "b"]).first().correlation is None
    assert careers.correlations(flat.limit(0), ["a", "b"]).first().correlation is None
