import math

import numpy as np
import pandas as pd

from panelkit.operators.profile import approx_profile, exact_profile, unpivot_measures, value_counts
from panelkit.plans.league import clean_league
from panelkit.sources.schemas import LEAGUE_MEASURES
from panelkit.sources.tables import league_lines


def profile_of(spark, values, value_type="double"):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return exact_profile(unpivot_measures(df, [], ["x"], value_type), []).first()


def test_profile_example(spark):
    r = profile_of(spark, [1.0, 1.0, 2.0, 4.0, 4.0, 9.0, None])
    assert (r.mean, r.median, r.mode, r.n_modes, r.stddev) == (3.5, 2.0, "1.0, 4.0", 2, 3.0)


def test_lower_median(spark):
    assert profile_of(spark, [1.0, 2.0, 3.0, 4.0]).median == 2.0
    assert profile_of(spark, [3.0, 1.0, 2.0]).median == 2.0


def test_single_value_and_all_null(spark):
    r = profile_of(spark, [5.0])
    assert r.stddev is None and r.median == 5.0 and r.n_modes == 1
    r = profile_of(spark, [None, None])
    assert (r.mean, r.median, r.mode, r.n_modes, r.stddev) == (None, None, None, 0, None)


def test_float_widening(spark):
    assert profile_of(spark, [0.35], "float").mean == 0.3
    assert profile_of(spark, [0.35]).mean == 0.4


def test_very_large_and_very_small_values(spark):
    assert profile_of(spark, [1e21, 3e21]).mean == 2e21
    tiny = spark.createDataFrame([(2e-11,), (4e-11,)], "x double")
    assert math.isclose(exact_profile(unpivot_measures(tiny, [], ["x"]), [], scale=None).first()["mean"], 3e-11)
    assert profile_of(spark, [4.5, 4.6]).mean == 4.6


def test_mode_list_is_capped(spark):
    r = profile_of(spark, [float(i) for i in range(50, 0, -1)])
    assert r.n_modes == 50
    assert r.mode == ", ".join(f"{float(i)}" for i in range(1, 21))


def brute_profile(values):
    v = sorted(x for x in values if x is not None and not math.isnan(x))
    if not v:
        return None
    s = pd.Series(v)
    counts = s.value_counts()
    top = counts.max()
    modes = sorted(counts[counts == top].index)
    return {
        "median": v[math.ceil(len(v) / 2) - 1],
        "n_modes": len(modes),
        "modes": modes[:20],
        "mean": s.mean(),
        "stddev": s.std(ddof=1) if len(v) > 1 else None,
    }


def test_profile_matches_brute_force(spark, sf001):
    cleaned = clean_league(league_lines(spark, sf001)).persist()
    long = unpivot_measures(cleaned, ["season"], LEAGUE_MEASURES)
    got = exact_profile(long, ["season"], scale=None).toPandas()
    pdf = cleaned.select("season", *LEAGUE_MEASURES).toPandas()
    for _, row in got.iterrows():
        exp = brute_profile(pdf.loc[pdf.season == row.season, row.column_name].tolist())
        assert row["median"] == exp["median"]
        assert row.n_modes == exp["n_modes"]
        assert row["mode"] == ", ".join(str(m) for m in exp["modes"])
        assert math.isclose(row["mean"], exp["mean"], rel_tol=1e-12)
        assert math.isclose(row["stddev"], exp["stddev"], rel_tol=1e-9)


def test_approx_median_within_rank_bound(spark, sf001):
    cleaned = clean_league(league_lines(spark, sf001))
    long = unpivot_measures(cleaned, ["league"], ["gp", "poss"])
    got = approx_profile(long, ["league"]).toPandas()
    pdf = cleaned.select("league", "gp", "poss").toPandas()
    for _, row in got.iterrows():
        v = np.sort(pdf.loc[pdf.league == row.league, row.column_name].dropna().to_numpy())
        n = len(v)
        target = math.ceil(n / 2)
        lo = np.searchsorted(v, row["median"], "left") + 1
        hi = np.searchsorted(v, row["median"], "right")
        assert lo - n / 10000 <= target + 1e-9 and hi + n / 10000 >= target - 1e-9


def test_value_counts_sum_to_rows(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, 2.0), (None, 2.0)], "a double, b double")
    vc = value_counts(unpivot_measures(df, [], ["a", "b"]), []).collect()
    assert sorted((r.column_name, r.value, r.n) for r in vc if r.value is not None) == [("a", 1.0, 2), ("b", 2.0, 2)]
    assert sum(r.n for r in vc if r.column_name == "a") == 3


def test_lower_median_with_coarse_sketch(spark):
    # A tiny sketch accuracy forces the band search and its fallback on skewed, tied data.
    rows = [(float(v),) for v in [5] * 40 + list(range(100)) + [1000] * 3]
    df = spark.createDataFrame(rows, "x double")
    got = exact_profile(unpivot_measures(df, [], ["x"]), [], scale=None, method="band", accuracy=10).first()
    values = sorted(r[0] for r in rows)
    assert got["median"] == values[math.ceil(len(values) / 2) - 1]
    assert got["n_modes"] == 1 and got["mode"] == "5.0"


def test_band_method_equals_window_method(spark, sf001):
    cleaned = clean_league(league_lines(spark, sf001))
    long = unpivot_measures(cleaned, ["league"], LEAGUE_MEASURES)
    a = exact_profile(long, ["league"], scale=None).toPandas().sort_values(["league", "column_name"])
    b = exact_profile(long, ["league"], scale=None, method="band", accuracy=50).toPandas().sort_values(["league", "column_name"])
    assert a["median"].tolist() == b["median"].tolist()
    assert a["mode"].tolist() == b["mode"].tolist()
    assert a["n_modes"].tolist() == b["n_modes"].tolist()
