import os

import pytest

import compare
from panelkit.operators.dedup import keep_first
from panelkit.plans.league import clean_league, clean_league_stats
from panelkit.plans.provider import clean_provider, stint_preference
from panelkit.sources.tables import advanced_lines, league_lines, pergame_lines

PLANS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "panelkit", "plans")


def sql(name):
    with open(os.path.join(PLANS, f"{name}.sql")) as fh:
        return fh.read()


def as_pandas(df):
    pdf = df.toPandas()
    if "exported_at" in pdf:
        pdf["exported_at"] = pdf["exported_at"].astype("datetime64[us]")
    return pdf


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_clean_league_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    actual = as_pandas(clean_league(league_lines(spark, d)))
    expected = compare.duckdb_frame(d, sql("clean_league_stats"))
    compare.assert_same_rows(actual, expected, ["league", "season", "row_index"])


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_clean_provider_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    actual = as_pandas(clean_provider(advanced_lines(spark, d), pergame_lines(spark, d)))
    expected = compare.duckdb_frame(d, sql("clean_provider_stats"))
    compare.assert_same_rows(actual, expected, ["league", "season", "player_additional"])


def test_keep_first_is_stable_under_repartitioning(spark):
    # Made-up stints of made-up players.
    rows = [("L", 2019, "id1", g, tm, "1", "f") for g, tm in [(20.0, "AAA"), (70.0, "BBB"), (50.0, "CCC")]]
    rows += [("L", 2019, "id2", 30.0, "TOT", "2", "f"), ("L", 2019, "id2", 30.0, "AAA", "2", "f"),
             ("L", 2019, "id3", None, "ZZZ", "3", "f"), ("L", 2019, "id3", 5.0, "YYY", "3", "f")]
    schema = "league string, season int, player_additional string, g double, tm string, rk string, source_file string"
    df = spark.createDataFrame(rows, schema)
    expected = {"id1": "BBB", "id2": "TOT", "id3": "YYY"}
    for n in (1, 3, 7):
        picked = keep_first(df.repartition(n), ["league", "season", "player_additional"], stint_preference())
        assert {r.player_additional: r.tm for r in picked.collect()} == expected


def test_superseded_and_repeated_lines(spark):
    # Invented export lines: two snapshots of one league-season, a repeated line and a header line.
    from panelkit.sources.schemas import LEAGUE_LINE_COLUMNS, LEAGUE_LINE_SCHEMA
    import datetime as dt

    def line(file, at, idx, player, gp, w="1", l="1"):
        base = {c: None for c in LEAGUE_LINE_COLUMNS}
        base.update(source_file=file, exported_at=at, league="X", season="2019-20", row_index=idx,
                    player=player, team="ABC", gp=gp, w=w, l=l)
        return tuple(base[c] for c in LEAGUE_LINE_COLUMNS)

    old, new = dt.datetime(2020, 1, 1), dt.datetime(2020, 7, 1)
    rows = [
        line("x_old.csv", old, "1", "Old Player", "10"),
        line("x_new.csv", new, "1", " Ana Vale", " 7 "),
        line("x_new.csv", new, "1", " Ana Vale", " 7 "),
        line("x_new.csv", new, "INDEX", "PLAYER", "GP", "W", "L"),
        line("x_new.csv", new, "2", None, "-", None, "3"),
    ]
    out = clean_league(spark.createDataFrame(rows, LEAGUE_LINE_SCHEMA)).orderBy("row_index").collect()
    assert [(r.row_index, r.player, r.gp, r.win_pct, r.winner) for r in out] == [
        (1, "ana vale", 7.0, 0.1429, 0),
        (2, None, None, 0.0, 0),
    ]
    assert out[0].season == 2019 and out[0].team == "abc"


def test_the_next_session_replaces_the_cleaned_table(spark, sf001):
    first = set(clean_league_stats(spark, sf001).inputFiles())
    root = spark.conf.get("spark.checkpoint.dir")
    context = spark.sparkContext
    old = context.getCheckpointDir()
    context.setCheckpointDir(f"{root}/of-another-session")  # as every session starts with a checkpoint folder of its own
    try:
        second = set(clean_league_stats(spark, sf001).inputFiles())
    finally:
        context.setCheckpointDir(old or root)
    assert {f.rsplit("/", 2)[0] for f in first} == {f.rsplit("/", 2)[0] for f in second} and not first & second
