import datetime as dt

from panelkit.plans.audits import duplicate_lines, parse_failures, snapshot_diff, split_bad_lines, stint_totals
from panelkit.sources.schemas import (
    ADVANCED_LINE_COLUMNS,
    ADVANCED_LINE_SCHEMA,
    LEAGUE_LINE_COLUMNS,
    LEAGUE_LINE_SCHEMA,
)

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 5, 1)


def league_rows(spark, specs):
    # Made-up export lines for the test.
    rows = []
    for file, idx, player, gp in specs:
        base = {c: None for c in LEAGUE_LINE_COLUMNS}
        base.update(source_file=file, exported_at=T1, league="X", season="2023-24", row_index=idx,
                    player=player, team="t", gp=gp)
        rows.append(tuple(base[c] for c in LEAGUE_LINE_COLUMNS))
    return spark.createDataFrame(rows, LEAGUE_LINE_SCHEMA)


def adv_rows(spark, specs):
    # Made-up provider lines for the test.
    rows = []
    for file, at, rk, pid, tm, g, mp, ws in specs:
        base = {c: None for c in ADVANCED_LINE_COLUMNS}
        base.update(source_file=file, exported_at=at, league="X", season="2023", rk=rk, player="p",
                    player_additional=pid, tm=tm, g=g, mp=mp, ws=ws)
        rows.append(tuple(base[c] for c in ADVANCED_LINE_COLUMNS))
    return spark.createDataFrame(rows, ADVANCED_LINE_SCHEMA)


def test_duplicate_lines(spark):
    df = league_rows(spark, [("f", "1", "a", "3"), ("f", "1", "a", "3"), ("f", "INDEX", "PLAYER", "GP"),
                             ("f", "INDEX", "PLAYER", "GP"), ("f", "2", "b", "4"), ("g", "1", "c", "5")])
    got = {r.source_file: (r.n_lines, r.n_distinct, r.n_repeated, r.n_header)
           for r in duplicate_lines(df, "league_players").collect()}
    assert got == {"f": (5, 3, 2, 2), "g": (1, 1, 0, 0)}


def test_quarantine_reasons(spark):
    df = league_rows(spark, [("f", "INDEX", "PLAYER", "GP"), ("f", "1", "   ", "3"), ("f", "2", "a", "-"),
                             ("f", "3", "b", "-1"), ("f", "3", "b", "-1"), ("f", "4", "c", " 7 ")])
    bad, good = split_bad_lines(df)
    assert sorted((r.row_index, r.reason) for r in bad.collect()) == [
        ("1", "no_name"), ("2", "bad_games"), ("3", "bad_games"), ("INDEX", "header")]
    assert [r.row_index for r in good.collect()] == ["4"]


def test_parse_failures(spark):
    df = league_rows(spark, [("f", "1", "a", None), ("f", "2", "a", ""), ("f", "3", "a", "1,234"),
                             ("f", "4", "a", " 7 "), ("f", "INDEX", "PLAYER", "GP")])
    got = {r.column_name: (r.n_lines, r.n_null, r.n_bad) for r in parse_failures(df, "league_players").collect()}
    assert got["gp"] == (4, 1, 2)
    assert got["age"] == (4, 4, 0)


def test_snapshot_diff(spark):
    df = adv_rows(spark, [
        ("old", T1, "1", "a", "AAA", "10", "100", "1.0"),
        ("old", T1, "2", "b", "BBB", "10", "100", "1.0"),
        ("old", T1, "3", "c", "CCC", "10", "100", None),
        ("new", T2, "1", "a", "AAA", "10", "100", "1.0"),
        ("new", T2, "3", "c", "CCC", "10", "100", None),
        ("new", T2, "4", "d", "DDD", "10", "100", "2.0"),
        ("new", T2, "Rk", "Player-additional", "Tm", "G", "MP", "WS"),
    ])
    got = sorted((r.player_additional, r.change, r.previous_file, r.current_file) for r in snapshot_diff(df).collect())
    assert got == [("b", "removed", "old", "new"), ("d", "added", "old", "new")]


def test_stint_totals(spark):
    df = adv_rows(spark, [
        ("f", T1, "1", "a", "TOT", "30", "500", None),
        ("f", T1, "1", "a", "AAA", "10", "200", None),
        ("f", T1, "1", "a", "BBB", None, "300", None),
        ("f", T1, "1", "a", "BBB", None, "300", None),
        ("f", T1, "2", "b", "CCC", "5", "50", None),
    ])
    rows = stint_totals(df).collect()
    assert [(r.player_additional, r.tot_games, r.stint_games, r.n_stints, r.tot_mp, r.stint_mp) for r in rows] == [
        ("a", 30.0, 10.0, 2, 500.0, 500.0)]
