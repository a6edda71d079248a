from panelkit.operators.link import unambiguous_pairs
from panelkit.plans.linking import coverage, crosswalk, namesakes

A_SCHEMA = "league string, season int, player string, row_index int, team string"
B_SCHEMA = "league string, season int, player string, player_additional string, tm string"


def frames(spark):
    # Invented players: two namesakes on each side, a null name and one-sided names.
    a = spark.createDataFrame(
        [("L", 2019, "ana", 1, "x"), ("L", 2019, "ana", 2, "y"), ("L", 2019, "bo", 3, "x"),
         ("L", 2019, None, 4, "x"), ("L", 2019, "cy", 5, "z"), ("M", 2020, "dee", 1, "q")], A_SCHEMA)
    b = spark.createDataFrame(
        [("L", 2019, "ana", "p1", "XX"), ("L", 2019, "ana", "p2", "YY"), ("L", 2019, "bo", "p3", "XX"),
         ("L", 2019, None, "p4", "XX"), ("L", 2019, "ed", "p5", "TOT"), ("N", 2021, "fa", "p6", "ZZ")], B_SCHEMA)
    return a, b


def test_coverage_counts(spark):
    a, b = frames(spark)
    got = {(r.league, r.season): r.asDict() for r in coverage(a, b).collect()}
    l = got[("L", 2019)]
    assert (l["n_league"], l["n_provider"], l["n_pairs"]) == (5, 5, 5)
    assert (l["n_league_unmatched"], l["n_provider_unmatched"], l["n_ambiguous_keys"]) == (2, 2, 1)
    assert got[("M", 2020)]["n_provider"] == 0 and got[("M", 2020)]["n_league_unmatched"] == 1
    assert got[("N", 2021)]["n_league"] == 0 and got[("N", 2021)]["n_provider_unmatched"] == 1


def test_namesakes_count_pairs(spark):
    a, b = frames(spark)
    rows = namesakes(a, b).collect()
    assert [(r.player, r.n_league_rows, r.n_provider_rows, r.n_pairs) for r in rows] == [("ana", 2, 2, 4)]


def test_unambiguous_pairs_skip_namesakes(spark):
    a, b = frames(spark)
    assert sorted(r.player for r in unambiguous_pairs(a, b).collect()) == ["bo"]


def test_crosswalk(spark):
    a, b = frames(spark)
    assert [(r.league_team, r.provider_team, r.n_pairs) for r in crosswalk(a, b).collect()] == [("x", "xx", 1)]


def test_link_multiplies_namesakes_or_refuses(spark):
    import pytest
    from panelkit.operators.link import AmbiguousKeyError, link

    # Made-up namesakes: two rows with one key on each side.
    a = spark.createDataFrame([("L", 2019, "ana", 1), ("L", 2019, "ana", 2)], "league string, season int, player string, row_index int")
    b = spark.createDataFrame([("L", 2019, "ana", "p1"), ("L", 2019, "ana", "p2")], "league string, season int, player string, player_additional string")
    assert link(a, b).count() == 4
    with pytest.raises(AmbiguousKeyError, match="'ana'"):
        link(a, b, require_unique_keys=True)
    assert link(a.where("row_index = 1"), b.where("player_additional = 'p1'"), require_unique_keys=True).count() == 1


def test_link_quality_and_lost_players(spark):
    from panelkit.operators.link import link
    from panelkit.plans.linking import link_quality

    # Made-up players: "bo" is linked in 2019 and renamed by the league in 2020; "ana" has a namesake.
    a = spark.createDataFrame(
        [("L", 2019, "ana", 1), ("L", 2019, "ana", 2), ("L", 2019, "bo", 3), ("L", 2020, "bob", 1), ("M", 2020, "x", 1)],
        "league string, season int, player string, row_index int")
    b = spark.createDataFrame(
        [("L", 2019, "ana", "p1"), ("L", 2019, "bo", "p2"), ("L", 2020, "bo", "p2"), ("L", 2020, None, "p1"), ("L", 2020, "new", "p9")],
        "league string, season int, player string, player_additional string")
    got = {(r.league, r.season): tuple(r)[2:] for r in link_quality(link(a, b), a, b).collect()}
    assert got == {("L", 2019): (3, 3, 1.0, 2, 0), ("L", 2020): (1, 0, 0.0, 0, 2), ("M", 2020): (1, 0, 0.0, 0, 0)}


def test_repaired_links(spark):
    from panelkit.plans.linking import repaired_links

    # Made-up spellings; two players called "cy" make that key ambiguous.
    a = [("L", 2019, n, i, 5.0) for i, n in enumerate(["ole bo", "ana vale", "cy", "cy ii", None, "jr.", " iii"])]
    b = [("L", 2019, n, f"p{i}", 6.0) for i, n in enumerate(["øle\u00a0bo jr.", "ana vale iii", "cy", None, "", "jr. ii"])]
    a = spark.createDataFrame(a, "league string, season int, player string, row_index int, gp double")
    b = spark.createDataFrame(b, "league string, season int, player string, player_additional string, g double")
    got = {(r.row_index, r.player_additional) for r in repaired_links(a, b).collect()}
    assert got == {(0, "p0"), (1, "p1"), (5, "p5")}
