import datetime as dt

from pyspark.sql import functions as F

from panelkit.plans.label_history import versions, win_shares_history
from panelkit.plans.provider import clean_advanced
from panelkit.sources.tables import advanced_lines


def test_versions_of_a_player(spark, sf001):
    """Made-up exports of one season: a change, a return after an absence, and a file with only headers."""
    schema = advanced_lines(spark, sf001).schema

    def line(day, name, player, g, ws, rk="1", tm="AAA"):
        values = {"league": "L", "season": "2020-21", "exported_at": dt.datetime(2021, 1, day), "source_file": name, "rk": rk,
                  "tm": tm, "player_additional": player, "g": g, "mp": "10", "ws": ws}
        return tuple(values.get(name) for name in schema.names)

    lines = [
        line(1, "a", "x", "5", "1.0"), line(1, "a", "x", "5", "1.0"), line(1, "A", "x", "4", "9"),
        line(2, "b", "x", "5", "1"), line(2, "b", "y", None, None),
        line(3, "c", "x", "6", "1", tm="TOT"), line(3, "c", "x", "2", "0.5"), line(3, "c", "y", None, None),
        line(4, "d", "Player-additional", "G", "WS", rk="Rk"),
        line(5, "e", "x", "6", "1"),
    ]
    got = versions(spark.createDataFrame(lines, schema)).orderBy("player_additional", "valid_from").collect()
    day = [(r.player_additional, r.valid_from.day, r.valid_to and r.valid_to.day, r.n_exports, r.g, r.ws) for r in got]
    assert day == [("x", 1, 3, 2, 5.0, 1.0), ("x", 3, 4, 1, 6.0, 1.0), ("x", 5, None, 1, 6.0, 1.0), ("y", 2, 4, 2, None, None)]
    assert {r.season for r in got} == {2020}


def test_any_past_day_can_be_rebuilt(spark, sf001):
    lines = advanced_lines(spark, sf001)
    history = win_shares_history(spark, sf001).cache()
    columns = ["league", "season", "player_additional", "g", "mp", "ws"]
    days = [r[0] for r in lines.select("exported_at").distinct().orderBy("exported_at").collect()]
    for day in (days[len(days) // 2], days[-1]):
        then = history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
        known = clean_advanced(lines.where(F.col("exported_at") <= day)).select(*columns)
        assert known.count() == then.count() > 0
        assert known.exceptAll(then.select(*columns)).isEmpty()
