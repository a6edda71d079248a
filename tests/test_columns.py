import os
import tempfile

import pytest

from panelkit.functions import period_key
from panelkit.operators.columns import cast_all_except, cast_columns, drop_overlap, trim_column_names, trim_string_columns


def test_trim_column_names_and_collision(spark):
    df = spark.createDataFrame([(1, 2)], "` a` int, `b ` int")
    assert trim_column_names(df).columns == ["a", "b"]
    clash = spark.createDataFrame([(1, 2)], "` a` int, `a ` int")
    with pytest.raises(ValueError, match="both become 'a'"):
        trim_column_names(clash)


def test_cast_columns(spark):
    df = spark.createDataFrame([("x", ".512", " 7 "), ("y", "1,234", "-")], "id string, `TS%` string, g string")
    out = cast_all_except(df, ["id"]).collect()
    assert [(r.id, r["TS%"], r.g) for r in out] == [("x", 0.512, 7.0), ("y", None, None)]
    as_float = cast_columns(spark.createDataFrame([("0.35",)], "v string"), ["v"], "float").first().v
    assert abs(as_float - 0.35) < 1e-7 and as_float != 0.35


def test_trim_string_columns_keeps_other_spaces(spark):
    df = spark.createDataFrame([("  a b ", 1, "\tc ")], "s string, n int, t string")
    r = trim_string_columns(df).first()
    assert (r.s, r.n, r.t) == ("a b", 1, "\tc ")


def test_drop_overlap_left_wins(spark):
    # Made-up rows.
    left = spark.createDataFrame([("k", 30.0)], "player string, AGE double")
    right = spark.createDataFrame([("k", 31.0, "SF", "BOS")], "player string, Age double, Pos string, Tm string")
    kept = drop_overlap(left, right, ["player"], also_drop=["tm"])
    assert kept.columns == ["player", "Pos"]
    assert left.join(kept, "player").columns == ["player", "AGE", "Pos"]


def test_period_key(spark):
    df = spark.createDataFrame([("ana vale", 2019), (None, 2019)], "name string, season int")
    assert [r.k for r in df.select(period_key("name", "season").alias("k")).collect()] == ["ana vale 19", None]
