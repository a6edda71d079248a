import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

import compare
from panelkit.plans.league import clean_league
from panelkit.plans.league_table import LeagueTable
from panelkit.sources.tables import league_lines

KEY = ["league", "season", "row_index"]


def fresh():
    return os.path.join(tempfile.mkdtemp(prefix="panelkit-test-"), "table")


def parts(root):
    return {folder: set(os.listdir(f"{root}/{folder}")) for folder in ("rows", "exports")}


def test_merges_equal_cleaning_everything(spark, sf001):
    lines = league_lines(spark, sf001)
    cutoff = F.lit(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    old, new = lines.where(F.col("exported_at") < cutoff), lines.where(F.col("exported_at") >= cutoff)
    root, exp = fresh(), clean_league(lines).toPandas()
    table = LeagueTable(spark, root)
    assert table.read().count() == 0
    table.merge(old)
    table.merge(new)
    compare.assert_same_rows(table.read().toPandas(), exp, KEY)
    before = parts(root)
    for again in (new, old):  # already held, or superseded
        LeagueTable(spark, root).merge(again)
    assert parts(root) == before
    folded = table.fold(fresh())
    compare.assert_same_rows(folded.read().toPandas(), exp, KEY)
    folded.merge(lines)
    compare.assert_same_rows(folded.read().toPandas(), exp, KEY)


def test_a_merge_writes_only_its_own_seasons(spark, sf001):
    lines = league_lines(spark, sf001)
    root = fresh()
    table = LeagueTable(spark, root)
    table.merge(lines)
    before = parts(root)["rows"]
    newer = lines.where("league = 'PRO' AND season = '2022-23'").withColumn("exported_at", F.lit(dt.datetime(2030, 1, 1)))
    table.merge(newer)
    (added,) = parts(root)["rows"] - before
    assert {(r.league, r.season) for r in spark.read.parquet(f"{root}/rows/{added}").collect()} == {("PRO", 2022)}


def test_a_file_with_only_header_lines_empties_its_season(spark, sf001):
    lines = league_lines(spark, sf001)
    newest = lines.where("league = 'PRO' AND season = '2022-23'").limit(1)
    # A made-up later export that holds nothing but a repeated header line, and one with a malformed season.
    header = newest.withColumns(
        {"row_index": F.lit("INDEX"), "source_file": F.lit("zz"), "exported_at": F.lit(dt.datetime(2030, 1, 1))}
    )
    table = LeagueTable(spark, fresh())
    table.merge(lines)
    before = table.read()
    table.merge(header.union(header.withColumn("season", F.lit("n/a"))))
    assert table.read().where("league = 'PRO' AND season = 2022").count() == 0
    assert table.read().count() == before.where("NOT (league = 'PRO' AND season = 2022)").count()


def test_an_interrupted_merge_changes_nothing(spark, sf001):
    root = fresh()
    table = LeagueTable(spark, root)
    # Rows whose exports were never listed, as a merge leaves them that stopped half-way.
    clean_league(league_lines(spark, sf001)).write.parquet(f"{root}/rows/part=unlisted")
    assert table.read().count() == 0
