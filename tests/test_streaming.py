import datetime as dt
import os
import tempfile

import compare
from pyspark.sql import functions as F

from panelkit.operators import dedup
from panelkit.plans.provider import clean_provider
from panelkit.sources.schemas import LEAGUE_LINE_COLUMNS, LEAGUE_LINE_SCHEMA
from panelkit.sources.tables import advanced_lines, pergame_lines
from panelkit.streaming.ingest import LeagueIngest, ProviderIngest, read_line_stream

T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)


def lines(spark, specs):
    # Invented export lines: (file, export time, league, line number, player, games).
    rows = []
    for file, at, league, idx, player, gp in specs:
        base = {c: None for c in LEAGUE_LINE_COLUMNS}
        base.update(source_file=file, exported_at=at, league=league, season="2023-24", row_index=idx,
                    player=player, team="t", gp=gp, w="1", l="1")
        rows.append(tuple(base[c] for c in LEAGUE_LINE_COLUMNS))
    return spark.createDataFrame(rows, LEAGUE_LINE_SCHEMA)


def stored(store):
    return sorted((r.league, r.source_file, r.row_index) for r in store.lines().collect())


def new_root():
    return tempfile.mkdtemp(prefix="panelkit-store-")


def test_keep_distinct_drops_equal_rows_only(spark, monkeypatch):
    rows = [("a", "1", "x"), ("a", "1", "x"), ("a", "1", "y"), ("a", None, "x"), (None, "a", "x"), (None, None, None), (None, None, None), ("b", "1", "x")]
    df = spark.createDataFrame(rows, "file string, line string, player string")
    distinct = dedup.keep_distinct(df, ["file", "line"])
    assert sorted(map(str, distinct.collect())) == sorted(map(str, df.distinct().collect()))
    plan = distinct._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") < plan.index("Aggregate")  # rows with keys of their own are not grouped
    monkeypatch.setattr(dedup, "BROADCAST_ROWS", 1)
    assert sorted(map(str, dedup.keep_distinct(df, ["file", "line"]).collect())) == sorted(map(str, df.distinct().collect()))


def test_newest_file_wins_in_any_order_even_without_lines(spark):
    job = LeagueIngest(spark, new_root())
    assert job.table().count() == 0
    job.store.apply(lines(spark, [("a2", T2, "A", "1", "New", "5"), ("b1", T1, "B", "1", "Gone", "5")]), 0)
    job.store.apply(lines(spark, [("a1", T1, "A", "1", "Late", "5"), ("b2", T2, "B", "INDEX", "PLAYER", "GP")]), 1)
    assert [(r.league, r.player) for r in job.table().collect()] == [("A", "new")]


def test_league_stream_restart(spark):
    root = tempfile.mkdtemp(prefix="panelkit-stream-")
    inbox, checkpoint = os.path.join(root, "inbox"), os.path.join(root, "checkpoint")
    job = LeagueIngest(spark, os.path.join(root, "store"))
    first = lines(spark, [("a1", T1, "A", "1", "Old One", "5"), ("a1", T1, "A", "2", "Old Two", "6")])
    second = lines(spark, [("a2", T2, "A", "1", "New One", "7"), ("a1", T1, "A", "3", "Late", "8")])
    first.coalesce(1).write.parquet(os.path.join(inbox, "part=1"))
    job.start(read_line_stream(spark, os.path.join(inbox, "*"), LEAGUE_LINE_SCHEMA, 1), checkpoint).awaitTermination()
    assert sorted(r.player for r in job.table().collect()) == ["old one", "old two"]
    second.coalesce(1).write.parquet(os.path.join(inbox, "part=2"))
    job.start(read_line_stream(spark, os.path.join(inbox, "*"), LEAGUE_LINE_SCHEMA, 1), checkpoint).awaitTermination()
    table = job.table().collect()
    assert [(r.row_index, r.player, r.gp) for r in table] == [(1, "new one", 7.0)]


def test_provider_stream_equals_batch_cleaning(spark, sf001):
    advanced, pergame = advanced_lines(spark, sf001), pergame_lines(spark, sf001)
    root = tempfile.mkdtemp(prefix="panelkit-stream-")
    job = ProviderIngest(spark, f"{root}/store")
    half = F.crc32(F.col("source_file").cast("binary")) % 2 == 0

    def arrive(adv, pg):
        adv.write.mode("append").parquet(f"{root}/advanced")
        pg.write.mode("append").parquet(f"{root}/pergame")
        streams = (read_line_stream(spark, f"{root}/{k}", df.schema) for k, df in (("advanced", adv), ("pergame", pg)))
        job.start(*streams, f"{root}/checkpoint").awaitTermination()

    arrive(advanced.limit(0), pergame.where(half))
    assert job.table().count() == 0
    arrive(advanced.where(half), pergame.where(~half))
    arrive(advanced.where(~half), pergame.limit(0))
    got, expected = (df.toPandas() for df in (job.table(), clean_provider(advanced, pergame)))
    compare.assert_same_rows(got, expected, ["league", "season", "player_additional"])
