"""A cleaned league table that takes new exports without being rewritten.

Every merge adds one part: the cleaned rows of the league-seasons that have a newer export, and the list
of these exports. The newest listed export of a league-season says which part holds its rows,
so a merge costs what its own lines cost. Superseded rows stay in their parts until the table
is folded into a new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.lineage import written_side
from panelkit.operators.snapshots import newest_files, season_start_year
from panelkit.plans.league import CLEAN_LEAGUE_COLUMNS, clean_league
from panelkit.sources.schemas import LEAGUE_LINE_SCHEMA

EXPORTS = "league string, season int, exported_at timestamp, part string"


def _same_season(a: DataFrame, b: DataFrame) -> Column:
    """Seasons that do not start with a year are null and belong together."""
    return (a["league"] == b["league"]) & a["season"].eqNullSafe(b["season"])


class LeagueTable:
    """The cleaned league table below the folder ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.rows_path, self.exports_path = spark, f"{root}/rows", f"{root}/exports"
        # Empty first parts, so that the table can be read before anything is merged.
        no_rows = clean_league(spark.createDataFrame([], LEAGUE_LINE_SCHEMA))
        no_rows.write.mode("ignore").parquet(f"{self.rows_path}/part=none")
        spark.createDataFrame([], EXPORTS).drop("part").write.mode("ignore").parquet(f"{self.exports_path}/part=none")
        self.rows_schema = no_rows.schema

    def exports(self) -> DataFrame:
        """The current export of each league-season: its time and the part with its rows."""
        listed = self.spark.read.schema(EXPORTS).parquet(self.exports_path)
        newest = F.max(F.struct("exported_at", "part")).alias("newest")
        return listed.groupBy("league", "season").agg(newest).select("league", "season", "newest.*")

    def read(self) -> DataFrame:
        """The cleaned rows of all current exports."""
        schema = self.rows_schema.simpleString()[len("struct<") : -1] + ",part:string"
        rows = self.spark.read.schema(schema.replace(":", " ")).parquet(self.rows_path)
        current = written_side(self.exports(), "current_exports")
        return rows.join(current, _same_season(rows, current) & (rows["part"] == current["part"]), "left_semi").select(
            *CLEAN_LEAGUE_COLUMNS
        )

    def _add(self, exports: DataFrame, rows: DataFrame) -> None:
        """Add a part. It counts once its exports are listed, so an interrupted merge changes nothing."""
        part = f"part={uuid.uuid4().hex}"
        rows.write.parquet(f"{self.rows_path}/{part}")
        exports.select("league", "season", "exported_at").write.parquet(f"{self.exports_path}/{part}")

    def merge(self, lines: DataFrame) -> None:
        """Take in raw export lines by whole league-seasons.

        Where the newest file of a league-season is newer than what the table holds, its cleaned lines replace the
        rows, also if there are none. Merging the same lines again changes nothing.
        """
        newest = newest_files(lines).withColumnRenamed("season", "label").withColumn("season", season_start_year("label"))
        held = self.exports().select("league", "season", F.col("exported_at").alias("held_at"))
        newer = newest.join(held, _same_season(newest, held), "left").where("held_at IS NULL OR exported_at > held_at")
        newer = written_side(newer.select(newest["league"], newest["season"], "label", "source_file", "exported_at"), "newer_exports")
        if newer.isEmpty():
            return
        files = newer.select("league", F.col("label").alias("season"), "source_file")
        self._add(newer, clean_league(lines, files=files))

    def fold(self, root: str) -> LeagueTable:
        """A new table below ``root`` that holds the current rows in one part; this one stays as it is."""
        folded = LeagueTable(self.spark, root)
        folded._add(self.exports(), self.read())
        return folded
