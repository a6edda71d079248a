"""How the award race of a running season developed from export to export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.lineage import written, written_side
from panelkit.operators.models import RIDGE, LinearFit
from panelkit.operators.nearest import nearest_in_time
from panelkit.operators.snapshots import drop_header_lines, export_files, in_seasons
from panelkit.plans.features import linked_features
from panelkit.plans.league import type_league_lines
from panelkit.plans.modelling import TEST_SEASON, TRAIN_SEASONS, feature_rows, fit_on
from panelkit.plans.provider import attach_pergame, type_advanced, type_pergame
from panelkit.sources.tables import advanced_lines, league_lines, pergame_lines

GROUP = ["league", "season"]
PROVIDER_FILES = ["advanced_file", "pergame_file"]


def exports_with_provider(league: DataFrame, advanced: DataFrame, pergame: DataFrame) -> DataFrame:
    """Each league export file with the provider's advanced and per-game files exported nearest to it.

    Files of both providers belong together by league and by the year in which the season starts.
    """
    year = F.substring("season", 1, 4)
    league, advanced, pergame = (export_files(x.withColumn("season", year)) for x in (league, advanced, pergame))
    found = nearest_in_time(league, advanced, GROUP, "exported_at", "source_file", "advanced_file")
    return nearest_in_time(found, pergame, GROUP, "exported_at", "source_file", "pergame_file")


def _of_files(lines: DataFrame, files: DataFrame, file_col: str, line_number: str) -> DataFrame:
    """The ``lines`` of the given files without headers, with their file as ``file_col``."""
    wanted = written_side(files.select(F.col(file_col).alias("source_file")).dropna().distinct(), file_col)
    body = drop_header_lines(lines.join(wanted, "source_file", "left_semi"), line_number)
    return body.withColumn(file_col, F.col("source_file"))


def rows_by_export(league: DataFrame, advanced: DataFrame, pergame: DataFrame) -> DataFrame:
    """Feature rows as they stood at each league export, with its ``source_file`` and ``exported_at``.

    Superseded files count too. Each provider file is cleaned once, however many league files are nearest to it.
    """
    files = written(exports_with_provider(league, advanced, pergame), "exports_with_provider")
    lines = drop_header_lines(league, "row_index").dropDuplicates()
    cleaned = type_league_lines(lines, keep=["source_file"]).join(
        written_side(files.select("league", "source_file", *PROVIDER_FILES), "provider_files"), ["league", "source_file"]
    )
    used = written_side(files.select("league", *PROVIDER_FILES).dropna().distinct(), "used_files")
    rows = type_advanced(_of_files(advanced, files, "advanced_file", "rk"), ["advanced_file"])
    scoring = type_pergame(_of_files(pergame, files, "pergame_file", "rk"), ["pergame_file"])
    provider = attach_pergame(rows.join(used, ["league", "advanced_file"]), scoring, ["pergame_file"])
    return linked_features(cleaned, provider, also=PROVIDER_FILES, keep=["source_file", "exported_at"])


def ranked_by_export(rows: DataFrame, fit: LinearFit) -> DataFrame:
    """Everyone's place in the award race at each export, by predicted win shares."""
    order = [F.desc("prediction"), F.asc("player"), F.asc("player_additional"), F.asc("row_index")]
    rank = F.row_number().over(Window.partitionBy("league", "source_file").orderBy(*order))
    return fit.score(rows).select(
        "league", "source_file", "exported_at", rank.alias("rank"), "row_index",
        "player_additional", "player", "team", "gp", "prediction",
    )


def award_race_by_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the running season's players by predicted win shares at each league export."""
    season = [in_seasons(read(spark, tables_dir), [TEST_SEASON]) for read in (league_lines, advanced_lines, pergame_lines)]
    return ranked_by_export(rows_by_export(*season), fit_on(feature_rows(spark, tables_dir, TRAIN_SEASONS), RIDGE))
