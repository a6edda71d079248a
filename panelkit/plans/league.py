"""Cleaning of the league's own export lines (provider A).

``clean_league`` turns raw text lines into one typed row per current player
line: superseded snapshots, header lines and repeated lines are dropped, the
21 measures become doubles, the name becomes the linking key, and the win
percentage and winner flag are derived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.numbers import flag_greater, guarded_ratio, parse_decimal
from panelkit.functions.text import name_key
from panelkit.operators.snapshots import current_files, current_lines, drop_header_lines, in_seasons, season_start_year
from panelkit.sources.schemas import LEAGUE_MEASURES
from panelkit.sources.tables import league_lines
from panelkit.sources.workspace import work_dir

# Output columns of the cleaned league table, in order.
CLEAN_LEAGUE_COLUMNS = (
    ["league", "season", "row_index", "exported_at", "player", "team"]
    + ["age", "gp", "w", "l", "win_pct", "winner"]
    + [m for m in LEAGUE_MEASURES if m not in ("age", "gp", "w", "l")]
)


def current_league_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Raw text lines of each league-season's current file, headers and copies removed."""
    return drop_header_lines(current_lines(lines, files=files), "row_index").dropDuplicates()


def type_league_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed projection of raw league lines (no filtering), followed by further columns to ``keep``."""
    measures = {m: parse_decimal(m) for m in LEAGUE_MEASURES}
    typed = lines.select(
        "league",
        season_start_year("season").alias("season"),
        F.trim("row_index").try_cast("int").alias("row_index"),
        "exported_at",
        name_key("player").alias("player"),
        F.lower("team").alias("team"),
        *[col.alias(m) for m, col in measures.items()],
        *keep,
    )
    return typed.withColumns(
        {
            "win_pct": guarded_ratio("w", "gp", 4),
            "winner": flag_greater("w", "l"),
        }
    ).select(*CLEAN_LEAGUE_COLUMNS, *keep)


def clean_league(lines: DataFrame, min_games: float | None = None, files: DataFrame | None = None) -> DataFrame:
    """One typed row per current league line, keyed by league, season and row_index.

    ``min_games`` drops lines with fewer games before the more costly steps. Jobs over large tables pass the
    ``files`` of ``current_files``.
    """
    current = current_lines(lines, files=files)
    if min_games is not None:
        current = current.where(parse_decimal("gp") >= min_games)
    return type_league_lines(drop_header_lines(current, "row_index").dropDuplicates())


def cleaned_league(spark: SparkSession, tables_dir: str, seasons=None, min_games: float | None = None) -> DataFrame:
    """The cleaned league table of ``seasons`` (all when None)."""
    lines = in_seasons(league_lines(spark, tables_dir), seasons)
    return clean_league(lines, min_games, current_files(lines))


def write_partitioned(df: DataFrame, path: str, partition_col: str = "season") -> None:
    """Write a cleaned table as Parquet partitioned by season, replacing earlier output."""
    df.write.mode("overwrite").partitionBy(partition_col).parquet(path)


def read_partitioned(spark: SparkSession, path: str, columns: list[str], partition_col: str = "season") -> DataFrame:
    df = spark.read.parquet(path)
    return df.withColumn(partition_col, F.col(partition_col).cast("int")).select(*columns)


def clean_league_stats(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clean the league table, write it partitioned by season and return what was written.

    A later run replaces the output of an earlier one. Without ``output`` the
    table lies in the work area, in one place for each ``tables_dir``.
    """
    output = output or work_dir(spark, "clean_league_stats", tables_dir)
    write_partitioned(cleaned_league(spark, tables_dir), output)
    return read_partitioned(spark, output, CLEAN_LEAGUE_COLUMNS)


def fill_missing(cleaned: DataFrame, value: float = 0.0) -> DataFrame:
    """Replace null measures (and win_pct) with ``value``; text, keys and flags stay."""
    return cleaned.fillna(value, subset=LEAGUE_MEASURES + ["win_pct"])


def fill_missing_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_missing(cleaned_league(spark, tables_dir))


def season_range(lines: DataFrame, first: int, last: int) -> DataFrame:
    """Current raw lines of seasons ``first``..``last`` (start years), with ``period``.

    The season test is applied before the snapshot selection; because the
    selection is per league-season it keeps the same lines, and the scan and
    the file list shrink to the requested seasons.
    """
    wanted = in_seasons(lines, range(first, last + 1))
    return current_league_lines(wanted, current_files(wanted)).withColumn("period", season_start_year("season"))


def season_range_scan(spark: SparkSession, tables_dir: str, first: int = 2019, last: int = 2022) -> DataFrame:
    return season_range(league_lines(spark, tables_dir), first, last)
