"""Snapshot handling for export lines.

Each export file is a full snapshot of one league-season. The newest file
(greatest ``exported_at``, ties broken by the greatest file name) supersedes
the older ones. Header lines repeated inside the data have a line number
that is not a whole number. Lines delivered twice are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.numbers import is_whole_number
from panelkit.operators.lineage import written_side

SNAPSHOT_KEYS = ("league", "season")


def export_files(lines: DataFrame, group_cols=SNAPSHOT_KEYS) -> DataFrame:
    """One row per group and file, with the file's export time.

    A hash aggregate with map-side combining, so even a file holding a large
    share of all lines collapses to one row per task before the shuffle.
    """
    return lines.groupBy(*group_cols, "source_file").agg(F.max("exported_at").alias("exported_at"))


def newest_files(lines: DataFrame, group_cols=SNAPSHOT_KEYS) -> DataFrame:
    """The current file of each group: newest ``exported_at``, then greatest name."""
    newest = F.max(F.struct("exported_at", "source_file")).alias("newest")
    return (
        export_files(lines, group_cols)
        .groupBy(*group_cols)
        .agg(newest)
        .select(
            *group_cols,
            F.col("newest.source_file").alias("source_file"),
            F.col("newest.exported_at").alias("exported_at"),
        )
    )


def current_files(lines: DataFrame, group_cols=SNAPSHOT_KEYS) -> DataFrame:
    """The written list of current files, one row per group, for ``current_lines``.

    Its size is then known, so superseded lines are dropped where they are read, before any shuffle.
    """
    return written_side(newest_files(lines, group_cols).select(*group_cols, "source_file"), "current_files")


def current_lines(lines: DataFrame, group_cols=SNAPSHOT_KEYS, files: DataFrame | None = None) -> DataFrame:
    """Keep only the lines of each group's current file.

    Without ``files``, the list that ``current_files`` writes, it is part of the plan and no job starts here; Spark
    then shuffles the lines if it expects the list to be large.
    """
    if files is None:
        files = newest_files(lines, group_cols).select(*group_cols, "source_file")
    return lines.join(files, [*group_cols, "source_file"], "left_semi")


def drop_header_lines(lines: DataFrame, line_number_col: str) -> DataFrame:
    """Drop header lines repeated inside the data (line number not a whole number)."""
    return lines.where(is_whole_number(line_number_col))


def season_start_year(c: str = "season"):
    """Season text (``2019-20`` or ``2019``) to its starting year as int."""
    return F.substring(F.col(c), 1, 4).try_cast("int")


def in_seasons(lines: DataFrame, seasons) -> DataFrame:
    """Raw lines of the given season start years (all lines when ``seasons`` is None).

    Snapshots are chosen per league-season, so filtering raw lines by season
    before cleaning gives the same rows for those seasons and less work. The
    bounds compare the season's own text, which lets the Parquet scan skip data.
    """
    if seasons is None:
        return lines
    seasons = sorted(set(seasons))
    bounds = (F.col("season") >= str(seasons[0])) & (F.col("season") < str(seasons[-1] + 1))
    return lines.where(bounds & season_start_year("season").isin(seasons))
