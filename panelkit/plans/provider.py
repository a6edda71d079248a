"""Cleaning of the provider's advanced and per-game export lines (provider B).

The provider lists a player who changed teams once per team plus a season
total line (``TOT``), all sharing one provider id. ``clean_provider`` keeps
one advanced line per league, season and id (most games, then the total
line, then the smallest team code), attaches the per-game scoring of the
line chosen the same way from the per-game table, and derives the
frontcourt flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.numbers import parse_decimal
from panelkit.functions.text import contains_any, name_key
from panelkit.operators.dedup import keep_first
from panelkit.operators.snapshots import current_files, current_lines, drop_header_lines, in_seasons, season_start_year
from panelkit.plans.league import read_partitioned, write_partitioned
from panelkit.sources.schemas import ADVANCED_MEASURES, PERGAME_CARRIED
from panelkit.sources.tables import advanced_lines, pergame_lines
from panelkit.sources.workspace import work_dir

PLAYER_KEYS = ["league", "season", "player_additional"]

# Output columns of the cleaned provider table, in order.
CLEAN_PROVIDER_COLUMNS = (
    ["league", "season", "player_additional", "exported_at", "player", "pos", "tm"]
    + ADVANCED_MEASURES
    + PERGAME_CARRIED
    + ["is_frontcourt"]
)

# Position tokens that make a player a frontcourt player.
FRONTCOURT_TOKENS = ["SF", "PF", "C"]


def stint_preference() -> list[Column]:
    """Most games first (null least), then the season-total line, then the smallest team code."""
    return [
        F.col("g").desc_nulls_last(),
        F.when(F.col("tm") == "TOT", 0).otherwise(1),
        F.col("tm").asc_nulls_last(),
        F.col("rk").asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
    ]


def current_provider_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Raw lines of each league-season's current file, header lines removed."""
    return drop_header_lines(current_lines(lines, files=files), "rk")


def type_provider_lines(lines: DataFrame, measures: list[str], season_text: bool = True) -> DataFrame:
    """``measures`` as doubles and, while it is still text, season as its start year."""
    typed = {m: parse_decimal(m) for m in measures}
    if season_text:
        typed["season"] = season_start_year("season")
    return lines.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in lines.columns])


def one_line_per_player(typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return keep_first(typed, [*PLAYER_KEYS, *keep], stint_preference())


def attach_pergame(advanced: DataFrame, pergame: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Advanced rows (one per id) plus the chosen per-game line's scoring; null when none."""
    return advanced.join(pergame, [*PLAYER_KEYS, *keep], "left")


def type_advanced(body: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per league, season, provider id and ``keep`` columns from advanced lines without headers.

    Only games (the preference key) is parsed before the per-id choice; the
    other measures are parsed after it, on one line per id.
    """
    adv = one_line_per_player(type_provider_lines(body, ["g"]), keep)
    adv = type_provider_lines(adv, [m for m in ADVANCED_MEASURES if m != "g"], season_text=False)
    return adv.withColumns(
        {"player": name_key("player"), "is_frontcourt": contains_any("pos", FRONTCOURT_TOKENS)}
    ).select(*[c for c in CLEAN_PROVIDER_COLUMNS if c not in PERGAME_CARRIED], *keep)


def type_pergame(body: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The scoring of one line per league, season, provider id and ``keep`` columns of per-game lines without headers."""
    pg = one_line_per_player(type_provider_lines(body.where(F.col("player_additional").isNotNull()), ["g"]), keep)
    return type_provider_lines(pg, PERGAME_CARRIED, season_text=False).select(*PLAYER_KEYS, *keep, *PERGAME_CARRIED)


def clean_advanced(advanced_raw: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """One row per league, season and provider id from the current advanced lines."""
    return type_advanced(current_provider_lines(advanced_raw, files))


def clean_provider(
    advanced_raw: DataFrame,
    pergame_raw: DataFrame,
    advanced_files: DataFrame | None = None,
    pergame_files: DataFrame | None = None,
) -> DataFrame:
    """The cleaned advanced rows with the scoring of each id's chosen per-game line.

    Jobs over large tables pass the files of ``current_files`` for both.
    """
    pg = type_pergame(current_provider_lines(pergame_raw, pergame_files))
    return attach_pergame(clean_advanced(advanced_raw, advanced_files), pg).select(*CLEAN_PROVIDER_COLUMNS)


def cleaned_advanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned advanced rows without per-game scoring."""
    lines = advanced_lines(spark, tables_dir)
    return clean_advanced(lines, current_files(lines))


def cleaned_provider(spark: SparkSession, tables_dir: str, seasons=None) -> DataFrame:
    """The cleaned provider table of ``seasons`` (all when None)."""
    lines = [in_seasons(read(spark, tables_dir), seasons) for read in (advanced_lines, pergame_lines)]
    return clean_provider(*lines, *map(current_files, lines))


def clean_provider_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean both provider tables, write the result partitioned by season and return it."""
    path = work_dir(spark, "clean_provider_stats", tables_dir)
    write_partitioned(cleaned_provider(spark, tables_dir), path)
    return read_partitioned(spark, path, CLEAN_PROVIDER_COLUMNS)
