"""The linked feature table: league rows paired with provider rows by name key.

Each pair with at least ten games played becomes one modelling row: 38
features (20 from the league, 18 from the provider) and the provider's win
shares as the label. Pairs with a missing or non-finite value are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.features import finite_rows
from panelkit.operators.link import link
from panelkit.plans.league import cleaned_league, read_partitioned, write_partitioned
from panelkit.plans.provider import cleaned_provider
from panelkit.sources.workspace import work_dir

# Features in vector order: the league's 20, then the provider's 18.
LEAGUE_FEATURES = [
    "age", "gp", "win_pct", "min", "offrtg", "defrtg", "netrtg", "ast_pct", "ast_to",
    "ast_ratio", "oreb_pct", "dreb_pct", "reb_pct", "to_ratio", "efg_pct", "ts_pct",
    "usg_pct", "pace", "pie", "poss",
]
PROVIDER_FEATURES = [
    "per", "three_par", "ftr", "orb_pct", "drb_pct", "trb_pct", "stl_pct", "blk_pct",
    "tov_pct", "obpm", "dbpm", "bpm", "vorp", "pts", "ast", "trb", "stl", "blk",
]
FEATURES = LEAGUE_FEATURES + PROVIDER_FEATURES
LABEL_SOURCE = "ws"
MIN_GAMES = 10

ID_COLUMNS = ["league", "season", "row_index", "player_additional", "player", "team", "pos"]
FEATURE_TABLE_COLUMNS = [
    "league", "season", "row_index", "player_additional", "player", "team", "pos", "features", "label",
]


def linked_features(
    league_clean: DataFrame,
    provider_clean: DataFrame,
    min_games: float = MIN_GAMES,
    also: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Identifiers, the 38 scalar feature columns and ``label``, one row per kept pair.

    Pairs agree in the ``also`` columns too; further league columns to ``keep`` come last.
    """
    a = league_clean.where(F.col("gp") >= min_games).select(
        "league", "season", "player", "row_index", "team", *LEAGUE_FEATURES, *also, *keep
    )
    b = provider_clean.select(
        "league", "season", "player", "player_additional", "pos",
        *PROVIDER_FEATURES, F.col(LABEL_SOURCE).alias("label"), *also,
    )
    return finite_rows(link(a, b, also=also), FEATURES).select(*ID_COLUMNS, *FEATURES, "label", *keep)


def linked_features_from_tables(spark: SparkSession, tables_dir: str, seasons=None) -> DataFrame:
    return linked_features(
        cleaned_league(spark, tables_dir, seasons, min_games=MIN_GAMES), cleaned_provider(spark, tables_dir, seasons)
    )


def as_feature_table(rows: DataFrame) -> DataFrame:
    """Pack the scalar features into the ``features`` array column."""
    return rows.select(
        *[c for c in ID_COLUMNS], F.array(*FEATURES).alias("features"), "label"
    ).select(*FEATURE_TABLE_COLUMNS)


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the feature table, write it partitioned by season and return what was written."""
    path = work_dir(spark, "feature_table", tables_dir)
    write_partitioned(as_feature_table(linked_features_from_tables(spark, tables_dir)), path)
    return read_partitioned(spark, path, FEATURE_TABLE_COLUMNS)
