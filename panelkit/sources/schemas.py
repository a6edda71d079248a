"""Declared schemas of the raw export tables.

Every stats cell is text, exactly as the export files had it; only
``exported_at`` is a timestamp. Reading with a declared schema keeps the
scan from inferring types and lets Spark prune columns at the file level.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 measures of the league's own table, in file order.
LEAGUE_MEASURES = [
    "age", "gp", "w", "l", "min", "offrtg", "defrtg", "netrtg", "ast_pct", "ast_to",
    "ast_ratio", "oreb_pct", "dreb_pct", "reb_pct", "to_ratio", "efg_pct", "ts_pct",
    "usg_pct", "pace", "pie", "poss",
]

# The 23 measures of the provider's advanced table, in file order (tm sits after age in the file).
ADVANCED_MEASURES = [
    "age", "g", "mp", "per", "ts_pct", "three_par", "ftr", "orb_pct", "drb_pct", "trb_pct",
    "ast_pct", "stl_pct", "blk_pct", "tov_pct", "usg_pct", "ows", "dws", "ws", "ws_48",
    "obpm", "dbpm", "bpm", "vorp",
]

# The provider's per-game stats columns, in file order.
PERGAME_MEASURES = [
    "age", "g", "gs", "mp", "fg", "fga", "fg_pct", "tov", "pf", "pts", "ast", "trb", "stl", "blk",
]

# Per-game measures carried onto the cleaned provider row.
PERGAME_CARRIED = ["pts", "ast", "trb", "stl", "blk"]

FILE_COLUMNS = ["source_file", "exported_at", "league", "season"]

LEAGUE_LINE_COLUMNS = FILE_COLUMNS + ["row_index", "player", "team"] + LEAGUE_MEASURES
ADVANCED_LINE_COLUMNS = (
    FILE_COLUMNS
    + ["rk", "player", "pos", "age", "tm"]
    + [m for m in ADVANCED_MEASURES if m != "age"]
    + ["player_additional"]
)
PERGAME_LINE_COLUMNS = (
    FILE_COLUMNS
    + ["rk", "player", "pos", "age", "tm"]
    + [m for m in PERGAME_MEASURES if m != "age"]
    + ["player_additional"]
)


def text_schema(columns: list[str]) -> T.StructType:
    """All columns nullable text, except ``exported_at`` (timestamp)."""
    return T.StructType(
        [
            T.StructField(c, T.TimestampType() if c == "exported_at" else T.StringType(), True)
            for c in columns
        ]
    )


LEAGUE_LINE_SCHEMA = text_schema(LEAGUE_LINE_COLUMNS)
ADVANCED_LINE_SCHEMA = text_schema(ADVANCED_LINE_COLUMNS)
PERGAME_LINE_SCHEMA = text_schema(PERGAME_LINE_COLUMNS)

# Line-number column of each raw table: a line whose value is not a whole number is a header line.
LINE_NUMBER_COLUMN = {"league_players": "row_index", "ref_advanced": "rk", "ref_pergame": "rk"}

# Columns that identify a line within a file; lines equal on them are copies.
LINE_IDENTITY = {
    "league_players": ["source_file", "row_index"],
    "ref_advanced": ["source_file", "rk", "tm"],
    "ref_pergame": ["source_file", "rk", "tm"],
}
