"""Linking the two providers on league, season and the normalised name key.

Names are the only shared identifier, so links follow SQL equi-join rules:
null keys never match and namesakes on both sides give every pairing. The
key-count helpers below let jobs measure that ambiguity from per-key
aggregates, without materialising the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_KEYS = ["league", "season", "player"]


class AmbiguousKeyError(ValueError):
    """A link key is held by more than one row on one side."""


def link(
    a: DataFrame, b: DataFrame, how: str = "inner", require_unique_keys: bool = False, also: Sequence[str] = ()
) -> DataFrame:
    """Equi-join on league, season and name key, and on the ``also`` columns if both tables hold several versions of a season.

    With ``require_unique_keys`` the link first checks (one aggregation per
    side) that no non-null key is held by several rows on either side, and
    raises ``AmbiguousKeyError`` instead of multiplying namesakes.
    """
    if require_unique_keys:
        for side, df in (("left", a), ("right", b)):
            repeated = key_counts(df, "n").where("n > 1")
            example = repeated.limit(1).collect()
            if example:
                r = example[0]
                raise AmbiguousKeyError(
                    f"{side} side holds key ({r['league']}, {r['season']}, {r['player']!r}) {r['n']} times"
                )
    return a.join(b, [*LINK_KEYS, *also], how)


def key_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows per non-null link key, as column ``name``."""
    return df.where(F.col("player").isNotNull()).groupBy(*LINK_KEYS).agg(F.count(F.lit(1)).alias(name))


def unambiguous_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs whose key is held by exactly one row on each side.

    Each side is grouped once and only groups of one row go on to the join, so
    a name shared by many rows never fans out into its pairs.
    """

    def single(df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c not in LINK_KEYS]
        grouped = df.where(F.col("player").isNotNull()).groupBy(*LINK_KEYS)
        return grouped.agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in others]).where("_rows = 1").drop("_rows")

    return link(single(a), single(b))
