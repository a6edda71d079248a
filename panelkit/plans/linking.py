"""Reports on how well the two providers link on the name key.

All of them work from per-key row counts or from anti and semi joins, so a
name shared by many rows is counted, never expanded into its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.numbers import is_whole_number, round_half_up
from panelkit.functions.text import name_key
from panelkit.operators.lineage import written
from panelkit.operators.link import LINK_KEYS, key_counts, link, unambiguous_pairs
from panelkit.plans.league import cleaned_league
from panelkit.plans.provider import cleaned_advanced
from panelkit.sources.tables import advanced_lines, league_lines


def cleaned_sources(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both cleaned sources; the reports need none of the provider's per-game values."""
    return cleaned_league(spark, tables_dir), cleaned_advanced(spark, tables_dir)


def coverage(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per league-season row counts, linked pairs and unmatched rows on each side."""
    ka = a.groupBy(*LINK_KEYS).agg(F.count(F.lit(1)).alias("na"))
    kb = b.groupBy(*LINK_KEYS).agg(F.count(F.lit(1)).alias("nb"))
    # Null keys form their own group on each side and never pair.
    keyed = ka.join(kb, (ka.league == kb.league) & (ka.season == kb.season) & (ka.player == kb.player), "full")
    keyed = keyed.select(
        F.coalesce(ka.league, kb.league).alias("league"),
        F.coalesce(ka.season, kb.season).alias("season"),
        F.coalesce(ka.player, kb.player).alias("player"),
        F.coalesce("na", F.lit(0)).alias("na"),
        F.coalesce("nb", F.lit(0)).alias("nb"),
    )
    return keyed.groupBy("league", "season").agg(
        F.sum("na").cast("long").alias("n_league"),
        F.sum("nb").cast("long").alias("n_provider"),
        F.sum(F.col("na") * F.col("nb")).cast("long").alias("n_pairs"),
        F.sum(F.when(F.col("nb") == 0, F.col("na")).otherwise(0)).cast("long").alias("n_league_unmatched"),
        F.sum(F.when(F.col("na") == 0, F.col("nb")).otherwise(0)).cast("long").alias("n_provider_unmatched"),
        F.count(
            F.when(F.col("player").isNotNull() & ((F.col("na") > 1) | (F.col("nb") > 1)), F.lit(1))
        ).cast("long").alias("n_ambiguous_keys"),
    )


def provider_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage(*cleaned_sources(spark, tables_dir))


def unmatched_league_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League rows with no provider row of equal league, season and key (null keys included)."""
    a, b = cleaned_sources(spark, tables_dir)
    return link(a, b.select(*LINK_KEYS).distinct(), "left_anti").select(
        "league", "season", "row_index", "player", "team", "gp"
    )


def unmatched_provider_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider rows with no league row of equal league, season and key (null keys included)."""
    a, b = cleaned_sources(spark, tables_dir)
    return link(b, a.select(*LINK_KEYS).distinct(), "left_anti").select(
        "league", "season", "player_additional", "player", "tm", "g"
    )


def namesakes(a: DataFrame, b: DataFrame) -> DataFrame:
    """Keys held by several rows on either side, with the pairs a name link makes."""
    counts = key_counts(a, "n_league_rows").join(key_counts(b, "n_provider_rows"), LINK_KEYS, "full")
    counts = counts.fillna(0, subset=["n_league_rows", "n_provider_rows"])
    return counts.where((F.col("n_league_rows") > 1) | (F.col("n_provider_rows") > 1)).select(
        *LINK_KEYS,
        F.col("n_league_rows").cast("long"),
        F.col("n_provider_rows").cast("long"),
        (F.col("n_league_rows") * F.col("n_provider_rows")).cast("long").alias("n_pairs"),
    )


def namesake_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return namesakes(*cleaned_sources(spark, tables_dir))


# Measures reported by both providers: field, league column, provider column, provider scale.
SHARED_MEASURES = [
    ("age", "age", "age", 1.0),
    ("ast_pct", "ast_pct", "ast_pct", 1.0),
    ("usg_pct", "usg_pct", "usg_pct", 1.0),
    ("ts_pct", "ts_pct", "ts_pct", 100.0),
]


def disagreement(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per shared measure: pairs compared, pairs equal at one decimal, mean absolute difference."""
    pa = a.select(*LINK_KEYS, *[F.col(lc).alias(f"a_{f}") for f, lc, _, _ in SHARED_MEASURES])
    pb = b.select(*LINK_KEYS, *[(F.col(bc) * s).alias(f"b_{f}") for f, _, bc, s in SHARED_MEASURES])
    pairs = unambiguous_pairs(pa, pb)
    aggs = []
    for f, _, _, _ in SHARED_MEASURES:
        x, y = F.col(f"a_{f}"), F.col(f"b_{f}")
        both = x.isNotNull() & y.isNotNull()
        aggs += [
            F.count(F.when(both, F.lit(1))).alias(f"{f}__n"),
            F.count(F.when(both & (round_half_up(x, 1) == round_half_up(y, 1)), F.lit(1))).alias(f"{f}__eq"),
            F.avg(F.when(both, F.abs(x - y))).alias(f"{f}__mad"),
        ]
    wide = pairs.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__n`, `{f}__eq`, `{f}__mad`" for f, _, _, _ in SHARED_MEASURES)
    return wide.selectExpr(
        f"stack({len(SHARED_MEASURES)}, {stack}) AS (field, n_compared, n_equal, mean_abs_diff)"
    ).select("field", F.col("n_compared").cast("long"), F.col("n_equal").cast("long"), "mean_abs_diff")


def cross_provider_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disagreement(*cleaned_sources(spark, tables_dir))


def crosswalk(a: DataFrame, b: DataFrame) -> DataFrame:
    """How often each league team code appears with each provider team code."""
    pa = a.select(*LINK_KEYS, F.col("team").alias("league_team"))
    pb = b.where(F.col("tm") != "TOT").select(*LINK_KEYS, F.lower("tm").alias("provider_team"))
    pairs = unambiguous_pairs(pa, pb).where(
        F.col("league_team").isNotNull() & F.col("provider_team").isNotNull()
    )
    return pairs.groupBy("league", "league_team", "provider_team").agg(
        F.count(F.lit(1)).cast("long").alias("n_pairs")
    )


def team_code_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosswalk(*cleaned_sources(spark, tables_dir))


def name_keys(lines: DataFrame, source: str, line_number_col: str) -> DataFrame:
    """Distinct raw spellings of non-header lines with their key and line count."""
    counted = (
        lines.where(is_whole_number(line_number_col) & F.col("player").isNotNull())
        .groupBy(F.col("player").alias("raw_name"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_lines"))
    )
    return counted.select(F.lit(source).alias("source"), "raw_name", name_key("raw_name").alias("name_key"), "n_lines")


def normalized_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_keys(league_lines(spark, tables_dir), "league", "row_index").unionByName(
        name_keys(advanced_lines(spark, tables_dir), "provider", "rk")
    )


def link_quality(pairs: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    """Per league and season: how many league rows are linked, and which provider players lost their link.

    ``pairs`` are the linked rows of ``a`` and ``b`` with ``row_index`` and ``player_additional``. A
    player is lost in a season without a partner after one with a partner in the same league.
    """
    linked = pairs.groupBy("league", "season").agg(
        F.countDistinct("row_index").alias("n_linked"), F.countDistinct("player_additional").alias("n_ids")
    )
    since = pairs.groupBy("league", "player_additional").agg(F.min("season").alias("_since"))
    alone = link(b, a.select(*LINK_KEYS).distinct(), "left_anti").join(since, ["league", "player_additional"])
    lost = alone.where("_since < season").groupBy("league", "season").agg(F.count(F.lit(1)).alias("n_lost"))
    rows = a.groupBy("league", "season").agg(F.count(F.lit(1)).alias("n_league"))
    joined = rows.join(linked, ["league", "season"], "left").join(lost, ["league", "season"], "left")
    return joined.fillna(0).select(
        "league", "season", "n_league", "n_linked", (F.col("n_linked") / F.col("n_league")).alias("linked_share"), "n_ids", "n_lost"
    )


def link_quality_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of linked league rows per season; the linked pairs are written next to it."""
    a, b = cleaned_sources(spark, tables_dir)
    a, b = a.select(*LINK_KEYS, "row_index"), b.select(*LINK_KEYS, "player_additional")
    return link_quality(written(link(a, b), "linked_pairs"), a, b)


def loose_key(key: Column) -> Column:
    """A name key without the spelling differences that keep the providers apart, null if nothing is left.

    No-break spaces count as spaces, ø, đ, ł and ß as o, d, l and ss, and one final jr., ii or iii goes.
    """
    plain = F.trim(F.replace(F.translate(key, "\u00a0øđł", " odl"), F.lit("ß"), F.lit("ss")))
    return F.nullif(F.regexp_replace(plain, r" (jr\.|ii|iii)$", ""), F.lit(""))


def repaired_links(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs of unmatched rows whose loose key no other unmatched row of their league and season holds."""
    a = a.select("league", "season", loose_key(F.col("player")).alias("player"), F.col("player").alias("league_player"), "row_index", "gp")
    b = b.select("league", "season", loose_key(F.col("player")).alias("player"), F.col("player").alias("provider_player"), "player_additional", "g")
    return unambiguous_pairs(a, b).select(
        "league", "season", "row_index", "player_additional", "league_player", "provider_player", "gp", "g"
    )


def repair_name_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that fail only because the providers spell a name differently, written as a table."""
    links = repaired_links(unmatched_league_players(spark, tables_dir), unmatched_provider_players(spark, tables_dir))
    return written(links, "repaired_links")
