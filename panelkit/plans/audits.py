"""Audits of the raw export tables: deliveries, copies, parse failures, bad lines,
snapshot-to-snapshot changes and stint totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.numbers import is_decimal_numeral, is_whole_number, parse_decimal
from panelkit.operators.dedup import keep_first
from panelkit.operators.lineage import written_side
from panelkit.operators.snapshots import current_files, current_lines, drop_header_lines, season_start_year
from panelkit.plans.league import clean_league, write_partitioned
from panelkit.plans.provider import PLAYER_KEYS, stint_preference, type_provider_lines
from panelkit.sources.schemas import (
    ADVANCED_MEASURES,
    LEAGUE_MEASURES,
    LINE_IDENTITY,
    LINE_NUMBER_COLUMN,
    PERGAME_MEASURES,
)
from panelkit.sources.tables import read_table
from panelkit.sources.workspace import work_dir

RAW_TABLES = ["league_players", "ref_advanced", "ref_pergame"]
STATS_COLUMNS = {
    "league_players": LEAGUE_MEASURES,
    "ref_advanced": ADVANCED_MEASURES,
    "ref_pergame": PERGAME_MEASURES,
}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def file_history(lines: DataFrame, table_name: str) -> DataFrame:
    """Files received per league and season text, and the current one.

    Lines are first reduced to distinct (file, line identity) pairs, which
    collapses repeated deliveries map-side; everything after that works on
    per-file rows.
    """
    ident = [c for c in LINE_IDENTITY[table_name] if c != "source_file"]
    header = ~is_whole_number(LINE_NUMBER_COLUMN[table_name])
    per_line = lines.select(
        "league", "season", "source_file", "exported_at", *ident, header.alias("_header")
    ).dropDuplicates()
    per_file = per_line.groupBy("league", "season", "source_file").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.when(~F.col("_header"), F.lit(1))).alias("_lines"),
    )
    newest = F.max(F.struct("exported_at", "source_file", "_lines")).alias("_cur")
    return per_file.groupBy("league", "season").agg(
        F.count(F.lit(1)).cast("long").alias("n_files"),
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
        newest,
    ).select(
        F.lit(table_name).alias("table_name"),
        "league",
        "season",
        "n_files",
        "first_export",
        "last_export",
        F.col("_cur.source_file").alias("current_file"),
        F.col("_cur._lines").cast("long").alias("n_current_lines"),
    )


def export_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union_all([file_history(read_table(spark, tables_dir, t), t) for t in RAW_TABLES])


def duplicate_lines(lines: DataFrame, table_name: str) -> DataFrame:
    """Per file: lines, distinct lines, repeated lines and embedded header lines.

    Lines equal on the table's line identity are copies, so distinct lines
    are counted on that identity; hot copies collapse in the map-side combine.
    """
    ident = LINE_IDENTITY[table_name]
    header = ~is_whole_number(LINE_NUMBER_COLUMN[table_name])
    per_line = lines.groupBy(*ident).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(header.cast("int")).alias("_header"),
    )
    return per_line.groupBy("source_file").agg(
        F.sum("_copies").cast("long").alias("n_lines"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
        F.sum(F.col("_copies") * F.col("_header")).cast("long").alias("n_header"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "source_file",
        "n_lines",
        "n_distinct",
        (F.col("n_lines") - F.col("n_distinct")).alias("n_repeated"),
        "n_header",
    )


def duplicate_lines_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union_all([duplicate_lines(read_table(spark, tables_dir, t), t) for t in RAW_TABLES])


def parse_failures(lines: DataFrame, table_name: str) -> DataFrame:
    """Null and unparseable cells per stats column over all non-header lines.

    One wide aggregation (three counters per column) yields a single row per
    table, which is then turned into one row per column.
    """
    cols = STATS_COLUMNS[table_name]
    body = lines.where(is_whole_number(LINE_NUMBER_COLUMN[table_name]))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        aggs += [
            F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__null"),
            F.count(F.when(F.col(c).isNotNull() & ~is_decimal_numeral(c), F.lit(1))).alias(f"{c}__bad"),
        ]
    wide = body.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__null`, `{c}__bad`" for c in cols)
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(cols)}, {stack}) AS (column_name, n_null, n_bad)",
        "_n AS n_lines",
    ).select(
        "table_name", "column_name", F.col("n_lines").cast("long"),
        F.col("n_null").cast("long"), F.col("n_bad").cast("long"),
    )


def validate_raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union_all([parse_failures(read_table(spark, tables_dir, t), t) for t in RAW_TABLES])


def bad_line_reason(lines: DataFrame):
    """First failing rule of a league line, or null for a good line."""
    gp = parse_decimal("gp")
    return (
        F.when(~is_whole_number("row_index"), F.lit("header"))
        .when(F.col("player").isNull() | (F.trim("player") == ""), F.lit("no_name"))
        .when(gp.isNull() | (gp < 0), F.lit("bad_games"))
    )


def split_bad_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(bad, good)``: bad lines once per (source_file, row_index) with a reason; good lines as given."""
    tagged = lines.withColumn("reason", bad_line_reason(lines))
    bad = tagged.where(F.col("reason").isNotNull()).select("source_file", "row_index", "reason").dropDuplicates(
        ["source_file", "row_index"]
    )
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return bad, good


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write league lines that cannot be cleaned to a quarantine table and return it.

    Only the other lines go on to cleaning; their cleaned table is written next
    to the quarantine. Later runs replace both.
    """
    bad, good = split_bad_lines(read_table(spark, tables_dir, "league_players"))
    quarantine = work_dir(spark, "quarantine", tables_dir)
    bad.write.mode("overwrite").parquet(quarantine)
    write_partitioned(clean_league(good, files=current_files(good)), work_dir(spark, "clean_good_lines", tables_dir))
    return spark.read.parquet(quarantine).select("source_file", "row_index", "reason")


def last_two_snapshots(lines: DataFrame) -> DataFrame:
    """Per league-season with two export times: its newest file and the newest older one."""
    files = lines.groupBy("league", "season", "source_file").agg(F.max("exported_at").alias("exported_at"))
    w = Window.partitionBy("league", "season").orderBy(F.col("exported_at").desc(), F.col("source_file").desc())
    ranked = files.withColumn("_r", F.row_number().over(w))
    current = ranked.where("_r = 1").select(
        "league", "season", F.col("source_file").alias("current_file"), F.col("exported_at").alias("_cur_at")
    )
    older = files.join(current, ["league", "season"]).where(F.col("exported_at") < F.col("_cur_at"))
    w2 = Window.partitionBy("league", "season").orderBy(F.col("exported_at").desc(), F.col("source_file").desc())
    previous = older.withColumn("_r", F.row_number().over(w2)).where("_r = 1").select(
        "league", "season", "current_file", F.col("source_file").alias("previous_file")
    )
    return previous


def snapshot_diff(lines: DataFrame) -> DataFrame:
    """Compare each id's chosen line in the newest and the previous snapshot."""
    pairs = last_two_snapshots(lines)
    chosen = pairs.select(
        "league", "season", F.col("current_file").alias("source_file"), F.lit("cur").alias("_side")
    ).unionByName(
        pairs.select("league", "season", F.col("previous_file").alias("source_file"), F.lit("prev").alias("_side"))
    )
    body = drop_header_lines(lines, "rk").join(written_side(chosen, "compared_files"), ["league", "season", "source_file"])
    one = keep_first(type_provider_lines(body, ADVANCED_MEASURES), [*PLAYER_KEYS, "_side"], stint_preference())
    cur = one.where("_side = 'cur'").select(
        *PLAYER_KEYS, F.lit(1).alias("_c"), *[F.col(m).alias(f"c_{m}") for m in ADVANCED_MEASURES]
    )
    prev = one.where("_side = 'prev'").select(
        *PLAYER_KEYS, F.lit(1).alias("_p"), *[F.col(m).alias(f"p_{m}") for m in ADVANCED_MEASURES]
    )
    both = cur.join(prev, PLAYER_KEYS, "full")
    in_cur, in_prev = F.col("_c").isNotNull(), F.col("_p").isNotNull()
    differs = F.lit(False)
    for m in ADVANCED_MEASURES:
        differs = differs | ~F.col(f"c_{m}").eqNullSafe(F.col(f"p_{m}"))
    change = (
        F.when(in_cur & ~in_prev, F.lit("added"))
        .when(~in_cur & in_prev, F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    files = pairs.select("league", season_start_year("season").alias("season"), "previous_file", "current_file")
    out = both.withColumn("change", change).where(F.col("change").isNotNull())
    return out.join(files, ["league", "season"]).select(
        "league", "season", "player_additional", "change", "previous_file", "current_file"
    )


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players added, removed or changed between the last two advanced exports of each league-season."""
    return snapshot_diff(read_table(spark, tables_dir, "ref_advanced"))


def stint_totals(lines: DataFrame) -> DataFrame:
    """For ids with a season-total line: its games and minutes against the sum of the other lines.

    One aggregation per id (combined map-side, so an id with very many lines
    costs no hot task): the chosen total line is the one with most games, the
    other lines are the id's totals minus that line.
    """
    body = drop_header_lines(current_lines(lines, files=current_files(lines)), "rk").dropDuplicates()
    typed = type_provider_lines(body, ["g", "mp"])
    is_tot = F.col("tm") == "TOT"
    preference = F.struct(
        F.col("g").isNotNull(), F.coalesce(F.col("g"), F.lit(0.0)),
        F.coalesce(F.col("mp"), F.lit(0.0)), F.col("rk"),
    )
    agg = typed.groupBy(*PLAYER_KEYS).agg(
        F.max_by(F.struct(F.col("g").alias("g"), F.col("mp").alias("mp")), F.when(is_tot, preference)).alias("_tot"),
        F.sum(F.coalesce("g", F.lit(0.0))).alias("_all_g"),
        F.sum(F.coalesce("mp", F.lit(0.0))).alias("_all_mp"),
        F.count(F.lit(1)).alias("_lines"),
        F.max(is_tot.cast("int")).alias("_has_tot"),
    )
    return agg.where(F.col("_has_tot") == 1).select(
        *PLAYER_KEYS,
        F.col("_tot.g").alias("tot_games"),
        (F.col("_all_g") - F.coalesce(F.col("_tot.g"), F.lit(0.0))).alias("stint_games"),
        (F.col("_lines") - 1).cast("long").alias("n_stints"),
        F.col("_tot.mp").alias("tot_mp"),
        (F.col("_all_mp") - F.coalesce(F.col("_tot.mp"), F.lit(0.0))).alias("stint_mp"),
    )


def stint_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stint_totals(read_table(spark, tables_dir, "ref_advanced"))
