"""Every version of the players' win shares and playing time that the provider has published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.lineage import written_side
from panelkit.operators.snapshots import SNAPSHOT_KEYS, drop_header_lines, export_files
from panelkit.plans.provider import PLAYER_KEYS, one_line_per_player, type_provider_lines
from panelkit.sources.tables import advanced_lines

VERSIONED = ["g", "mp", "ws"]


def numbered_exports(lines: DataFrame) -> DataFrame:
    """The exports of each league-season in order: ``source_file``, ``export`` (from 1) and when the next one came.

    Of files exported at the same time the greatest name counts. A file that holds only headers is an export too.
    """
    order = Window.partitionBy(*SNAPSHOT_KEYS).orderBy("exported_at")
    return (
        export_files(lines)
        .groupBy(*SNAPSHOT_KEYS, "exported_at")
        .agg(F.max("source_file").alias("source_file"))
        .withColumns({"export": F.row_number().over(order), "next_export_at": F.lead("exported_at").over(order)})
    )


def versions(lines: DataFrame) -> DataFrame:
    """One row for each unbroken run of exports that list a player with the same values."""
    exports = written_side(numbered_exports(lines).drop("exported_at"), "numbered_exports")
    listed = drop_header_lines(lines, "rk").join(exports, [*SNAPSHOT_KEYS, "source_file"])
    chosen = one_line_per_player(type_provider_lines(listed, ["g"]), ["export"])
    typed = type_provider_lines(chosen, ["mp", "ws"], season_text=False)
    by_export = Window.partitionBy(*PLAYER_KEYS).orderBy("export")
    goes_on = F.lag("export").over(by_export) == F.col("export") - 1
    for name in VERSIONED:
        goes_on &= F.lag(name).over(by_export).eqNullSafe(F.col(name))
    starts = typed.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    return (
        starts.withColumn("version", F.sum("starts").over(by_export))
        .groupBy(*PLAYER_KEYS, "version")
        .agg(
            F.min("exported_at").alias("valid_from"),
            F.max_by("next_export_at", "export").alias("valid_to"),
            F.count("*").alias("n_exports"),
            *(F.first(name).alias(name) for name in VERSIONED),
        )
        .drop("version")
    )


def win_shares_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of win shares, games and minutes, so that the label of any past day can be rebuilt."""
    return versions(advanced_lines(spark, tables_dir))
