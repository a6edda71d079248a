"""Players' seasons chained through the provider id, and forecasts of the next season."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.dedup import keep_first
from panelkit.operators.evaluation import regression_metrics
from panelkit.operators.lineage import written
from panelkit.operators.models import RIDGE, fit_linear
from panelkit.plans.features import FEATURES, linked_features_from_tables
from panelkit.plans.modelling import TRAIN_SEASONS, feature_rows
from panelkit.sources.workspace import work_dir


def chain_seasons(rows: DataFrame) -> DataFrame:
    """One row per player id and season of the linked feature rows, with the neighbouring seasons' values.

    Of several rows in a season the one with most games stands, then the smallest league and line
    number. ``prev_features``, ``prev_label`` and ``next_label`` are null across a gap in a career.
    """
    order = [F.col("gp").desc(), F.col("league").asc(), F.col("row_index").asc()]
    single = keep_first(rows, ["player_additional", "season"], order).withColumn("features", F.array(*FEATURES))
    career = Window.partitionBy("player_additional").orderBy("season")
    after_last = F.lag("season").over(career) == F.col("season") - 1
    before_next = F.lead("season").over(career) == F.col("season") + 1
    return single.withColumns(
        {
            "prev_features": F.when(after_last, F.lag("features").over(career)),
            "prev_label": F.when(after_last, F.lag("label").over(career)),
            "next_label": F.when(before_next, F.lead("label").over(career)),
        }
    )


def player_career_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player's seasons with the features and win shares of the season before and the win shares of the next."""
    return chain_seasons(linked_features_from_tables(spark, tables_dir)).select(
        "player_additional", "season", "league", "player", "features", "label", "prev_features", "prev_label", "next_label"
    )


def forecast_next_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win shares of the coming season from this season's features, for target seasons 2023 and 2024.

    The ridge model knows target seasons 2019 to 2022 only. Its rmse and r2 over target season 2023
    are written next to the forecasts' input.
    """
    panel = written(chain_seasons(linked_features_from_tables(spark, tables_dir)), "career_panel")
    known = panel.where(F.col("season").between(2018, 2021) & F.col("next_label").isNotNull())
    scored = fit_linear(known, FEATURES, RIDGE, label="next_label").score(panel.where(F.col("season").isin(2022, 2023)))
    forecasts = scored.select(
        (F.col("season") + 1).alias("target_season"),
        "player_additional",
        "league",
        "player",
        F.col("label").alias("last_ws"),
        "prediction",
        F.col("next_label").alias("actual"),
    )
    tested = forecasts.where("target_season = 2023 AND actual IS NOT NULL")
    report = regression_metrics(tested, ["target_season"], label="actual")
    report.write.mode("overwrite").parquet(work_dir(spark, "forecast_report", tables_dir))
    return forecasts


def correlations(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of each pair of ``columns`` in their order, null if one of them does not vary."""
    spark = rows.sparkSession
    varies = rows.agg(*[(F.min(c) < F.max(c)).alias(c) for c in columns]).first()
    matrix = None
    if any(varies):
        vectors = VectorAssembler(inputCols=columns, outputCol="all").transform(rows)
        matrix = Correlation.corr(vectors, "all").first()[0].toArray()
    pairs = [
        (a, b, float(matrix[i, j]) if varies[i] and varies[j] else None)
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
        if i < j
    ]
    return spark.createDataFrame(pairs, "feature_a string, feature_b string, correlation double")


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the model features and the label move together over the training seasons."""
    return correlations(feature_rows(spark, tables_dir, TRAIN_SEASONS), [*FEATURES, "label"])
