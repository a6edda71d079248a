"""Out-of-time models of win shares and the reports built on them.

Models train on the feature rows of past seasons (2019-2022 by default) and
are judged on the next one (2023). The feature rows are written once per job,
so that several fits and the scoring share one computation of the cleaning and
linking plan. Jobs that compare models score all of them in one scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.evaluation import regression_metrics
from panelkit.operators.features import temporal_split
from panelkit.operators.lineage import written
from panelkit.operators.models import (
    LASSO,
    LINEAR,
    RIDGE,
    LinearFit,
    ModelSpec,
    assembled,
    coefficient_table,
    fit_linear,
    fit_many,
)
from panelkit.operators.ranking import rank_all, top_k, top_k_per_group
from panelkit.plans.features import FEATURES, linked_features_from_tables

TRAIN_SEASONS = (2019, 2020, 2021, 2022)
TEST_SEASON = 2023
MIN_GAMES_RANKED = 65
TOP_K = 20

LEADERBOARD_COLUMNS = ["rank", "league", "player", "player_additional", "prediction", "label", "gp"]


def feature_rows(spark: SparkSession, tables_dir: str, seasons=(*TRAIN_SEASONS, TEST_SEASON)) -> DataFrame:
    """Feature rows of ``seasons`` (all seasons when None), written for the fits and the scoring."""
    return written(linked_features_from_tables(spark, tables_dir, seasons), "feature_rows")


def split(rows: DataFrame, train=TRAIN_SEASONS, test=TEST_SEASON) -> tuple[DataFrame, DataFrame]:
    return temporal_split(rows, "season", train, [test])


def fit_on(train: DataFrame, spec: ModelSpec) -> LinearFit:
    return fit_linear(train, FEATURES, spec)


def prediction_order() -> list[Column]:
    return [F.col("prediction").desc(), F.col("league").asc(), F.col("player").asc(),
            F.col("player_additional").asc()]


def scored_holdout(spark: SparkSession, tables_dir: str, spec: ModelSpec = RIDGE) -> DataFrame:
    rows = feature_rows(spark, tables_dir)
    train, test = split(rows)
    return fit_on(train, spec).score(test)


def leaderboard(scored: DataFrame, k: int = TOP_K, min_games: float = MIN_GAMES_RANKED) -> DataFrame:
    """The ``k`` eligible rows with the highest prediction, numbered 1..k."""
    eligible = scored.where(F.col("gp") >= min_games)
    return top_k(eligible, k, prediction_order()).select(*LEADERBOARD_COLUMNS)


def leaderboard_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard(scored_holdout(spark, tables_dir, RIDGE))


def leaderboard_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard(scored_holdout(spark, tables_dir, LINEAR))


def leaderboard_lasso(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard(scored_holdout(spark, tables_dir, LASSO))


def score_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge prediction for every holdout row of the feature table."""
    return scored_holdout(spark, tables_dir, RIDGE).select(
        "league", "season", "row_index", "player_additional", "player", "label", "prediction"
    )


def eligible_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every eligible holdout row ranked by ridge prediction (1, 2, 3... without gaps).

    Games played travels with each holdout row through scoring, so the
    eligibility rule needs no join back to the holdout table.
    """
    scored = scored_holdout(spark, tables_dir, RIDGE).where(F.col("gp") >= MIN_GAMES_RANKED)
    eligible = scored.select(
        "league", "season", "row_index", "player_additional", "player", "gp", "label", "prediction"
    )
    return rank_all(eligible, prediction_order()).select(
        "rank", "league", "season", "row_index", "player_additional", "player", "gp", "label", "prediction"
    )


def leaderboard_per_league(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    scored = scored_holdout(spark, tables_dir, RIDGE)
    order = [F.col("prediction").desc(), F.col("player").asc(), F.col("player_additional").asc()]
    return top_k_per_group(scored, ["league"], k, order).select(
        "league", "rank", "player", "player_additional", "prediction", "label"
    )


def holdout_metrics_by_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regression_metrics(scored_holdout(spark, tables_dir, RIDGE), ["league"])


def residual_outliers(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    scored = scored_holdout(spark, tables_dir, RIDGE).withColumn(
        "residual", F.col("label") - F.col("prediction")
    )
    order = [F.abs("residual").desc(), F.col("league").asc(), F.col("season").asc(),
             F.col("row_index").asc(), F.col("player_additional").asc()]
    return top_k(scored, k, order).select(
        "rank", "league", "season", "row_index", "player_additional", "player", "label", "prediction", "residual"
    )


def _model_metrics(test: DataFrame, fits: dict[str, LinearFit]) -> DataFrame:
    """Holdout metrics of each named model; one scan of ``test`` scores them all."""
    scored = test.select("label", *[fit.prediction().alias(name) for name, fit in fits.items()])
    return regression_metrics(scored.unpivot(["label"], list(fits), "model", "prediction"), ["model"])


def preset_fits(train: DataFrame) -> dict[str, LinearFit]:
    """The linear, ridge and lasso presets fitted on the same training rows."""
    return fits_on(train, (LINEAR, RIDGE, LASSO))


def fits_on(train: DataFrame, specs: Iterable[ModelSpec]) -> dict[str, LinearFit]:
    """One fit for each of ``specs``, by name, on one stored table of feature vectors."""
    vectors = written(assembled(train, FEATURES, ["label"]), "feature_vectors")
    return {fit.spec.name: fit for fit in fit_many([(vectors, spec) for spec in specs], FEATURES)}


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rmse and r2 of the linear, ridge and lasso presets on one split."""
    train, test = split(feature_rows(spark, tables_dir))
    metrics = _model_metrics(test, preset_fits(train))
    return metrics.select(
        "model", F.lit(train.count()).cast("long").alias("n_train"), F.col("n_test").cast("long"), "rmse", "r2"
    )


def coefficient_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, _ = split(feature_rows(spark, tables_dir))
    return coefficient_table(spark, list(preset_fits(train).values()))


def rolling_season_backtest(spark: SparkSession, tables_dir: str, first: int = 2017, last: int = 2023) -> DataFrame:
    """For each season s, fit ridge on all earlier seasons and score season s.

    Every row belongs to one test season, so one scan scores all seasons.
    """
    rows = feature_rows(spark, tables_dir, seasons=None)
    vectors = written(assembled(rows, FEATURES, ["season", "label"]), "feature_vectors")
    sizes = {r["season"]: r["count"] for r in vectors.groupBy("season").count().collect()}
    past = {season: sum(n for s, n in sizes.items() if s < season) for season in range(first, last + 1) if season in sizes}
    tested = [season for season, n in past.items() if n]
    fits = fit_many([(vectors.where(F.col("season") < season), RIDGE) for season in tested], FEATURES)
    prediction, n_train = F.lit(None).cast("double"), F.lit(None).cast("long")
    for season, fit in zip(tested, fits, strict=True):
        prediction = F.when(F.col("season") == season, fit.prediction()).otherwise(prediction)
        n_train = F.when(F.col("season") == season, F.lit(past[season])).otherwise(n_train)
    scored = rows.select(F.col("season").alias("test_season"), "label", prediction.alias("prediction"), n_train.alias("n_train"))
    metrics = regression_metrics(scored.where("n_train IS NOT NULL"), ["test_season", "n_train"])
    return metrics.select("test_season", "n_train", F.col("n_test").cast("long"), "rmse", "r2")


REG_PARAM_GRID = (0.0, 0.001, 0.01, 0.1, 1.0)


def regparam_sweep(spark: SparkSession, tables_dir: str, grid=REG_PARAM_GRID) -> DataFrame:
    """Holdout error of ridge and lasso over a grid of penalties, with non-zero counts."""
    train, test = split(feature_rows(spark, tables_dir))
    bases = {"ridge": RIDGE, "lasso": LASSO}
    tried = {f"{model}_{k}": (model, penalty) for model in bases for k, penalty in enumerate(grid)}
    fits = fits_on(train, [replace(bases[m], name=name, reg_param=penalty) for name, (m, penalty) in tried.items()])
    about = [(name, *tried[name], sum(abs(c) > 1e-6 for c in fit.coefficients)) for name, fit in fits.items()]
    named = spark.createDataFrame(about, "name string, model string, reg_param double, n_nonzero int")
    metrics = _model_metrics(test, fits).withColumnRenamed("model", "name")
    return metrics.join(named, "name").select("model", "reg_param", "rmse", "r2", "n_nonzero")
