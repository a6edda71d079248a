"""Profiles of the cleaned league and provider tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.profile import approx_profile, exact_profile, unpivot_measures, value_counts
from panelkit.plans.league import cleaned_league
from panelkit.plans.provider import cleaned_advanced
from panelkit.sources.schemas import ADVANCED_MEASURES, LEAGUE_MEASURES

TRAIN_SEASONS = (2019, 2020, 2021, 2022)
TEST_SEASON = 2023


def with_split(cleaned: DataFrame, train=TRAIN_SEASONS, test=TEST_SEASON) -> DataFrame:
    """Tag rows ``train`` or ``test`` by season; other seasons are dropped."""
    season = F.col("season")
    split = F.when(season.isin(list(train)), F.lit("train")).when(season == test, F.lit("test"))
    return cleaned.withColumn("split", split).where(F.col("split").isNotNull())


def league_profile_by_split(cleaned: DataFrame, value_type: str = "double") -> DataFrame:
    long = unpivot_measures(with_split(cleaned), ["split"], LEAGUE_MEASURES, value_type)
    return exact_profile(long, ["split"])


def profile_league_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact statistics of the 21 league measures for the training and test seasons."""
    return league_profile_by_split(cleaned_league(spark, tables_dir, [*TRAIN_SEASONS, TEST_SEASON]))


def profile_league_float32(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``profile_league_by_split`` with each value first held as a 32-bit float."""
    return league_profile_by_split(cleaned_league(spark, tables_dir, [*TRAIN_SEASONS, TEST_SEASON]), value_type="float")


def profile_league_by_league_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = cleaned_league(spark, tables_dir)
    long = unpivot_measures(cleaned, ["league", "season"], LEAGUE_MEASURES)
    return exact_profile(long, ["league", "season"])


def profile_provider_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sketch median and standard deviation of the 23 advanced measures per season."""
    long = unpivot_measures(cleaned_advanced(spark, tables_dir), ["season"], ADVANCED_MEASURES)
    return approx_profile(long, ["season"]).select(
        "season", F.col("column_name").alias("field"), "mean", "median", "stddev"
    )


def approx_median_by_league_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = unpivot_measures(cleaned_advanced(spark, tables_dir), ["league", "season"], ADVANCED_MEASURES)
    return approx_profile(long, ["league", "season"]).select(
        "league", "season", F.col("column_name").alias("field"), F.col("n").cast("long"), "median"
    )


def value_counts_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every distinct value (null included) of each league measure."""
    long = unpivot_measures(cleaned_league(spark, tables_dir), [], LEAGUE_MEASURES)
    return value_counts(long, []).select("column_name", "value", F.col("n").cast("long"))


def feature_profile_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of the 38 model features and the label in every season of the feature table.

    Shows how the inputs of the out-of-time models drift between the training
    seasons and the holdout season.
    """
    from panelkit.plans.features import FEATURES, linked_features_from_tables

    rows = linked_features_from_tables(spark, tables_dir)
    long = unpivot_measures(rows, ["season"], FEATURES + ["label"])
    return exact_profile(long, ["season"])


def profile_provider_exact_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean, lower median, modes and standard deviation of the 23 advanced measures per season.

    The exact counterpart of ``profile_provider_by_season``, with the league
    profile's rounding and mode rules, so the two providers' profiles read alike.
    """
    long = unpivot_measures(cleaned_advanced(spark, tables_dir), ["season"], ADVANCED_MEASURES)
    return exact_profile(long, ["season"])
