"""Reports that put one player's numbers and prediction into context."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.lineage import written, written_side
from panelkit.operators.models import RIDGE, LinearFit
from panelkit.operators.ranking import rank_all
from panelkit.plans.features import FEATURES
from panelkit.plans.modelling import MIN_GAMES_RANKED, TEST_SEASON, feature_rows, fit_on, split

PLAYER = ["league", "row_index", "player_additional", "player"]
#: Most rows of a group that one task holds at once, about 40 MB with all features.
WHOLE_ROWS = 100_000


def percentiles(rows: DataFrame, features: list[str], groups: list[str], whole_rows: int = WHOLE_ROWS) -> DataFrame:
    """``rows`` with ``percentiles``: for each feature, 100 times the share of the group's other rows with a lower value.

    Groups of up to ``whole_rows`` rows move once, each as a whole. The values of larger groups are spread
    over many tasks. A row that is alone in its group gets 0.
    """
    rows = written(rows.withColumn("_row", F.monotonically_increasing_id()), "numbered_rows")
    sizes = written_side(rows.groupBy(*groups).agg(F.count("*").alias("size")), "group_sizes")
    plain = rows.drop("_row")

    def place(group: pa.Table) -> pa.Table:
        values = [group.column(name).to_numpy() for name in features]
        lower = np.stack([np.searchsorted(np.sort(x), x) for x in values], axis=1)
        shares = 100 * lower / max(1, len(group) - 1)
        ends = pa.array(np.arange(len(group) + 1) * len(features), pa.int32())
        return group.append_column("percentiles", pa.ListArray.from_arrays(ends, pa.array(shares.ravel())))

    schema = T.StructType([*plain.schema.fields, T.StructField("percentiles", T.ArrayType(T.DoubleType()))])
    whole = plain.join(sizes.where(F.col("size") <= whole_rows), groups, "left_semi").select(*plain.columns)
    placed = whole.groupBy(*groups).applyInArrow(place, schema)
    large = sizes.where(F.col("size") > whole_rows)
    if large.isEmpty():
        return placed
    return placed.union(_spread_percentiles(rows, features, groups, large).select(*plain.columns, "percentiles"))


def _spread_percentiles(rows: DataFrame, features: list[str], groups: list[str], sizes: DataFrame) -> DataFrame:
    """The ``rows`` of the groups in ``sizes``, each of two rows or more, with their percentiles.

    Equal values are counted before they are sorted, feature by feature, so a group is never in one task.
    """
    rows = rows.join(sizes.select(*groups), groups, "left_semi")
    named = [F.struct(F.lit(k).alias("k"), F.col(name).alias("value")) for k, name in enumerate(features)]
    values = rows.select("_row", *groups, F.inline(F.array(*named)))
    of_feature = [*groups, "k"]
    before = Window.partitionBy(*of_feature).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    lower = (
        values.groupBy(*of_feature, "value")
        .count()
        .select(*of_feature, "value", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("lower"))
    )
    share = 100 * F.col("lower") / (F.col("size") - 1)
    placed = (
        values.join(lower, [*of_feature, "value"])
        .join(sizes, groups)
        .groupBy("_row")
        .agg(F.array_sort(F.collect_list(F.struct("k", share.alias("percentile")))).alias("placed"))
    )
    return rows.join(placed.select("_row", F.col("placed.percentile").alias("percentiles")), "_row")


def player_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each player stands among the players of the same league and season, for each model feature."""
    rows = feature_rows(spark, tables_dir, seasons=None)
    return percentiles(rows, FEATURES, ["league", "season"]).select(
        "league", "season", "row_index", "player_additional", "player", "percentiles"
    )


def contributions(rows: DataFrame, fit: LinearFit, means: dict[str, float]) -> DataFrame:
    """One row per player and feature: what the feature adds to the prediction, compared with its mean."""
    parts = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).alias("value"),
            F.lit(means[name]).alias("train_mean"),
            (F.lit(coefficient) * (F.col(name) - F.lit(means[name]))).alias("contribution"),
        )
        for name, coefficient in zip(fit.features, fit.coefficients, strict=True)
    ]
    scored = fit.score(rows).select(*PLAYER, "prediction", F.array(*parts).alias("parts"))
    return scored.select(*PLAYER, "prediction", F.inline("parts")).select(
        *PLAYER, "feature", "value", "train_mean", "contribution", "prediction"
    )


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the ridge model ranks each eligible player of the test season where it does.

    A player's contributions and the mean label of the training rows add up to the prediction.
    """
    train, test = split(feature_rows(spark, tables_dir))
    means = train.agg(*(F.avg(name).alias(name) for name in FEATURES)).first().asDict()
    return contributions(test.where(F.col("gp") >= MIN_GAMES_RANKED), fit_on(train, RIDGE), means)


def error_margin(scored: DataFrame) -> float | None:
    """The absolute error that nine in ten further predictions should stay within; None with too few rows.

    Of ``n`` errors in ascending order it is the one at place ``9 (n + 1) / 10``, rounded up.
    """
    errors = scored.select(F.abs(F.col("label") - F.col("prediction")).alias("error"))
    ranked = rank_all(errors, [F.asc("error")])
    place = (9 * (ranked.count() + 1) + 9) // 10
    found = ranked.where(F.col("rank") == place).first()
    return None if found is None else found["error"]


def possible_ranks(scored: DataFrame, margin: float | None, group: str = "league") -> DataFrame:
    """``scored`` with the range of each prediction and the best and worst rank that the ranges of a group allow."""
    reach = F.lit(margin).cast("double")
    rows = scored.withColumns({"lower": F.col("prediction") - reach, "upper": F.col("prediction") + reach})
    if margin is None:
        return rows.withColumns({name: F.lit(None).cast("long") for name in ("best_rank", "worst_rank")})
    rows = written(rows.withColumn("_row", F.monotonically_increasing_id()), "prediction_ranges")
    # Both ends of all ranges from the top down; of equal ends, upper ones come first.
    ends = F.array(*(F.struct(F.col(end).alias("at"), F.lit(k).alias("is_lower")) for k, end in enumerate(("upper", "lower"))))
    above = Window.partitionBy(group).orderBy(F.desc("at"), "is_lower").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.select("_row", group, F.inline(ends)).select(
        "_row", "is_lower", F.sum("is_lower").over(above).alias("lowers"), F.sum(1 - F.col("is_lower")).over(above).alias("uppers")
    )
    ranks = counted.groupBy("_row").agg(
        F.max(F.when(F.col("is_lower") == 0, F.col("lowers") + 1)).alias("best_rank"),
        F.max(F.when(F.col("is_lower") == 1, F.col("uppers"))).alias("worst_rank"),
    )
    return rows.join(ranks, "_row").drop("_row")


def ranking_uncertainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranks that each player of the test season could hold, given how far predictions miss.

    The model does not see the last season before the test season; its errors there give the margin.
    """
    rows = feature_rows(spark, tables_dir, range(TEST_SEASON - 4, TEST_SEASON + 1))
    fit = fit_on(rows.where(F.col("season") < TEST_SEASON - 1), RIDGE)
    margin = error_margin(fit.score(rows.where(F.col("season") == TEST_SEASON - 1)))
    return possible_ranks(fit.score(rows.where(F.col("season") == TEST_SEASON)), margin).select(
        *PLAYER, "label", "prediction", "lower", "upper", "best_rank", "worst_rank"
    )
