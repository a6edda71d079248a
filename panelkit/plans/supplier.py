"""Supplier-year revenue model on line items.

A panel with one row per supplier and ship year: the line count, the mean
extended price (in thousands) and the discounted revenue (in hundred
thousands) as the label. A ridge model trained on four past years ranks the
eligible suppliers of the next year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.features import temporal_split
from panelkit.operators.lineage import written
from panelkit.operators.models import RIDGE, fit_linear
from panelkit.operators.ranking import top_k
from panelkit.sources.tables import read_table

PANEL_FEATURES = ["n_lines", "avg_price"]
TRAIN_YEARS, TEST_YEAR = (1997, 1998, 1999, 2000), 2001


def supplier_year_panel(lineitem: DataFrame, first: int = TRAIN_YEARS[0], last: int = TEST_YEAR) -> DataFrame:
    """Lines shipped in the years ``first`` to ``last``, summed up per supplier and year."""
    shipped = F.col("l_shipdate")
    return (
        lineitem.where((shipped >= F.lit(date(first, 1, 1))) & (shipped < F.lit(date(last + 1, 1, 1)))).select(
            "l_suppkey",
            F.year("l_shipdate").alias("year"),
            "l_extendedprice",
            (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("_revenue"),
        )
        .groupBy("l_suppkey", "year")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            (F.avg("l_extendedprice") / 1000).alias("avg_price"),
            (F.sum("_revenue") / 100000).alias("label"),
        )
    )


def rank_suppliers(panel: DataFrame, train_years=TRAIN_YEARS, test_year: int = TEST_YEAR,
                   min_lines: int = 65, k: int = 20) -> DataFrame:
    panel = written(panel, "supplier_years")
    train, test = temporal_split(panel, "year", train_years, [test_year])
    fit = fit_linear(train.withColumn("n_lines", F.col("n_lines").cast("double")), PANEL_FEATURES, RIDGE)
    scored = fit.score(test.where(F.col("n_lines") >= min_lines))
    order = [F.col("prediction").desc(), F.col("l_suppkey").asc()]
    return top_k(scored, k, order).select(
        F.col("rank").cast("int"), "l_suppkey", "prediction", "label", F.col("n_lines").cast("long")
    )


def supplier_year_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    lineitem = read_table(spark, tables_dir, "lineitem")
    return rank_suppliers(supplier_year_panel(lineitem))
