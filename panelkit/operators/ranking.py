"""Top-k lists and gap-free global ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.lineage import written


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most ``k`` rows per partition; the rank window then runs over
    those ``k`` rows only.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group_cols: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; partial group limits run before the shuffle."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1, 2, 3... under a total ``order`` without a single-task window.

    The rows are range-partitioned and sorted by Spark and written with their
    partition and their position in it; the per-partition row counts (one row
    per partition) then give each partition's offset.
    """
    numbered = df.orderBy(*order).withColumns(
        {"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}
    )
    numbered = written(numbered, "sorted_rows")
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    rank = F.col("_offset") + F.col("_pos") - F.col("_first") + 1
    ranked = numbered.join(offsets, "_part").withColumn(rank_col, rank.cast("int"))
    return ranked.drop("_part", "_pos", "_first", "_offset")
