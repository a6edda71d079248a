"""Keep one row per key under an explicit preference order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.lineage import BROADCAST_ROWS, written


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order``.

    ``row_number() == 1`` is planned with a partial window group limit before
    the shuffle, so a hot key is cut to one row per map task before it moves.
    ``order`` should be total for repeatable results.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def keep_distinct(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with equal rows once, for tables in which few rows share their ``keys``.

    The result is that of ``dropDuplicates``, whatever the keys hold. Rows with keys of their own are equal to no
    other and stay where they are; only the others are shuffled and compared by all columns. With too many of those
    to broadcast their keys, all rows are.
    """
    key = F.xxhash64(*keys)
    shared = df.select(key.alias("_shared")).groupBy("_shared").agg(F.count("*").alias("_rows")).where("_rows > 1")
    shared = written(shared.select("_shared"), "shared-keys")
    if shared.count() > BROADCAST_ROWS:
        return df.dropDuplicates()
    on = key == F.col("_shared")
    single = df.join(F.broadcast(shared), on, "left_anti")
    return single.union(df.join(F.broadcast(shared), on, "left_semi").dropDuplicates())
