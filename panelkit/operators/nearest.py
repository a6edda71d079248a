"""Joins of rows that are nearest in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_in_time(rows: DataFrame, others: DataFrame, keys: list[str], time: str, value: str, output: str) -> DataFrame:
    """``rows`` with the ``value`` of that row of ``others`` with equal ``keys`` whose ``time`` is nearest, as ``output``.

    Of two equally near ones the later one counts, of several at one time the greatest value. Rows
    without a time or without others get null; others without a time or value are left out.

    Both tables are stacked and sorted by time within their keys, so each row meets the last one before it and the
    first one after it only, however many there are.
    """
    known = others.where(F.col(time).isNotNull()).groupBy(*keys, time).agg(F.max(value).alias("_value"))
    stacked = rows.withColumn("_value", F.lit(None).cast(known.schema["_value"].dataType)).withColumn("_row", F.lit(True))
    stacked = stacked.unionByName(known.where("_value IS NOT NULL").withColumn("_row", F.lit(False)), allowMissingColumns=True)
    here = Window.partitionBy(*keys).orderBy(time)
    there = F.when(~F.col("_row"), F.struct(F.col(time).alias("time"), F.col("_value").alias("value")))
    # The default frame of an ordered window includes rows of the same time.
    before = F.last(there, ignorenulls=True).over(here)
    after = F.first(there, ignorenulls=True).over(here.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    met = stacked.withColumns({"_before": before, "_after": after}).where("_row")

    def distance(side: str) -> Column:
        return F.abs(F.unix_micros(F.col(time)) - F.unix_micros(f"{side}.time"))

    later = F.col("_before").isNull() | (distance("_after") <= distance("_before"))
    value_of = F.when(F.col(time).isNotNull(), F.when(later, F.col("_after.value")).otherwise(F.col("_before.value")))
    return met.select(*rows.columns, value_of.alias(output))
