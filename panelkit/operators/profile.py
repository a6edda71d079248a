"""Column profiles computed in one pass over a long (unpivoted) table.

Measures are unpivoted once into ``(group..., column_name, value)`` rows, so
the number of Spark jobs does not grow with the number of columns. Means and
standard deviations come from one grouped aggregation. Exact lower medians
and mode lists come from value counts (combined map-side), either in one
ordered pass over each column's distinct values or, for high-cardinality
measures, inside a narrow band around the median found by a quantile sketch.
Only the smallest few modes are ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.numbers import round_half_up


# Decimal type used to average measure values exactly, where it holds all of them unchanged.
EXACT_MEAN_TYPE = "decimal(30,10)"


def exact_mean(value: Column) -> Column:
    """The mean in decimal arithmetic if every value survives the cast, else the mean of the doubles.

    A mean that lies on a rounding half (4.55) then rounds the same way whatever
    order the partial sums were added in, and very large or small values keep theirs.
    """
    exact = value.try_cast(EXACT_MEAN_TYPE)
    survives = F.coalesce(exact.cast("double") == value, value.isNull())
    return F.when(F.bool_and(survives), F.avg(exact).cast("double")).otherwise(F.avg(value))


def unpivot_measures(df: DataFrame, group_cols: list[str], measures: list[str],
                     value_type: str = "double") -> DataFrame:
    """``(group..., column_name, value)`` with one row per input row and measure."""
    typed = df.select(*group_cols, *[F.col(m).cast(value_type).cast("double").alias(m) for m in measures])
    return typed.unpivot(group_cols, measures, "column_name", "value")


def value_counts(long: DataFrame, group_cols: list[str], keep_null: bool = True) -> DataFrame:
    """Rows per distinct value within each group and column (null is one value)."""
    if not keep_null:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy(*group_cols, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _format_one_decimal(c):
    return round_half_up(c, 1).cast("string")


def _lower_median(long: DataFrame, counts: DataFrame, keys: list[str], accuracy: int) -> DataFrame:
    """Exact lower median (value at position ceil(n/2)) per key, without sorting whole columns.

    A quantile sketch brackets the median: with rank error at most n/A, the
    sketch values at 0.5 - 2/A and 0.5 + 2/A lie on either side of position
    ceil(n/2). Values below the bracket are only counted; the distinct values
    inside it (about 4n/A of them) are sorted to find the exact position. A
    key whose bracket misses the position falls back to sorting all of its
    distinct values.
    """
    delta = 2.0 / accuracy
    bounds = long.groupBy(*keys).agg(
        F.count("value").alias("_n"),
        F.percentile_approx("value", max(0.0, 0.5 - delta), accuracy).alias("_lo"),
        F.percentile_approx("value", min(1.0, 0.5 + delta), accuracy).alias("_hi"),
    ).where(F.col("_n") > 0)
    bounds = bounds.withColumn("_target", F.ceil(F.col("_n") / F.lit(2)))
    placed = counts.join(bounds, keys)
    below = placed.groupBy(*keys).agg(
        F.sum(F.when(F.col("value") < F.col("_lo"), F.col("n")).otherwise(0)).alias("_below"),
        F.sum(F.when(F.col("value") <= F.col("_hi"), F.col("n")).otherwise(0)).alias("_upto_hi"),
    )
    checked = bounds.join(below, keys)
    ok = (F.col("_below") < F.col("_target")) & (F.col("_upto_hi") >= F.col("_target"))
    band = placed.where((F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi"))).join(
        checked.where(ok).select(*keys, "_below"), keys
    )
    misses = placed.join(checked.where(~ok).select(*keys), keys, "left_semi").withColumn("_below", F.lit(0))
    candidates = band.unionByName(misses.select(*band.columns))
    by_value = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = F.col("_below") + F.sum("n").over(by_value)
    located = candidates.withColumn("_cum", cum).where(
        (F.col("_cum") >= F.col("_target")) & (F.col("_cum") - F.col("n") < F.col("_target"))
    )
    return located.select(*keys, F.col("value").alias("median"))


def _modes(counts: DataFrame, keys: list[str], mode_limit: int) -> DataFrame:
    """Values tied for the highest count: how many, and the ``mode_limit`` smallest, ascending."""
    top = counts.groupBy(*keys).agg(F.max("n").alias("_top"))
    tied = counts.join(top, keys).where(F.col("n") == F.col("_top")).select(*keys, "value")
    n_modes = tied.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_modes"))
    first = Window.partitionBy(*keys).orderBy("value")
    listed = (
        tied.withColumn("_pos", F.row_number().over(first))
        .where(F.col("_pos") <= mode_limit)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("value")).alias("_modes"))
    )
    return n_modes.join(listed, keys)


def _window_summary(counts: DataFrame, keys: list[str], mode_limit: int) -> DataFrame:
    """Lower median, number of modes and the smallest modes from one ordered pass per key.

    The window runs over each key's distinct values (not its rows), which the
    value counts have already reduced map-side; for measures printed to a
    fixed precision that number is bounded whatever the row count.
    """
    by_value = Window.partitionBy(*keys).orderBy("value")
    running = by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    marked = (
        counts.withColumns(
            {
                "_cum": F.sum("n").over(running),
                "_total": F.sum("n").over(whole),
                "_top": F.max("n").over(whole),
            }
        )
        .withColumn("_is_mode", F.col("n") == F.col("_top"))
        .withColumn("_mode_pos", F.sum(F.col("_is_mode").cast("int")).over(running))
    )
    target = F.ceil(F.col("_total") / F.lit(2))
    is_median = (F.col("_cum") >= target) & (F.col("_cum") - F.col("n") < target)
    listed = F.col("_is_mode") & (F.col("_mode_pos") <= mode_limit)
    return marked.groupBy(*keys).agg(
        F.max(F.when(is_median, F.col("value"))).alias("median"),
        F.count(F.when(F.col("_is_mode"), F.lit(1))).alias("n_modes"),
        F.sort_array(F.collect_list(F.when(listed, F.col("value")))).alias("_modes"),
    )


def exact_profile(long: DataFrame, group_cols: list[str], mode_limit: int = 20,
                  scale: int | None = 1, method: str = "window", accuracy: int = 10000) -> DataFrame:
    """Mean, lower median, modes and sample standard deviation per group and column.

    Statistics ignore nulls. ``mode`` lists the ``mode_limit`` smallest values
    tied for the highest count, ascending, joined with ``", "``; ``n_modes``
    counts all tied values. With ``scale`` set, statistics and listed modes are
    rounded half away from zero. A column with no values gives null statistics
    and ``n_modes`` 0; a single value gives a null standard deviation.

    ``method="window"`` finds medians and modes in one ordered pass over each
    column's distinct values; ``method="band"`` sorts only the values inside a
    sketch band around the median, for measures whose distinct values grow
    with the data.
    """
    keys = [*group_cols, "column_name"]
    stats = long.groupBy(*keys).agg(
        exact_mean(F.col("value")).alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )
    counts = value_counts(long, group_cols, keep_null=False)
    if method == "window":
        per_key = _window_summary(counts, keys, mode_limit)
    elif method == "band":
        per_key = _lower_median(long, counts, keys, accuracy).join(_modes(counts, keys, mode_limit), keys, "full")
    else:
        raise ValueError(f"unknown median method {method!r}")
    fmt = (lambda c: _format_one_decimal(c)) if scale is not None else (lambda c: c.cast("string"))
    profile = stats.join(per_key, keys, "left").select(
        *keys,
        "mean",
        "median",
        F.when(F.size("_modes") > 0, F.array_join(F.transform("_modes", fmt), ", ")).alias("mode"),
        F.coalesce(F.col("n_modes"), F.lit(0)).cast("long").alias("n_modes"),
        "stddev",
    )
    if scale is not None:
        profile = profile.withColumns(
            {c: round_half_up(c, scale) for c in ("mean", "median", "stddev")}
        )
    return profile


def approx_profile(long: DataFrame, group_cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Count, mean, sketch median and sample standard deviation per group and column.

    The median is a value from the data whose rank is within ``n / accuracy``
    of ``ceil(n/2)``; the sketches merge map-side, so hot groups stay cheap.
    """
    keys = [*group_cols, "column_name"]
    return long.groupBy(*keys).agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
        F.stddev_samp("value").alias("stddev"),
    )
