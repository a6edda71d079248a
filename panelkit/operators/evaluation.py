"""Holdout error and fit, computed as one aggregation per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, group_cols: list[str] | None = None,
                       label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``n_test``, ``rmse`` and ``r2`` per group.

    r2 = 1 - SSE / SST with SST taken about the group's own mean label; it is
    null when all labels in the group are equal and can be negative.
    """
    group_cols = group_cols or []
    err = F.col(label) - F.col(prediction)
    agg = scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(label).alias("_var"),
    )
    sst = F.col("_var") * F.col("n_test")
    return agg.select(
        *group_cols,
        "n_test",
        F.sqrt(F.col("_sse") / F.col("n_test")).alias("rmse"),
        F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
    )
