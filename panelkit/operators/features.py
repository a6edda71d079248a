"""Feature assembly and the out-of-time split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import quote


def finite_rows(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Drop rows with a missing or non-finite feature, or a missing label."""
    checks = [f"{quote(label)} IS NOT NULL"]
    checks += [f"({quote(f)} IS NOT NULL AND NOT isnan({quote(f)}) AND abs({quote(f)}) != double('inf'))"
               for f in features]
    return df.where(F.expr(" AND ".join(checks)))


def temporal_split(df: DataFrame, period_col: str, train_periods, test_periods) -> tuple[DataFrame, DataFrame]:
    """Training and holdout rows by period; the two period sets must not overlap."""
    train_periods, test_periods = list(train_periods), list(test_periods)
    overlap = set(train_periods) & set(test_periods)
    if overlap:
        raise ValueError(f"training and holdout periods overlap: {sorted(overlap)}")
    col = F.col(period_col)
    return df.where(col.isin(train_periods)), df.where(col.isin(test_periods))
