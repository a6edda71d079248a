"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.sources.workspace import new_work_dir

#: Most rows of a narrow table that is sent to every executor, about 100 MB of keys and names.
BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint directory and read it back.

    The result no longer depends on its inputs or on executors that may be
    lost, each reader takes only the columns it needs, and its real size is
    known when later joins are planned.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_side(df: DataFrame, name: str, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, a narrow table, written as one side of a join whose other side should not move.

    Up to ``max_rows`` rows it is broadcast whatever Spark's own limit is; beyond that the join is left to Spark.
    """
    side = written(df, name)
    return F.broadcast(side) if side.count() <= max_rows else side
