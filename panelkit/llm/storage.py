"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from panelkit.sources.workspace import checkpoint_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint directory and read it back.

    The result no longer depends on executors that may be lost, its columns can
    be read one by one, and its real size is known when later joins are planned.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
