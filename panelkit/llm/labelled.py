"""Labelled texts for training, drawn without shuffling the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_rows: int
) -> DataFrame:
    """``label`` and ``text`` of at most ``max_rows`` labelled rows, chosen by a hash of their ids.

    The chosen ids and labels are few enough to broadcast, so ``docs`` is only
    filtered where it lies. Rows whose id or label is null are left out, and an id
    labelled twice counts once.
    """
    sample = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .where("id IS NOT NULL AND label IS NOT NULL")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), "id").select("label", "text")
