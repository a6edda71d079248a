"""Accent folding applied to long document text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.text import fold_accents
from panelkit.sources.tables import read_table


def fold_document_accents(docs: DataFrame) -> DataFrame:
    """``doc_id``, the folded text and whether folding changed it (null for null text)."""
    folded = docs.select("doc_id", "text", fold_accents("text").alias("text_folded"))
    return folded.select(
        "doc_id",
        "text_folded",
        F.when(F.col("text").isNotNull(), F.col("text_folded") != F.col("text")).alias("changed"),
    )


def document_accent_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fold_document_accents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
