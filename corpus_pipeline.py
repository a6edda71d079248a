"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack.

Each stage gets the documents that the one before it kept, as a written table,
and the folder of the other tables (labels, benchmark). All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.decontamination import drop_leaks
from panelkit.llm.line_dedup import drop_recurring_lines
from panelkit.llm.near_dedup import drop_near_duplicates
from panelkit.llm.packing import TOKENIZER_FILE, pack_documents
from panelkit.llm.quality import MIN_POSTERIOR, quality_posteriors
from panelkit.llm.storage import written
from panelkit.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that their text and site make likely to be bad."""
    scored = quality_posteriors(docs, read_table(spark, tables_dir, "labels"))
    return scored.where(scored["posterior"] >= MIN_POSTERIOR).select(*docs.columns)


def cut_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut boilerplate lines out of the texts; no document goes."""
    return drop_recurring_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold questions of the benchmark."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences, as pieces with their token ids.

    Python workers outlive a stage, so they keep few words in memory here.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, path, cached_parts=100_000)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", cut_recurring_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; the result is the packed corpus."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
