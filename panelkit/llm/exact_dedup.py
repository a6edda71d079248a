"""Exact duplicate texts, with the most frequent texts handled apart from the rest.

A text that makes up a large share of all rows would land in one task if every
row were shuffled by its digest. A frequent-items sketch of the Misra-Gries
family (Spark's ``approx_top_k``) therefore proposes a bounded list of frequent
digests, one exact aggregation verifies them and finds the row that stays, and
the verified list is broadcast. Only rows with other digests are shuffled, and
none of those digests can be frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import written
from panelkit.sources.tables import read_table

#: Longest list of frequent digests that is broadcast, and counters of the sketch that proposes it.
FREQUENT_DIGESTS, SKETCH_COUNTERS = 1_000, 16_384


def mark_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent: int = FREQUENT_DIGESTS,
    counters: int = SKETCH_COUNTERS,
) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their UTF-8 bytes are; a null text counts as empty. Of
    equal texts the row with the largest id stays. Rows that repeat the largest id
    are the same document and are all marked as kept. A null id stays only
    where every row of its group has none. An empty table gives an empty result, and
    other columns are ignored.
    """
    digests = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"),
        ),
        "text-digests",
    )
    proposed = digests.agg(
        F.expr(f"approx_top_k(text_sha256, {frequent}, {counters})").alias("items")
    ).select(F.explode("items.item").alias("text_sha256"))
    size_and_keeper = (F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    # At most `frequent` rows, whatever the size of the table.
    winners = written(
        digests.join(F.broadcast(proposed), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(*size_and_keeper)
        .where("group_size > 1"),
        "frequent-digests",
    )
    split = digests.join(F.broadcast(winners), "text_sha256", "left")
    group = Window.partitionBy("text_sha256")
    rare = split.where("group_size IS NULL").select(
        "id",
        "text_sha256",
        F.max("id").over(group).alias("keep_id"),
        F.count("*").over(group).alias("group_size"),
    )
    return (
        split.where("group_size IS NOT NULL")
        .unionByName(rare)
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark the exact duplicates among all rows of ``documents``."""
    return mark_exact_duplicates(read_table(spark, tables_dir, "documents"))
