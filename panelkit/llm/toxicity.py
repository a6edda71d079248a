"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

Each text becomes the set of its hashed character n-grams. A multinomial naive
Bayes model gives every n-gram the logarithm of how much more often toxic texts
hold it. The n-grams that set the classes apart most, scaled by these ratios,
train a logistic regression. Scoring adds up one weight per distinct n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, VectorSlicer
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.batches import text_slices
from panelkit.llm.labelled import labelled_texts
from panelkit.sources.tables import read_table

BITS, ORDERS = 18, (3, 4, 5)
#: Most labelled texts that a model is trained on; they are drawn by a hash of their ids.
TRAINING_ROWS = 12_000
#: Each of them sends its counts of all n-grams to one task, so their number does not grow with the input.
TRAINING_PARTITIONS = 8
#: N-grams that keep a weight.
SELECTED = 1_024
REGULARISATION, ITERATIONS = 1e-4, 50


def ngram_buckets(text: str) -> np.ndarray:
    """The distinct hash buckets of the character n-grams of ``text``, in lower case."""
    chars = np.frombuffer(f" {text.lower()} ".replace("\n", " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    grams, found = chars, []
    for n in range(2, max(ORDERS) + 1):
        grams = grams[:-1] * np.uint32(0x01000193) + chars[n - 1 :]
        if n in ORDERS:
            found.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
        if len(grams) < 2:
            break
    buckets = np.concatenate(found) if found else np.empty(0, np.uint32)
    last = np.empty(1 << BITS, np.int32)  # only the cells that are written are read
    order = np.arange(len(buckets), dtype=np.int32)
    last[buckets] = order
    return buckets[last[buckets] == order]


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per bucket and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str) -> float:
        total = self.weights[ngram_buckets(text)].sum(dtype=np.float64)
        return float(1 / (1 + np.exp(-np.clip(total + self.intercept, -30, 30))))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = TRAINING_ROWS,
) -> ToxicityModel:
    """Train on at most ``max_rows`` rows of ``labels`` (null ids or labels are left out).

    If the labels do not hold both classes, the model gives every text the share
    of toxic labels (0 without labels).
    """

    def features(text: str) -> SparseVector:
        buckets = np.sort(ngram_buckets(text))
        return Vectors.sparse(1 << BITS, buckets, np.ones(len(buckets)))

    rows = (
        labelled_texts(docs, labels, id_col, text_col, label_col, max_rows)
        .repartition(TRAINING_PARTITIONS)
        .select("label", F.udf(features, VectorUDT())("text").alias("features"))
        .persist()
    )
    try:
        classes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
        if len(classes) < 2:
            share = 1e-9 if 1.0 not in classes else 1 - 1e-9
            return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
        theta = NaiveBayes(smoothing=0.1).fit(rows).theta.toArray()
        ratios = theta[1] - theta[0]
        divergence = ratios * (np.exp(theta[1]) - np.exp(theta[0]))
        top = np.sort(np.argsort(-divergence, kind="stable")[:SELECTED])
        slicer = VectorSlicer(inputCol="features", outputCol="selected", indices=top.tolist())
        scaler = ElementwiseProduct(scalingVec=Vectors.dense(ratios[top]), inputCol="selected", outputCol="scaled")
        scaled = scaler.transform(slicer.transform(rows)).select("label", "scaled").persist()
        fitted = LogisticRegression(
            featuresCol="scaled", standardization=False, regParam=REGULARISATION, maxIter=ITERATIONS
        ).fit(scaled)
        scaled.unpersist()
        weights = np.zeros(1 << BITS, np.float32)
        weights[top] = fitted.coefficients.toArray() * ratios[top]
        return ToxicityModel(weights, fitted.intercept)
    finally:
        rows.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, over its whole text; null counts as empty.

    Repeated rows are repeated in the result, an empty table gives an empty one, and
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one weight per bucket, whatever the input

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            scores = [shared.value.score(text) for text in texts]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents`` by a model that never sees the labels of the held-out fifth."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))

    def held_out(doc_id):
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0

    model = fit_toxicity(docs, labels.where(~held_out("doc_id")))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
