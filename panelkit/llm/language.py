"""Language of a text by the nearest centroid.

Each text becomes a vector of its character n-grams: their counts, damped by a logarithm and scaled
by how rare an n-gram is among the training texts, normalised to length 1. The
training texts of a language form several clusters, since one language is written in different ways, and the
centroid of each stands for them. A text has the language of the centroid
with the greatest cosine. It is rejected if it lies further from that centroid than nearly all
texts that formed it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.batches import text_slices
from panelkit.llm.storage import written
from panelkit.sources.tables import read_table

#: N-grams are counted in 2 ** 14 buckets.
BITS, ORDERS = 14, (1, 2, 3)
BUCKETS = 1 << BITS
#: Most training texts per language, drawn by a hash of their ids.
TRAINING_ROWS = 1_000
CLUSTERS, ROUNDS = 4, 12
#: Share of a cluster's own texts that lie within its radius.
WITHIN = 0.995
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def ngram_counts(text: str) -> np.ndarray:
    """How many n-grams of the words of ``text`` fall into each bucket; what is no letter parts the words."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points, at = np.unique(chars, return_inverse=True)
    letters = np.array([chr(c).isalpha() for c in points.tolist()], bool)
    chars = np.where(letters, points, 0x20)[at].astype(np.uint32) if len(chars) else chars
    chars = np.concatenate([[0x20], chars, [0x20]]).astype(np.uint32)
    chars = chars[np.concatenate([[True], (chars[1:] != 0x20) | (chars[:-1] != 0x20)])]
    total = np.zeros(BUCKETS, np.int64)
    grams = np.zeros(len(chars) + 1, np.uint32)
    for n in range(1, max(ORDERS) + 1):
        grams = grams[:-1] * np.uint32(0x01000193) + chars[n - 1 :] + np.uint32(n)
        if not len(grams):
            break
        if n in ORDERS:
            total += np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS), minlength=BUCKETS)
    return total


def _normalised(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def clustered(rows: np.ndarray, clusters: int = CLUSTERS) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of length 1 of the unit vectors ``rows``, and the least cosine of each cluster's own rows.

    The first centroids are rows far from each other; then rows and centroids are matched in turns.
    """
    centroids = _normalised(rows.mean(axis=0, keepdims=True))
    while len(centroids) < min(clusters, len(rows)):
        centroids = np.concatenate([centroids, rows[[(rows @ centroids.T).max(axis=1).argmin()]]])
    for _ in range(ROUNDS):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = _normalised(np.stack([rows[nearest == k].sum(axis=0) for k in np.unique(nearest)]))
    cosines = rows @ centroids.T
    nearest = cosines.argmax(axis=1)
    own = [cosines[nearest == k, k] for k in range(len(centroids))]
    return centroids, np.array([np.quantile(x, 1 - WITHIN) if len(x) else 1.0 for x in own])


@dataclass(frozen=True)
class LanguageModel:
    """A scale per bucket, and the centroids with their languages and least cosines."""

    scales: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, texts: list[str]) -> np.ndarray:
        return _normalised((np.log1p(np.stack([ngram_counts(text) for text in texts])) * self.scales).astype(np.float32))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, the cosine with its centroid, and whether it lies outside the cluster."""
        cosines = self.vectors(texts) @ self.centroids.T
        nearest = cosines.argmax(axis=1)
        score = np.clip(cosines.max(axis=1), 0, 1).astype(np.float64)
        return [self.languages[k] for k in nearest], score, score < self.least[nearest]


def _sample(docs: DataFrame, lang_col: str, id_col: str, text_col: str, max_rows: int) -> DataFrame:
    """``lang`` and ``text`` of at most ``max_rows`` texts with letters of each language."""
    named = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    named = named.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = named.select("id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_rows)
    return named.join(written(chosen.select("id", "lang").distinct(), "language-sample"), ["id", "lang"]).select("lang", "text")


def fit_languages(
    docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", max_rows: int = TRAINING_ROWS
) -> LanguageModel | None:
    """Train on at most ``max_rows`` texts of each language in ``docs``; ``None`` without any.

    Rows without a language, a text with letters or an id are not learned from.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in text_slices(batches):
            counts = [ngram_counts(text) for text in texts]
            used = [np.flatnonzero(x).astype(np.int32) for x in counts]
            columns = [pa.array(langs, pa.string()), pa.array(used, pa.list_(pa.int32()))]
            columns.append(pa.array([x[at] for x, at in zip(counts, used)], pa.list_(pa.int64())))
            yield pa.record_batch(columns, names=["lang", "buckets", "counts"])

    sample = _sample(docs.where(F.col(id_col).isNotNull()), lang_col, id_col, text_col, max_rows)
    counted = written(sample.mapInArrow(count, "lang string, buckets array<int>, counts array<long>"), "ngram-counts")
    n_texts = counted.count()
    if not n_texts:
        return None
    holding = counted.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().toArrow()
    scales = np.full(BUCKETS, 1 + np.log(1 + n_texts))  # n-grams that no training text has
    scales[holding["bucket"].to_numpy()] = 1 + np.log((1 + n_texts) / holding["count"].to_numpy())

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.zeros((len(rows), BUCKETS), np.float32)
        for vector, buckets, counts in zip(vectors, rows["buckets"], rows["counts"], strict=True):
            vector[buckets] = np.log1p(counts) * scales[buckets]
        centroids, least = clustered(_normalised(vectors))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(centroids.astype(np.float64)), "least": least})

    found = counted.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<double>, least double")
    found = found.orderBy("lang", "least").toPandas()
    centroids = np.stack(found["centroid"].to_list()).astype(np.float32)
    return LanguageModel(scales, centroids, found["lang"].to_list(), found["least"].to_numpy())


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` of every row, over its whole text.

    Texts without letters, null ones included, and all texts without a model are ``und``, with score 0 and rejected.
    A rejected text with letters still gets its nearest language. Repeated rows are repeated in
    the result, an empty table gives an empty one, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few centroids per language

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for ids, texts in text_slices(batches):
            for start in range(0, len(texts), 200):
                part = texts[start : start + 200]
                langs, scores, rejected = [UNKNOWN] * len(part), np.zeros(len(part)), np.ones(len(part), bool)
                lettered = [k for k, text in enumerate(part) if known and has_letter(text)]
                if lettered:
                    found, scores[lettered], rejected[lettered] = known.predict([part[k] for k in lettered])
                    for k, lang in zip(lettered, found, strict=True):
                        langs[k] = lang
                columns = [pa.array(ids[start : start + 200], pa.int64()), *(pa.array(x) for x in (langs, scores, rejected))]
                yield pa.record_batch(columns, names=["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        identify, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all ``documents`` by a model that never sees the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")

    def held_out(doc_id):
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0

    found = identify_languages(docs, fit_languages(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")
