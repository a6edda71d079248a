"""Ranked lexical search: the best documents for each of a set of queries.

A document earns an impact for every query term it holds: more for rare terms, for
repeated ones and in short documents. The search reads impact lists, one per term,
which hold the documents from the highest impact down.

The Best Position Algorithm reads all lists of a query from the top. A document that it
meets is scored at once by direct accesses to the other lists, which also marks the
document's places there as seen. In each list the first place not seen yet bounds the impact of all
documents that were not met, so the search ends as soon as the sum of these bounds lies
strictly below the score of the last document that counts. Documents met by direct access push
that place further down than reading alone.

Every task searches its own documents with what it has found so far as the score to beat, and the
results of all tasks are ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import written
from panelkit.sources.tables import read_table

RESULTS = 20
#: Terms of the queries that are searched together; larger query sets take several passes over the documents.
TERMS_PER_PASS = 200_000
#: Impacts are whole numbers below this power of two before a term's weight is applied.
IMPACT_BITS = 20
#: Places read from each list in the first step of a search; each further step reads twice as many.
FIRST_STEP = 16
#: In UTF-8: letters and digits in lower case, bytes of other scripts as they are, all else as a space.
_TERM_BYTES = bytes(c if c >= 0x80 else ord(chr(c).lower()) if chr(c).isalnum() else 0x20 for c in range(256))


def text_terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return text.translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Queries:
    """A set of queries: their ids, their terms (numbers in ``vocabulary``) and how often each term occurs."""

    ids: list[int]
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    vocabulary: dict[bytes, int]


def _query_sets(queries: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """The queries in sets of bounded size; those without an id or terms are left out."""
    found = Queries([], [], [], {})
    rows = queries.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna()
    rows = rows.groupBy("id").agg(F.concat_ws(" ", F.collect_set("text")))
    for key, text in rows.toLocalIterator():
        counts = Counter(text_terms(text.encode()))
        if not counts:
            continue
        found.ids.append(key)
        found.terms.append(np.array([found.vocabulary.setdefault(t, len(found.vocabulary)) for t in counts], np.int64))
        found.repeats.append(np.array(list(counts.values()), np.int64))
        if len(found.vocabulary) >= TERMS_PER_PASS:
            yield found
            found = Queries([], [], [], {})
    if found.ids:
        yield found


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc``, its number of terms ``n``, and which ``terms`` of the vocabulary it holds how often (``counts``)."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            docs, sizes, ends, terms, counts = [], [], [0], [], []
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                words = text_terms(text.as_buffer().to_pybytes()) if text.is_valid else []
                if words:
                    held = Counter(map(number, words))
                    held.pop(None, None)
                    terms += held.keys()
                    counts += held.values()
                    docs.append(doc.as_py())
                    sizes.append(len(words))
                    ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.record_batch([pa.array(docs, pa.int64()), pa.array(sizes, pa.int64()), *lists], names=["doc", "n", "terms", "counts"])

    return docs.mapInArrow(index, "doc long, n long, terms array<int>, counts array<int>")


class ImpactLists:
    """The impact lists of one block of documents, which are numbered from 0."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        """One posting per term and document, in any order."""
        order = np.argsort((terms << IMPACT_BITS) + (1 << IMPACT_BITS) - 1 - impacts)
        self.terms, self.docs, self.impacts = terms[order], docs[order], impacts[order]
        keys = (self.terms << 32) + self.docs
        self.places = np.argsort(keys)
        self.keys = keys[self.places]

    def search(self, terms: np.ndarray, weights: np.ndarray, n_docs: int, top: Top) -> None:
        """Add to ``top`` the best documents for different ``terms``, each with its weight."""
        starts, ends = np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, "right")
        used = (starts < ends) & (weights > 0)
        terms, weights, starts, ends = terms[used], weights[used], starts[used], ends[used]
        # Local places: the lists of the query one after the other.
        first = np.concatenate([[0], np.cumsum(ends - starts)])
        seen = np.zeros(first[-1], bool)
        met = np.zeros(n_docs, bool)
        best, step = starts.copy(), FIRST_STEP
        while (best < ends).any():
            read = np.concatenate([self.docs[b : min(b + step, e)] for b, e in zip(best, ends)])
            new = np.unique(read[~met[read]])
            met[new] = True
            keys = (terms[:, None] << 32) + new
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            row, column = np.nonzero(self.keys[at] == keys)
            place = self.places[at[row, column]]
            scores = np.zeros(len(new), np.int64)
            np.add.at(scores, column, self.impacts[place] * weights[row])
            seen[place - starts[row] + first[row]] = True
            top.add(new, scores)
            for k, (b, s, e) in enumerate(zip(best, starts, ends)):
                unseen = ~seen[b - s + first[k] : first[k + 1]]
                best[k] = b + int(unseen.argmax()) if unseen.any() else e
            still = best < ends
            if (self.impacts[best[still]] * weights[still]).sum() < top.least:
                break
            step *= 2


class Top:
    """The best documents of one query so far: highest score first, then smallest id."""

    def __init__(self, size: int):
        self.size, self.ids, self.scores = size, np.empty(0, np.int64), np.empty(0, np.int64)
        self.names = self.ids

    @property
    def least(self) -> int:
        """The score that a further document must reach: that of the last one, or above 0 if places are free."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Offer documents by their numbers in ``names``."""
        good = scores >= self.least
        if good.any():
            ids, scores = np.concatenate([self.ids, self.names[docs[good]]]), np.concatenate([self.scores, scores[good]])
            order = np.lexsort((ids, -scores))[: self.size]
            self.ids, self.scores = ids[order], scores[order]


def _searched(postings: DataFrame, queries: Queries, results: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of the best documents of every task."""
    n_docs, n_terms = postings.agg(F.count("*"), F.sum("n")).first()
    holding = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(queries.vocabulary), np.int64)
    for term, df in zip(*(holding.column(c).to_pylist() for c in ("term", "count")), strict=True):
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    asked = postings.sparkSession.sparkContext.broadcast((queries.ids, queries.terms, queries.repeats, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, repeats, weights = asked.value
        tops = [Top(results) for _ in ids]
        for batch in batches:
            held = batch.column(2)
            doc = np.repeat(np.arange(len(batch)), np.diff(held.offsets.to_numpy()))
            count = batch.column(3).flatten().to_numpy().astype(np.int64)
            length = 75 + 25 * batch.column(1).to_numpy() * n_docs // n_terms
            impacts = 10**9 * count // (1000 * count + 12 * length[doc])
            lists = ImpactLists(held.flatten().to_numpy().astype(np.int64), doc, impacts)
            if len(doc):
                for top, query, times in zip(tops, terms, repeats, strict=True):
                    top.names = batch.column(0).to_numpy()
                    lists.search(query, weights[query] * times, len(batch), top)
        item = np.repeat(np.array(ids, np.int64), [len(top.ids) for top in tops])
        columns = [item, *(np.concatenate([getattr(top, x) for top in tops]) for x in ("ids", "scores"))]
        yield pa.record_batch([pa.array(x) for x in columns], names=["item_id", "doc_id", "score"])

    return postings.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    results: int = RESULTS,
) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the best documents for each query.

    A term weighs ``floor(1000 ln((2 N + 2) / (2 df + 1)))`` among ``N`` documents with terms, of which ``df``
    hold it. Equal scores are ranked by the smaller id. Documents that share no term of any
    weight with a query are no results, so null and empty texts never are, and neither are rows without an id. Rows
    that repeat an id are searched as documents of their own. Queries without an id or
    terms have no results, rows that repeat a query's id are one query with all their different texts, and without
    documents or queries the result is empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col)).where("doc IS NOT NULL")
    found = [
        written(_searched(written(_postings(texts, asked.vocabulary), "postings"), asked, results), "search-results")
        for asked in _query_sets(queries, query_id_col, query_text_col)
    ]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= results).select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty ``documents`` that share most with each question of ``benchmark``."""
    return ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
