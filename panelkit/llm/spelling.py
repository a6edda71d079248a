"""Spelling variants of words, grouped under their most frequent form.

Words are near if one inserted, deleted or replaced character sets them apart. To find such pairs
without comparing all words, the longer word of a pair contributes disjoint chunks, its two halves, and the
other one the grams at all places where such a chunk may stand, which one edit shifts by at most
one. An edit touches one chunk only, so the other one is found among the grams.

Halves such as a common ending are shared by very many words. The half that the edit touched
is therefore cut in two in the same way, and both preserved chunks together are the key of the join:
all of the word but one quarter. The pairs that share a key are verified by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.storage import written

#: Shortest words that are compared, and least occurrences.
MIN_LENGTH, MIN_COUNT = 6, 5
#: A form occurs at least so many times as often as its variant.
FACTOR = 5
#: Maximal runs of Latin letters.
RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_words(docs: DataFrame, text_col: str = "text", min_length: int = 1) -> DataFrame:
    """The columns of ``docs`` and each ``run`` of at least ``min_length`` Latin letters in its text, with A-Z lower-cased.

    Null and empty texts have none.
    """
    run = F.explode(F.regexp_extract_all(text_col, F.lit(RUN[:-1] + f"{{{min_length},}}"), F.lit(0)))
    return docs.select(*docs.columns, run.alias("run")).withColumn(
        "run", F.when(F.col("run").rlike("[A-Z]"), F.translate("run", CAPITALS, CAPITALS.lower())).otherwise(F.col("run"))
    )


def _keys(longer: bool) -> Column:
    """The keys of a word: its length as the ``longer`` word of a pair, the quarter left out, and the chunks around it.

    The other word of a pair takes the place of one that is as long or one character longer.
    """

    def of(extra: int) -> list[Column]:
        size = F.length("word") + extra
        edges = [F.floor(size * k / 4).cast("int") for k in range(5)]
        return [
            F.struct(
                size.alias("size"),
                F.lit(k).alias("quarter"),
                F.substring("word", F.lit(1), edges[k]).alias("before"),
                F.substring("word", edges[k + 1] + 1 - extra, size).alias("after"),
            )
            for k in range(4)
        ]

    return F.array(*(of(0) if longer else of(0) + of(1)))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of different ``words`` (``word``, ``n``) one edit apart, in both directions: the same and ``other``, ``other_n``."""
    long, short = (
        words.select(F.col("word").alias(name), F.col("n").alias(f"{name}_n"), F.explode(_keys(name == "a")).alias("key"))
        for name in "ab"
    )
    # Of two words of one length, the first one in order contributes the chunks.
    ordered = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))
    pairs = long.join(short, "key").where(ordered & (F.levenshtein("a", "b", 1) == 1)).drop("key").distinct()
    pairs = written(pairs, "near-words")
    turned = pairs.select("b", "b_n", "a", "a_n")
    return pairs.select("a", "a_n", "b", "b_n").union(turned).toDF("word", "n", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every word with a ``form``: the end of the chain of forms.

    A form is several times as frequent as its variant, so chains are short, and each turn halves them.
    """
    ends = forms.select("word", F.col("form").alias("root"))
    while True:
        ends = written(ends, "word-roots")
        further = ends.join(ends.toDF("root", "next"), "root")
        if further.isEmpty():
            return ends
        ends = ends.join(ends.toDF("root", "next"), "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    occurrences: DataFrame,
    word_col: str = "word",
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    factor: int = FACTOR,
) -> DataFrame:
    """``word``, its ``form`` and ``root``, its count ``n``, the number of near words ``n_near`` and the form's ``form_n``.

    ``occurrences`` has one row for each time a word occurs. Words of at least ``min_length`` characters and
    ``min_count`` occurrences are compared. A word's form is its most frequent near word, the first in order among
    equal ones, if it occurs ``factor`` times as often. Following forms to the end gives the root; a word without a
    form is its own. Null and empty words are left out, and an empty table gives an empty result.
    """
    if min_length < 4:
        raise ValueError("words of fewer than four characters have no four chunks")
    words = occurrences.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length)
    words = written(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other"))).alias("best")
    near = near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.order") >= factor * F.col("n")
    near = written(
        near.select(
            "word",
            "n_near",
            F.when(frequent, F.col("best.other")).alias("form"),
            F.when(frequent, -F.col("best.order")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(near.where("form IS NOT NULL"))
    found = words.join(near, "word", "left").join(roots, "word", "left")
    return found.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        "form_n",
    )
