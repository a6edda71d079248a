"""Quality of documents from their text and from the sites they come from.

A classifier gives each text a probability of being good. Sites (hosts) and
sections of sites (paths) get the mean probability of their documents, pulled
towards the mean of the level above: the fewer documents a site has, the more.
How strongly is estimated from the data (empirical Bayes), by how much sites
differ from each other beyond chance. A document's posterior joins the evidence
of its own text with the mean of the other documents of its section.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.columns import unused
from panelkit.llm.labelled import labelled_texts
from panelkit.llm.storage import written
from panelkit.sources.tables import read_table

#: Most labelled texts that the classifier is trained on.
TRAINING_ROWS = 8_000
#: A document is rejected if it is at least three times as likely bad as good.
MIN_POSTERIOR = 0.25
FEATURES = ("capitals", "symbols", "digits", "word_length", "distinct_words", "repeated_words", "log_words")
#: Class of each character below U+0250: capital, symbol, digit, space, other.
CHARACTERS = np.array(
    [
        0 if c.isupper() else 2 if c.isdigit() else 3 if c.isspace() else 4 if c.isalnum() or c in ".,;:'\"-()?" else 1
        for c in map(chr, range(0x250))
    ]
    + [4],
    np.uint8,
)


def text_features(text: str) -> np.ndarray:
    """Shares and sizes that tell prose from debris, all zero for an empty text."""
    words = text.split()
    if not words:
        return np.zeros(len(FEATURES))
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    capitals, symbols, digits, spaces, _ = np.bincount(CHARACTERS[np.minimum(codes, 0x250)], minlength=5)
    visible = len(codes) - spaces
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return np.array(
        [
            capitals / visible,
            symbols / visible,
            digits / visible,
            min(20.0, visible / len(words)),
            np.log1p(len(set(words))) / np.log1p(len(words)),
            repeats / len(words),
            np.log1p(len(words)),
        ]
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = TRAINING_ROWS,
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on :func:`text_features`.

    If the labels do not hold both classes, every text gets an even chance.
    """
    features = F.udf(lambda text: text_features(text).tolist(), "array<double>")
    rows = (
        labelled_texts(docs, labels, id_col, text_col, label_col, max_rows)
        .select("label", array_to_vector(features("text")).alias("features"))
        .persist()
    )
    try:
        if rows.select("label").distinct().count() < 2:
            return np.zeros(len(FEATURES)), 0.0
        fitted = LogisticRegression(regParam=1e-3).fit(rows)
        return fitted.coefficients.toArray(), fitted.intercept
    finally:
        rows.unpersist()


def add_evidence(docs: DataFrame, weights: np.ndarray, intercept: float, text_col: str = "text") -> DataFrame:
    """``docs`` with ``p_text``, the probability that a text alone is good; null counts as empty."""

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        logits = np.array([text_features(text.as_py()) @ weights + intercept for text in texts], np.float64)
        return pa.array(1 / (1 + np.exp(-np.clip(logits, -8, 8))))

    return docs.withColumn("p_text", probability(F.coalesce(text_col, F.lit(""))))


def _strength(groups: DataFrame, mean, default: float = 10.0) -> float:
    """Documents that the mean of the level above counts for, from the spread of ``groups``.

    Method of moments for beta-distributed site means: the variance between groups
    beyond that expected from ``n`` documents each gives the strength of the prior.
    """
    row = groups.agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("n")).alias("n2"),
        F.count("*").alias("k"),
        F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - mean, 2)).alias("between"),
        F.sum(F.col("s2") - F.col("s") * F.col("s") / F.col("n")).alias("within"),
        F.sum(F.col("n") * mean * (1 - mean)).alias("spread"),
    ).first()
    if not row["n"] or row["k"] < 2 or row["n"] <= row["k"]:
        return default
    noise = row["within"] / (row["n"] - row["k"])
    between = (row["between"] - (row["k"] - 1) * noise) / (row["n"] - row["n2"] / row["n"])
    if between <= 0:
        return 1e6
    return float(np.clip(row["spread"] / row["n"] / between - 1, 1.0, 1e6))


def site_priors(evidence: DataFrame) -> DataFrame:
    """Per ``host`` and ``path``: document count ``n``, sum ``s``, prior ``mean`` and its ``strength``.

    ``evidence`` has ``host``, ``path`` and ``p_text``. Each level is one grouped aggregation.
    """
    sums = (F.count("*").alias("n"), F.sum("p_text").alias("s"), F.sum(F.col("p_text") * F.col("p_text")).alias("s2"))
    paths = written(evidence.groupBy("host", "path").agg(*sums), "path-quality")
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "s", "s2")))
    total = hosts.agg(F.sum("s") / F.sum("n")).first()[0]
    overall = 0.5 if total is None else float(total)
    strength = _strength(hosts, F.lit(overall))
    hosts = hosts.select("host", ((F.col("s") + strength * overall) / (F.col("n") + strength)).alias("mean"))
    paths = paths.join(hosts, "host")
    return written(
        paths.select("host", "path", "n", "s", "mean", F.lit(_strength(paths, F.col("mean"))).alias("strength"), F.lit(overall).alias("overall")),
        "site-priors",
    )


def quality_posteriors(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host: str = "source",
    path: str = "lang",
    label_col: str = "quality",
) -> DataFrame:
    """``docs`` with ``p_text``, ``p_site`` and ``posterior``, each the probability of being good.

    ``host`` and ``path`` are column names or SQL expressions for a document's site and
    the section within it. Documents without a host (or path) share one site (or
    section). A null text counts as empty, repeated rows each count, and an empty
    table gives an empty result. Columns of ``docs`` named like the three new ones are replaced.
    """
    weights, intercept = fit_quality(docs, labels, id_col, text_col, label_col)
    site = {name: F.coalesce(F.expr(x).cast("string"), F.lit("")) for name, x in (("host", host), ("path", path))}
    evidence = add_evidence(docs.select(text_col, *(x.alias(name) for name, x in site.items())), weights, intercept, text_col)
    place, prior = unused(docs, "site"), unused(docs, "site_prior")
    priors = site_priors(evidence.select("host", "path", "p_text")).select(
        F.struct("host", "path").alias(place), F.struct("n", "s", "mean", "strength", "overall").alias(prior)
    )
    known = {name: F.col(f"{prior}.{name}") for name in ("n", "s", "mean", "strength", "overall")}
    others = (known["s"] - F.col("p_text") + known["strength"] * known["mean"]) / (known["n"] - 1 + known["strength"])

    def logit(p):
        return F.log(p / (1 - p))

    log_odds = logit(F.col("p_text")) + logit(F.col("p_site")) - logit(known["overall"])
    return (
        add_evidence(docs.withColumn(place, F.struct(*(x.alias(name) for name, x in site.items()))), weights, intercept, text_col)
        .join(priors, place)
        .withColumn("p_site", F.least(F.greatest(others, F.lit(1e-4)), F.lit(1 - 1e-4)))
        .withColumn("posterior", 1 / (1 + F.exp(-log_odds)))
        .drop(place, prior)
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posterior quality of all ``documents`` and whether each is kept."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality_posteriors(docs, labels).select(
        "doc_id", "p_text", "p_site", "posterior", (F.col("posterior") >= MIN_POSTERIOR).alias("kept")
    )
