"""Regularised linear models of a label on numeric feature columns.

With ``n`` rows, ``s_j`` and ``s_y`` the population standard deviations of
feature ``j`` and of the label, and ``L`` the penalty, the minimised
objectives are those of Spark MLlib's ``LinearRegression`` with an intercept
and standardised features:

* ridge: ``(1/2n) sum (y - b - x.B)^2 + (L / (2 s_y)) sum_j s_j^2 B_j^2``
* lasso: ``(1/2n) sum (y - b - x.B)^2 + L sum_j s_j |B_j|``

MLlib's normal-equation solver gathers the cross-products of the features in
one pass and solves a system the size of the feature list. Scoring rebuilds the
prediction as a native column expression, so it runs inside whole-stage code
generation and any number of models can score one scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.text import quote

VECTOR = "_features"
FITS_AT_ONCE = 8


@dataclass(frozen=True)
class ModelSpec:
    """A named penalty setting. ``elastic_net`` 0 is ridge, 1 is lasso."""

    name: str
    reg_param: float = 0.01
    elastic_net: float = 0.0
    max_iter: int = 100
    tol: float = 1e-6


# Presets: "linear" and "ridge" carry the same L2 penalty and differ only in an iteration
# cap that the closed-form solution does not depend on; lasso runs until it converges.
LINEAR = ModelSpec("linear", reg_param=0.01, elastic_net=0.0, max_iter=100)
RIDGE = ModelSpec("ridge", reg_param=0.01, elastic_net=0.0, max_iter=10)
LASSO = ModelSpec("lasso", reg_param=0.01, elastic_net=1.0, max_iter=10000, tol=1e-12)


@dataclass
class LinearFit:
    spec: ModelSpec
    features: list[str]
    intercept: float
    coefficients: list[float]
    iterations: int = 0

    def prediction(self) -> Column:
        """``intercept + sum(coefficient * feature)`` as a column expression."""
        terms = [f"{float(self.intercept)!r}D"]
        terms += [f"{float(c)!r}D * {quote(name)}" for name, c in zip(self.features, self.coefficients)]
        return F.expr(" + ".join(terms))

    def score(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.prediction())

    def coefficient_rows(self) -> list[tuple]:
        rows = [(self.spec.name, "intercept", 0, float(self.intercept))]
        rows += [
            (self.spec.name, name, i + 1, float(c))
            for i, (name, c) in enumerate(zip(self.features, self.coefficients))
        ]
        return rows


COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)


def assembled(rows: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """``rows`` with their ``features`` as one vector column, next to the columns to ``keep``."""
    assembler = VectorAssembler(inputCols=features, outputCol=VECTOR)
    return assembler.transform(rows.select(*features, *keep)).select(VECTOR, *keep)


def fit_assembled(vectors: DataFrame, features: list[str], spec: ModelSpec, label: str = "label") -> LinearFit:
    """Fit one penalised linear model on rows that ``assembled`` gave."""
    model = LinearRegression(
        featuresCol=VECTOR,
        labelCol=label,
        regParam=spec.reg_param,
        elasticNetParam=spec.elastic_net,
        maxIter=spec.max_iter,
        tol=spec.tol,
        solver="normal",
    ).fit(vectors)
    return LinearFit(
        spec=spec,
        features=list(features),
        intercept=float(model.intercept),
        coefficients=[float(c) for c in model.coefficients.toArray()],
        iterations=int(model.summary.totalIterations),
    )


def fit_linear(train: DataFrame, features: list[str], spec: ModelSpec, label: str = "label") -> LinearFit:
    """Fit one penalised linear model on ``train``."""
    return fit_assembled(assembled(train, features, [label]), features, spec, label)


def fit_many(jobs: list[tuple[DataFrame, ModelSpec]], features: list[str], label: str = "label") -> list[LinearFit]:
    """Fit each ``(vectors, spec)`` of ``jobs`` at the same time, so that the cluster is not idle between short fits.

    All ``vectors`` should be parts of one stored table that ``assembled`` gave.
    """
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        return list(pool.map(lambda job: fit_assembled(job[0], features, job[1], label), jobs))


def coefficient_table(spark: SparkSession, fits: list[LinearFit]) -> DataFrame:
    """``(model, feature, ordinal, coefficient)`` with the intercept as ordinal 0."""
    rows = [r for fit in fits for r in fit.coefficient_rows()]
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)
