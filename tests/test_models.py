import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators.evaluation import regression_metrics
from panelkit.operators.models import LASSO, LINEAR, RIDGE, ModelSpec, fit_linear

FEATURES = ["x1", "x2", "x3"]


def brute_ridge(X, y, lam):
    n = len(y)
    mx, my = X.mean(0), y.mean()
    C = (X - mx).T @ (X - mx) / n
    c = (X - mx).T @ (y - my) / n
    B = np.linalg.solve(C + lam / y.std() * np.diag(np.diag(C)), c)
    return my - B @ mx, B


def brute_lasso(X, y, lam):
    n = len(y)
    mx, my = X.mean(0), y.mean()
    C = (X - mx).T @ (X - mx) / n
    c = (X - mx).T @ (y - my) / n
    sj = np.sqrt(np.diag(C))
    B = np.zeros(X.shape[1])
    for _ in range(100000):
        old = B.copy()
        for j in range(len(B)):
            r = c[j] - C[j] @ B + C[j, j] * B[j]
            B[j] = np.sign(r) * max(abs(r) - lam * sj[j], 0.0) / C[j, j]
        if np.max(np.abs(B - old)) < 1e-15:
            break
    return my - B @ mx, B


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(7)
    X = rng.normal(size=(300, 3)) * [1.0, 5.0, 0.2] + [0.0, 10.0, 1.0]
    y = 2.0 * X[:, 0] - 0.3 * X[:, 1] + 0.01 * X[:, 2] + rng.normal(scale=0.5, size=300)
    rows = [tuple(map(float, r)) + (float(t),) for r, t in zip(X, y)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, label double")
    return df, X, y


def test_ridge_matches_closed_form(data):
    df, X, y = data
    fit = fit_linear(df, FEATURES, RIDGE)
    b, B = brute_ridge(X, y, 0.01)
    assert np.allclose(fit.coefficients, B, atol=1e-10)
    assert abs(fit.intercept - b) < 1e-9


def test_linear_preset_equals_ridge(data):
    df, _, _ = data
    a, b = fit_linear(df, FEATURES, LINEAR), fit_linear(df, FEATURES, RIDGE)
    assert np.allclose(a.coefficients, b.coefficients, atol=1e-12)


@pytest.mark.parametrize("lam", [0.01, 0.3])
def test_lasso_matches_coordinate_descent(data, lam):
    df, X, y = data
    spec = ModelSpec("lasso", reg_param=lam, elastic_net=1.0, max_iter=LASSO.max_iter, tol=LASSO.tol)
    fit = fit_linear(df, FEATURES, spec)
    b, B = brute_lasso(X, y, lam)
    assert np.allclose(fit.coefficients, B, atol=1e-6)
    assert abs(fit.intercept - b) < 1e-5
    assert [abs(c) < 1e-6 for c in fit.coefficients] == [abs(c) < 1e-12 for c in B]


def test_small_line_fit(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1) for x in range(1, 5)], "x double, label double")
    ridge = fit_linear(df, ["x"], RIDGE)
    assert round(ridge.coefficients[0], 6) == 1.991096 and round(ridge.intercept, 6) == 1.022261
    lasso = fit_linear(df, ["x"], ModelSpec("lasso", 0.01, 1.0, 10000, 1e-12))
    assert round(lasso.coefficients[0], 6) == 1.991056 and round(lasso.intercept, 6) == 1.022361


def test_prediction_expression_and_metrics(data):
    df, X, y = data
    fit = fit_linear(df, FEATURES, RIDGE)
    scored = fit.score(df)
    pred = np.array([r.prediction for r in scored.select("prediction").collect()])
    assert np.allclose(pred, fit.intercept + X @ np.array(fit.coefficients))
    m = regression_metrics(scored).first()
    err = y - pred
    assert m.n_test == len(y)
    assert abs(m.rmse - np.sqrt(np.mean(err ** 2))) < 1e-9
    assert abs(m.r2 - (1 - np.sum(err ** 2) / np.sum((y - y.mean()) ** 2))) < 1e-9


def test_r2_null_for_constant_labels(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "label double, prediction double")
    assert regression_metrics(df).first().r2 is None


def test_units_do_not_matter(data):
    """A feature in tiny units, or far from zero with little spread, keeps its share of the prediction."""
    df, _, _ = data
    plain = fit_linear(df, FEATURES, RIDGE).coefficients
    tiny = fit_linear(df.withColumn("x1", F.col("x1") * 1e-7), FEATURES, RIDGE).coefficients
    far = fit_linear(df.withColumn("x1", F.col("x1") + 1e6), FEATURES, RIDGE).coefficients
    assert np.allclose(tiny[0] * 1e-7, plain[0], rtol=1e-6)
    assert np.allclose(far[0], plain[0], rtol=1e-3)


def test_constant_feature_gets_zero(spark):
    rows = [(float(i), 3.0, 2.0 * i + 1.0) for i in range(10)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, label double")
    fit = fit_linear(df, ["x1", "x2"], RIDGE)
    assert fit.coefficients[1] == 0.0


def test_finite_rows_drop_bad_features_and_labels(spark):
    from panelkit.operators.features import finite_rows

    rows = [(1.0, 2.0, 1.0), (None, 2.0, 1.0), (float("nan"), 2.0, 1.0), (float("inf"), 2.0, 1.0),
            (1.0, float("-inf"), 1.0), (1.0, 2.0, None), (3.0, 4.0, 2.0)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, label double")
    kept = finite_rows(df, ["x1", "x2"]).collect()
    assert [(r.x1, r.x2, r.label) for r in kept] == [(1.0, 2.0, 1.0), (3.0, 4.0, 2.0)]


def test_iteration_cap_is_honoured(data):
    df, _, _ = data
    capped = fit_linear(df, FEATURES, ModelSpec("lasso", 0.3, 1.0, max_iter=3, tol=1e-12))
    assert capped.iterations <= 3 < fit_linear(df, FEATURES, ModelSpec("lasso", 0.3, 1.0, 1000, 1e-12)).iterations
