"""Plain NumPy versions of the penalised least-squares fits, for checking the Spark jobs."""

import numpy as np


def moments(X, y):
    n = len(y)
    mx, my = X.mean(0), y.mean()
    C = (X - mx).T @ (X - mx) / n
    c = (X - mx).T @ (y - my) / n
    return mx, my, C, c, y.std()


def ridge(X, y, lam):
    mx, my, C, c, sy = moments(X, y)
    B = np.linalg.solve(C + lam / sy * np.diag(np.diag(C)), c)
    return my - B @ mx, B


def lasso(X, y, lam, sweeps=200000):
    mx, my, C, c, _ = moments(X, y)
    if lam == 0:
        B = np.linalg.solve(C, c)
        return my - B @ mx, B
    sj = np.sqrt(np.diag(C))
    B = np.zeros(X.shape[1])
    for _ in range(sweeps):
        old = B.copy()
        for j in range(len(B)):
            r = c[j] - C[j] @ B + C[j, j] * B[j]
            B[j] = np.sign(r) * max(abs(r) - lam * sj[j], 0.0) / C[j, j]
        if np.max(np.abs(B - old)) < 1e-14:
            break
    return my - B @ mx, B


def metrics(y, pred):
    err = y - pred
    sst = np.sum((y - y.mean()) ** 2)
    return np.sqrt(np.mean(err ** 2)), (1 - np.sum(err ** 2) / sst) if sst > 0 else None
