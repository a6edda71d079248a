import os

import pytest

from panelkit.plans.supplier import supplier_year_leaderboard

# Top supplier, its prediction and the number of rows returned, computed independently per scale.
EXPECTED = {
    "sf0.001": (4, 44.0670, 7),
    "sf0.01": (98, 47.0032, 20),
    "sf0.1": (18, 55.1656, 20),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_supplier_leaderboard(spark, data_root, scale):
    rows = supplier_year_leaderboard(spark, os.path.join(data_root, scale)).orderBy("rank").collect()
    top, prediction, n = EXPECTED[scale]
    assert len(rows) == n
    assert [r["rank"] for r in rows] == list(range(1, n + 1))
    assert rows[0].l_suppkey == top
    assert round(rows[0].prediction, 4) == prediction
    preds = [r.prediction for r in rows]
    assert preds == sorted(preds, reverse=True)
    assert all(r.n_lines >= 65 for r in rows)
