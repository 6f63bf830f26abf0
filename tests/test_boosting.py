"""Boosting several learning rates together gives what each gives alone, in few passes."""

import numpy as np
from pyspark.ml.linalg import Vectors

from sparkyard.operators import boosting


def test_rates_share_their_passes(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 2))
    rows = spark.createDataFrame([(Vectors.dense(v), float(v[0] * v[1] + v[0]), i % 3 > 0) for i, v in enumerate(x.tolist())],
                                 ["features", "y", "fit"])
    alone = [boosting.boosting_curves(rows, "y", [eta], 7, 2)[0] for eta in (0.5, 0.1)]
    tables = []
    monkeypatch.setattr(boosting, "job_dir", lambda s, n, make=boosting.job_dir: tables.append(make(s, n)) or tables[-1])
    together = boosting.boosting_curves(rows, "y", [0.5, 0.1], 7, 2)
    np.testing.assert_allclose(together, alone, rtol=1e-9)
    assert len(tables) == 2
    assert together[0][-1] < together[0][0]
