"""Similar vectors against all pairs, with cells so small that groups cross their borders."""

import numpy as np
import pytest

from simlytics.llm.similar_vectors import similar_vectors


@pytest.mark.parametrize("cell", [15, 1000])
def test_matches_all_pairs(spark, cell):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 6))
    vectors = {i: (int(i % 2), (centres[i % 12] + rng.normal(size=6) * rng.choice([0.05, 0.15, 1])).tolist())
               for i in range(400)}
    vectors |= {i: (0, vectors[8][1]) for i in range(400, 440)}
    odd = {500: (None, vectors[8][1]), 501: (0, None), 502: (0, [0.0] * 6), 503: (0, [None] * 6),
           504: (0, [float("nan")] * 6), 505: (0, [float("inf")] * 6), 506: (0, []), 507: (0, [1.0]), 508: (0, [1e300])}
    rows = [(i, *v) for i, v in (vectors | odd).items()] + [(3, *vectors[3]), (None, *vectors[3])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    table = table.selectExpr("*", "0 as cell", "'x' as kind")
    found = {r.vec_id: tuple(r)[1:] for r in similar_vectors(table, cell=cell).collect()}

    ids = sorted(vectors)
    units = np.array([vectors[i][1] for i in ids])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([vectors[i][0] for i in ids])
    similar = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    group = np.array(ids)
    for _ in ids:
        group = np.where(similar, group, 10**6).min(axis=1)
    expected = {i: (int(similar[n].sum()) - 1, int(group[n]), group[n] == i) for n, i in enumerate(ids)}
    expected |= {i: (0, i, True) for i in odd}
    expected[507] = (1, 507, True)
    expected[508] = (1, 507, False)
    assert found == expected
    assert similar_vectors(table.limit(0)).count() == 0
