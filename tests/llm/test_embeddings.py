import numpy as np

import tidyspark.llm.embeddings as embeddings
from tidyspark.llm.embeddings import near_vectors, similar_pairs

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def test_bounds_lose_no_pair():
    rng = np.random.default_rng(11)
    base = rng.normal(size=(60, 1500))
    x = np.concatenate([base, base + rng.normal(size=base.shape) * 0.4])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for threshold in (0.9, 0.93, 0.99999):
        assert set(zip(*map(np.ndarray.tolist, similar_pairs(x, x, threshold)), strict=True)) == {
            (i, j) for i in range(len(x)) for j in range(len(x)) if x[i] @ x[j] >= threshold
        }


def by_comparing_all(rows: list[tuple]) -> list[tuple]:
    unit = []
    for _, v, label, _ in rows:
        a = np.array([np.nan if c is None else c for c in v] if v else [np.nan], np.float32).astype(float)
        good = label is not None and np.isfinite(a).all() and a.any()
        unit.append(a / np.linalg.norm(a) if good else None)
    near = lambda i, j: unit[i] is not None and unit[j] is not None and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.93
    links = [[j for j in range(len(rows)) if j != i and near(i, j)] for i in range(len(rows))]
    label = list(range(len(rows)))
    for _ in rows:
        label = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(rows))]
    least = {g: min(r[0] for r, x in zip(rows, label, strict=True) if x == g) for g in label}
    return sorted((r[0], len(x), least[g], least[g] == r[0]) for r, x, g in zip(rows, links, label, strict=True))


def test_groups_equal_those_of_comparing_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.25).tolist(), int(rng.integers(3)), "x") for i in range(240)]
    rows += [(300 + i, rows[5][1], rows[5][2], "x") for i in range(30)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3, [2.0] * 3, [3e38] * 16, [1e-40] * 16]
    rows += [(400 + i, v, 1, "x") for i, v in enumerate(odd)] + [(500, rows[0][1], None, "x"), (501, rows[0][1], None, "x")]
    for tile in (1024, 20):  # one tile for each label, and many
        monkeypatch.setattr(embeddings, "TILE", tile)
        found = near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
        assert sorted(map(tuple, found)) == by_comparing_all(rows)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
