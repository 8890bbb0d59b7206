import numpy as np
import pyarrow as pa
from mercato.llm import vectors


def clustered(rng, n_far, sizes, dimensions=16, spread=0.08):
    """Made-up vectors: some alone, others around a few centres."""
    far = rng.normal(size=(n_far, dimensions))
    near = [c + spread * rng.normal(size=(n, dimensions)) for n in sizes for c in rng.normal(size=(1, dimensions))]
    return np.concatenate([far, *near]).astype(np.float32).astype(np.float64)


def check(spark, rows, schema="vec_id bigint, embedding array<double>, label int, unit string"):
    found = vectors.near_vectors(spark.createDataFrame(rows, schema)).collect()
    good = [(r[0], np.array(r[1]) / np.abs(r[1]).max()) for r in rows
            if r[0] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])]
    ids = np.array([i for i, _ in good])
    x = np.array([v / np.linalg.norm(v) for _, v in good]).reshape(len(good), -1)
    links = (x @ x.T >= 0.9) & (ids[:, None] != ids[None, :])
    label = ids.copy()
    while True:
        new = np.minimum(label, np.where(links, label[None, :], 1 << 60).min(axis=1, initial=1 << 60))
        if (new == label).all():
            break
        label = new
    expected = {int(i): (int(n), int(c)) for i, n, c in zip(ids, links.sum(axis=1), label, strict=True)}
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_links"], r["component_id"]) == expected.get(r["vec_id"], (0, r["vec_id"]))


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CHUNK", 150)
    x = clustered(np.random.default_rng(1), 300, [2, 3, 50, 400])
    rows = [(i, v.tolist(), 0, "clash") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1e300] * 16, [1e-300] * 16]
    check(spark, rows + [(5000 + i, v, None, None) for i, v in enumerate(odd)] + [(None, [1.0] * 16, 1, None)])


def test_empty_table(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>")).collect() == []


def test_levels_are_nested_and_cover():
    x = clustered(np.random.default_rng(4), 100, [30, 60])
    x /= np.linalg.norm(x, axis=1)[:, None]
    levels = vectors.cover_levels(x)
    for k, radius in enumerate(vectors.RADII):
        assert (np.linalg.norm(x - x[levels[:, k]], axis=1) <= radius + 1e-3).all()
        assert set(levels[:, k - 1] if k else ()) <= set(levels[:, k])


def test_units_of_vectors_of_several_lengths():
    rng = np.random.default_rng(6)
    rows = [rng.normal(size=n).tolist() for n in (5, 1, 64, 5, 64, 300)]
    odd = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("-inf")]]
    mixed = [r for pair in zip(odd, rows, strict=True) for r in pair]
    batch = pa.record_batch({"vec_id": pa.array(range(12)), "embedding": pa.array(mixed, pa.list_(pa.float64()))})
    scaled = [np.array(r) / np.abs(r).max() for r in rows]
    expected = [u for x in scaled for u in (None, (x / np.sqrt(x @ x)).tobytes())]
    assert vectors._unit_vectors(batch)["unit"] == expected
    assert vectors._unit_vectors(batch.slice(3, 5))["unit"] == expected[3:8]
