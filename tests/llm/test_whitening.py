"""Whitened embeddings against numpy's covariances and plain sums over small made-up vectors."""

import math

import numpy as np

from learnlake.llm import queries, whitening

KINDS = "vec_id long, embedding array<float>, whitened string"


def made_up_rows(n=400, size=6, seed=1):
    rng = np.random.default_rng(seed)
    mixed = rng.normal(0, 1, (n, size)) @ rng.normal(0, 2, (size, size)) + 5
    rows = [(i, [float(np.float32(x)) for x in v], "kept") for i, v in enumerate(mixed)]
    odd = [None, [], [1.0] * (size - 1), [None] + [1.0] * (size - 1), [math.inf] + [0.0] * (size - 1),
           [math.nan] * size, [1e30] * size]
    return rows + [(1000 + i, v, None) for i, v in enumerate(odd)] + [rows[3], rows[3], (None, rows[4][1], None)]


def expected(rows, size=6):
    good = [(i, v) for i, v, _ in rows if v and len(v) == size and all(x is not None and abs(x) < 1e10 for x in v)]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v in good], object)
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.astype(float).T, bias=True)
    return [i for i, _ in good], ((n * x - sums) ** 2).sum(axis=1), x.astype(float) - x.astype(float).mean(axis=0), covariance


def test_query_matches_numpy(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, KINDS).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    ids, deviation, centred, covariance = expected(rows)
    got = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 6 * len(ids) and {r.n for r in got} == {len(ids)}
    assert sorted((str(r.vec_id), r.deviation) for r in got if r.component == 1) == sorted(zip(map(str, ids), deviation))
    assert max(r.identity_error for r in got) < 1e-9
    variance, directions = np.linalg.eigh(covariance)
    for k in range(6):
        want = dict(zip(ids, centred @ directions[:, -1 - k] / np.sqrt(variance[-1 - k])))
        mine = {r.vec_id: r for r in got if r.component == k + 1}
        sign = np.sign(want[0] * mine[0].whitened)
        assert all(abs(sign * mine[i].whitened - want[i]) < 1e-6 for i in want)
        assert abs(mine[0].explained - variance[-1 - k] / variance.sum()) < 1e-9


def test_covariances_are_exact_also_for_large_entries(spark):
    rows = [(i, [float(v) * 2**28, float(v * v), 1.0]) for i, v in enumerate([3, -5, 8, 8, 13, -21])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    model = whitening.Whitening.fit(df)
    assert len(model.variance) == 1  # next to the first dimension the second is a rounding error
    x = np.array([[math.floor(64 * c) for c in v] for _, v in rows], object)
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(df, model).collect()}
    assert got == dict(enumerate(deviation))


def test_columns_and_tables_without_variance(spark, tmp_path):
    df = spark.createDataFrame(made_up_rows(), KINDS)
    out = whitening.whiten(df, whitening.Whitening.fit(df, components=2))
    assert out.columns == ["vec_id", "embedding", "whitened", "deviation", "whitened_"]
    alike = spark.createDataFrame([(1, [1.0, 2.0], None)] * 3, KINDS)
    assert [(r.deviation, r.whitened_) for r in whitening.whiten(alike, whitening.Whitening.fit(alike)).collect()] == [(0, [])] * 3
    for name, part in (("alike", alike), ("none", alike.where("vec_id < 0")), ("useless", df.where("vec_id = 1000"))):
        part.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert queries.whitened_embeddings(spark, f"{tmp_path}/{name}").count() == 0
