"""Queries without reference SQL checked against brute force on the small tables:
the approximate engagement percentile and the k-means creator segments."""

from __future__ import annotations

import numpy as np
import pytest

from lapak.operators import models
from lapak.plans.live import sessions_of
from lapak.sources.tables import read_table


@pytest.fixture(scope="module")
def sessions(spark, small_tables):
    return sessions_of(read_table(spark, small_tables, "live_sessions")).persist()


def test_p75_approx_within_rank_bound(sessions):
    row = models.engagement_p75_approx(sessions).first()
    values = np.sort(np.array([r.engagement_rate for r in sessions.select("engagement_rate").collect()]))
    n = len(values)
    assert row.above_count == int((values > row.p75_engagement).sum())
    ranks = np.nonzero(values == row.p75_engagement)[0] + 1
    assert ranks.size > 0
    assert np.min(np.abs(ranks - 0.75 * n)) <= 0.01 * n + 1


def _lloyd(x: np.ndarray, k: int, seed: int, iters: int = 300) -> float:
    rng = np.random.default_rng(seed)
    centers = x[rng.choice(len(x), size=1)]
    while len(centers) < k:  # k-means++ seeding
        d = np.min(((x[:, None, :] - centers[None]) ** 2).sum(-1), axis=1)
        centers = np.vstack([centers, x[rng.choice(len(x), p=d / d.sum())]])
    for _ in range(iters):
        labels = np.argmin(((x[:, None, :] - centers[None]) ** 2).sum(-1), axis=1)
        new = np.array([x[labels == j].mean(0) if np.any(labels == j) else centers[j] for j in range(k)])
        if np.allclose(new, centers):
            break
        centers = new
    return float(((x - centers[labels]) ** 2).sum())


def test_segments_are_a_good_kmeans_fixed_point(sessions):
    seg = models.creator_segments(sessions)
    rows = seg.collect()
    cols = [d for _, d in models.SEGMENT_FEATURES]
    x = np.array([[getattr(r, c) for c in cols] for r in rows], dtype=float)
    mean, sd = x.mean(0), x.std(0)
    z = np.where(sd > 0, (x - mean) / np.where(sd > 0, sd, 1), 0.0)
    labels = np.array([r.segment_id for r in rows])
    k = min(4, len(rows))
    assert set(labels) == set(range(k))
    centers = np.array([z[labels == j].mean(0) for j in range(k)])
    dist = ((z[:, None, :] - centers[None]) ** 2).sum(-1)
    assert np.all(dist[np.arange(len(z)), labels] <= dist.min(1) + 1e-9)
    sse = float(dist[np.arange(len(z)), labels].sum())
    best = min(_lloyd(z, k, s) for s in range(42, 62))
    assert sse <= best * 1.01 + 1e-9
    gmv = [np.mean(x[labels == j, 0]) for j in range(k)]
    assert gmv == sorted(gmv, reverse=True)


def test_regression_agrees_with_mllib(sessions):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    ours = models.revenue_regression(sessions).first()
    data = VectorAssembler(inputCols=["viewers", "engagement_rate"], outputCol="x").transform(sessions)
    fit = LinearRegression(featuresCol="x", labelCol="gmv", regParam=0.0, solver="normal").fit(data)
    assert ours.intercept == pytest.approx(fit.intercept, rel=1e-6, abs=1e-6)
    assert [ours.coef_viewers, ours.coef_engagement] == pytest.approx(list(fit.coefficients), rel=1e-6, abs=1e-9)
    assert ours.r_squared == pytest.approx(fit.summary.r2, rel=1e-6)


def test_few_creators_are_clustered_in_one_task(sessions, monkeypatch):
    tasks, fit = [], models.KMeans.fit
    monkeypatch.setattr(models.KMeans, "fit", lambda self, df: tasks.append(df.rdd.getNumPartitions()) or fit(self, df))
    models.creator_segments(sessions, starts=2)
    assert tasks == [1, 1]
