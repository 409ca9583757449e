"""Statistics and models over scored live sessions: creator segments (k-means),
segment summaries, a revenue regression, the metric correlation matrix, the
automatic insights and an approximate engagement percentile."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapak.functions.numbers import nan_to_null
from lapak.functions.ordering import FILE_ORDER
from lapak.functions.stats import exact_quantiles
from lapak.session import written

log = logging.getLogger(__name__)

SEGMENT_FEATURES = (("gmv", "gmv_mean"), ("viewers", "viewers_mean"), ("engagement_rate", "engagement_mean"),
                    ("revenue_per_viewer", "rpv_mean"), ("conversion_rate", "conversion_mean"))
# Segment names, given to clusters in descending order of mean GMV.
SEGMENT_NAMES = ("Power Players", "Consistent Performers", "Rising Stars", "Niche Specialists")
# A pass of k-means over so many takes a task well under a second.
CREATORS_PER_TASK = 100_000

CORRELATION_METRICS = ("gmv", "viewers", "engagement_rate", "revenue_per_viewer", "conversion_rate", "score")


def creator_features(sessions: DataFrame) -> DataFrame:
    """Per creator: mean GMV, viewers, engagement, revenue per viewer and conversion."""
    return sessions.groupBy("creator").agg(*[F.avg(src).alias(dst) for src, dst in SEGMENT_FEATURES])


def standardise(df: DataFrame, columns: list[str], prefix: str = "_z_") -> DataFrame:
    """(x - mean) / population standard deviation per column; a constant column gives 0."""
    stats = df.agg(*[e for c in columns for e in (
        F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}"),
        F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"))])
    out = df.crossJoin(F.broadcast(stats))
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", F.when(F.col(f"_lo_{c}") == F.col(f"_hi_{c}"), F.lit(0.0))
                             .otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")))
    return out.drop(*stats.columns)


def creator_segments(sessions: DataFrame, max_k: int = 4, starts: int = 10, seed: int = 42,
                     max_iter: int = 300, parallelism: int = 4) -> DataFrame:
    """Cluster creators on standardised mean metrics with k-means, k = min(max_k, creators).

    Fewer than three creators give no rows. The best of ``starts`` runs (seeds
    seed, seed + 1, ...) by within-cluster sum of squares is kept, each run
    iterated until no centre moves by more than rounding errors do; up to ``parallelism`` runs are fitted at once as
    concurrent Spark jobs over the cached features, in few tasks since each run passes over them many times. Clusters are numbered by
    descending mean GMV of their members and named in that order.
    """
    feats = written(creator_features(sessions), "creator-features")
    n = feats.count()
    feature_cols = [dst for _, dst in SEGMENT_FEATURES]
    empty = feats.limit(0).select(*["creator", *feature_cols],
                                  F.lit(None).cast("int").alias("segment_id"),
                                  F.lit(None).cast("string").alias("segment_name"))
    if n < 3:
        log.info("fewer than three creators: no segments")
        return empty
    k = min(max_k, n)
    z = standardise(feats.coalesce(-(-n // CREATORS_PER_TASK)), feature_cols)
    vec = VectorAssembler(inputCols=[f"_z_{c}" for c in feature_cols], outputCol="_features").transform(z)
    vec = vec.select("creator", *feature_cols, "_features").persist()
    try:
        vec.count()

        def fit(s: int):
            model = KMeans(k=k, seed=s, maxIter=max_iter, tol=1e-9, featuresCol="_features",
                           predictionCol="_cluster").fit(vec)
            if model.summary.numIter >= max_iter:
                log.warning("k-means with seed %s did not settle within %s iterations", s, max_iter)
            return model.summary.trainingCost, s, model

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fits = list(pool.map(fit, range(seed, seed + starts)))
        best_cost, _, best_model = min(fits, key=lambda f: (f[0], f[1]))
        assigned = written(best_model.transform(vec).select("creator", *feature_cols, "_cluster"), "creator-clusters")
    finally:
        vec.unpersist()
    # one row per cluster: at most max_k rows
    order = assigned.groupBy("_cluster").agg(F.avg("gmv_mean").alias("_cluster_gmv"))
    order = order.withColumn("segment_id", (F.row_number().over(
        Window.orderBy(F.col("_cluster_gmv").desc(), F.col("_cluster").asc())) - 1).cast("int"))
    names = F.element_at(F.array(*[F.lit(x) for x in SEGMENT_NAMES]), F.col("segment_id") + 1)
    order = order.withColumn("segment_name", names)
    out = assigned.join(F.broadcast(order.select("_cluster", "segment_id", "segment_name")), "_cluster")
    return out.select("creator", *feature_cols, "segment_id", "segment_name")


def attach_segments(sessions: DataFrame, segments: DataFrame) -> DataFrame:
    """Each session with its creator's segment id and name (null without one)."""
    return sessions.join(segments.select("creator", "segment_id", "segment_name"), "creator", "left")


def segment_summary(sessions: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment, over sessions: session count and mean GMV, viewers,
    engagement and score. Creators without a segment are left out."""
    joined = sessions.join(segments.select("creator", "segment_id", "segment_name"), "creator")
    return joined.groupBy("segment_id", "segment_name").agg(
        F.count(F.lit(1)).cast("long").alias("session_count"),
        F.avg("gmv").alias("gmv_mean"), F.avg("viewers").alias("viewers_mean"),
        F.avg("engagement_rate").alias("engagement_mean"), F.avg("score").alias("score_mean"))


def revenue_regression(sessions: DataFrame) -> DataFrame:
    """Least squares fit of GMV on viewers and engagement, with predictions.

    Only when there are more than 10 sessions. The fit uses one aggregate of
    means, variances and covariances; collinear predictors (such as engagement
    all 0) give the minimum-norm coefficients, whose predictions are still the
    unique least-squares fit. r_squared is null when GMV is constant.
    """
    x1, x2, y = F.col("viewers"), F.col("engagement_rate"), F.col("gmv")
    m = sessions.agg(
        F.count(F.lit(1)).alias("_n"), F.avg(x1).alias("_m1"), F.avg(x2).alias("_m2"), F.avg(y).alias("_my"),
        F.var_pop(x1).alias("_a"), F.var_pop(x2).alias("_c"), F.covar_pop(x1, x2).alias("_b"),
        F.covar_pop(x1, y).alias("_d1"), F.covar_pop(x2, y).alias("_d2"),
        F.min(y).alias("_ylo"), F.max(y).alias("_yhi"))
    a, b, c, d1, d2 = (F.col(n) for n in ("_a", "_b", "_c", "_d1", "_d2"))
    det = a * c - b * b
    trace = a + c
    full_rank = det > F.lit(1e-12) * a * c
    beta1 = (F.when(full_rank, (c * d1 - b * d2) / det)
             .when(trace > 0, (a * d1 + b * d2) / (trace * trace)).otherwise(F.lit(0.0)))
    beta2 = (F.when(full_rank, (a * d2 - b * d1) / det)
             .when(trace > 0, (b * d1 + c * d2) / (trace * trace)).otherwise(F.lit(0.0)))
    coef = m.where(F.col("_n") > 10).select(
        "_ylo", "_yhi", beta1.alias("coef_viewers"), beta2.alias("coef_engagement"), "_m1", "_m2", "_my")
    coef = coef.withColumn("intercept", F.col("_my") - F.col("coef_viewers") * F.col("_m1")
                           - F.col("coef_engagement") * F.col("_m2"))
    pred = sessions.select(*FILE_ORDER, "gmv", "viewers", "engagement_rate").crossJoin(F.broadcast(coef))
    pred = pred.withColumn("predicted_gmv", F.col("intercept") + F.col("coef_viewers") * x1
                           + F.col("coef_engagement") * x2)
    fit = pred.agg(F.sum((y - F.col("predicted_gmv")) ** 2).alias("_sse"),
                   F.sum((y - F.col("_my")) ** 2).alias("_sst"),
                   F.least(F.min("gmv"), F.min("predicted_gmv")).alias("range_min"),
                   F.greatest(F.max("gmv"), F.max("predicted_gmv")).alias("range_max"),
                   F.first("_ylo").alias("_ylo"), F.first("_yhi").alias("_yhi"))
    fit = fit.withColumn("r_squared", F.when(F.col("_ylo") != F.col("_yhi"),
                                              F.lit(1.0) - F.col("_sse") / F.col("_sst")))
    out = pred.crossJoin(F.broadcast(fit.select("r_squared", "range_min", "range_max")))
    return out.select(*FILE_ORDER, "gmv", "predicted_gmv", "intercept", "coef_viewers", "coef_engagement",
                      "r_squared", "range_min", "range_max")


def _pearson(x: str, y: str) -> Column:
    constant = (F.min(x) == F.max(x)) | (F.min(y) == F.max(y)) | (F.count(F.lit(1)) < 2)
    r = F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(~constant, nan_to_null(r))


def metric_correlations(sessions: DataFrame, metrics=CORRELATION_METRICS) -> DataFrame:
    """Pearson correlation of every ordered pair of metrics (36 rows for six).

    Null when either metric is constant or there are fewer than two sessions;
    the diagonal is 1 unless null, and r(x, y) = r(y, x) exactly.
    """
    aggs = []
    for i, x in enumerate(metrics):
        for y in metrics[i:]:
            if x == y:
                one = F.when(~((F.min(x) == F.max(x)) | (F.count(F.lit(1)) < 2)), F.lit(1.0))
                aggs.append(one.alias(f"{x}__{y}"))
            else:
                aggs.append(_pearson(x, y).alias(f"{x}__{y}"))
    wide = sessions.agg(*aggs)
    cells = []
    for x in metrics:
        for y in metrics:
            name = f"{x}__{y}" if metrics.index(x) <= metrics.index(y) else f"{y}__{x}"
            cells.append(F.struct(F.lit(x).alias("metric_x"), F.lit(y).alias("metric_y"),
                                  F.col(name).cast("double").alias("r")))
    return wide.select(F.inline(F.array(*cells)))


def _top_session(metric: str, value: str) -> Column:
    """The creator (or other ``value``) of the session with the largest ``metric``,
    earliest in file order on ties."""
    return F.min(F.struct((-F.col(metric)).alias("_k"), *[F.col(c) for c in FILE_ORDER],
                          F.col(value).alias("_v")))["_v"]


def live_insights(sessions: DataFrame) -> DataFrame:
    """Up to five findings over the whole export.

    revenue: creator of the top-GMV session, its GMV and (max / mean - 1) × 100.
    engagement: sessions above the exact 75th percentile of engagement (linear
    interpolation), with the top session's creator and rate, when any exceed it.
    conversion: creator of the top-conversion session, the maximum and the mean.
    duration: duration of the session with the best revenue per viewer.
    correlation: Pearson r of viewers and GMV, when n > 10 and r > 0.7.
    """
    sessions = written(sessions.select(*FILE_ORDER, "creator", "duration_minutes", "gmv", "viewers", "engagement_rate",
                                       "conversion_rate", "revenue_per_viewer"), "live-sessions")
    base = sessions.agg(
        F.count(F.lit(1)).alias("_n"),
        _top_session("gmv", "creator").alias("_rev_creator"), F.max("gmv").alias("_gmv_max"),
        F.avg("gmv").alias("_gmv_mean"),
        _top_session("engagement_rate", "creator").alias("_eng_creator"),
        F.max("engagement_rate").alias("_eng_max"),
        _top_session("conversion_rate", "creator").alias("_conv_creator"),
        F.max("conversion_rate").alias("_conv_max"), F.avg("conversion_rate").alias("_conv_mean"),
        _top_session("revenue_per_viewer", "duration_minutes").alias("_best_duration"),
        _pearson("viewers", "gmv").alias("_r"))
    above = exact_quantiles(sessions, "engagement_rate", {"_p75": 0.75}, count_above="_p75", stored=True).select(
        F.col("above__p75").alias("_above"))
    row = base.crossJoin(above).where(F.col("_n") > 0)
    null_s, null_d, null_l = (F.lit(None).cast(t) for t in ("string", "double", "long"))

    def insight(name, creator, value, reference, count, keep=F.lit(True)):
        return F.when(keep, F.struct(F.lit(name).alias("insight"), creator.alias("creator"),
                                     value.cast("double").alias("value"),
                                     reference.cast("double").alias("reference"),
                                     count.cast("long").alias("session_count")))

    revenue_ref = F.when(F.col("_gmv_mean") != 0, (F.col("_gmv_max") / F.col("_gmv_mean") - 1) * 100)
    items = F.array(
        insight("revenue", F.col("_rev_creator"), F.col("_gmv_max"), revenue_ref, null_l),
        insight("engagement", F.col("_eng_creator"), F.col("_eng_max"), null_d, F.col("_above"),
                F.col("_above") > 0),
        insight("conversion", F.col("_conv_creator"), F.col("_conv_max"), F.col("_conv_mean"), null_l),
        insight("duration", null_s, F.col("_best_duration"), null_d, null_l),
        insight("correlation", null_s, F.col("_r"), null_d, null_l,
                (F.col("_n") > 10) & F.coalesce(F.col("_r") > 0.7, F.lit(False))))
    return row.select(F.inline(F.filter(items, lambda x: x.isNotNull())))


def engagement_p75_approx(sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 75th percentile of engagement (a value some session has,
    rank within n / accuracy of the exact one) and the exact count above it."""
    p = sessions.agg(F.percentile_approx("engagement_rate", 0.75, accuracy).alias("p75_engagement"))
    counted = sessions.select("engagement_rate").crossJoin(F.broadcast(p)).agg(
        F.count_if(F.col("engagement_rate") > F.col("p75_engagement")).cast("long").alias("above_count"))
    return p.crossJoin(counted)
