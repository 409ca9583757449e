"""Worked live-selling cases over invented rows: dirty values, scores and boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lapak.functions.cleaning import clean_number, clean_percentage, duration_minutes, parse_timestamp
from lapak.operators import live, models
from lapak.plans.live import sessions_of
from tests.builders import live_rows

NUMBERS = [("Rp 15000", 15000.0), ("12,5", 12.5), ("-5", -5.0), ("Rp 15.000", 15.0), ("1.234.567", 0.0),
           ("Rp. 500", 0.5), ("1.2K", 1.2), ("1m 30s", 130.0), (None, 0.0), ("", 0.0), ("-", 0.0)]
DURATIONS = [("1h 30m", 90), ("2H", 120), ("45min", 45), ("01:30:45", 90), ("45s", 45), ("0h 0m 45s", 0),
             ("1 jam 30 menit", 30), ("1.5h", 300), (None, 0), ("", 0), ("-", 0)]
PERCENTAGES = [("12,5%", 12.5), ("0.125", 0.125), ("1.234,5%", 0.0), ("1d", 0.0), (None, 0.0), ("", 0.0),
               ("-", 0.0)]


@pytest.mark.parametrize("text,expected", NUMBERS)
def test_clean_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(clean_number(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", DURATIONS)
def test_duration_minutes(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(duration_minutes(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", PERCENTAGES)
def test_clean_percentage(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(clean_percentage(F.col("v"))).first()[0] == expected


def test_parse_timestamp_formats(spark):
    texts = ["2024-03-05 10:11:12", "2024/03/05 10:11", "03/05/2024 10:11:12", "05/13/2024 10:11:12",
             "13/05/2024 10:11:12", "2024-02-30 10:00:00", "-", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("v"))).collect()]
    assert [None if g is None else g.strftime("%Y-%m-%d %H:%M:%S") for g in got] == [
        "2024-03-05 10:11:12", "2024-03-05 10:11:00", "2024-03-05 10:11:12", "2024-05-13 10:11:12",
        None, None, None, None, None]


def _session(creator, gmv, viewers, orders, likes="0", **extra):
    rec = {"creator": creator, "gmv": gmv, "viewers": viewers, "live_orders": orders, "likes": likes,
           "comments": "0", "shares": "0"}
    rec.update(extra)
    return rec


def test_scores_isolate_weights(spark):
    raw = live_rows(spark, [_session("a", "0", "100", "0"), _session("b", "1000", "100", "0"),
                            _session("c", "0", "100", "5"), _session("d", "0", "100", "0", likes="20")])
    got = {r.creator: (round(r.score, 9), r.tier) for r in
           sessions_of(raw).select("creator", "score", live.performance_tier(F.col("score")).alias("tier")).collect()}
    assert got == {"a": (0.0, "Needs Improvement"), "b": (100.0, "Excellent"), "c": (75.0, "Good"),
                   "d": (25.0, "Needs Improvement")}


def test_identical_sessions_score_fifty(spark):
    raw = live_rows(spark, [_session("a", "10", "5", "1"), _session("b", "10", "5", "1")])
    assert {r.score for r in sessions_of(raw).collect()} == {50.0}
    assert [r.score for r in sessions_of(live_rows(spark, [_session("a", "10", "5", "1")])).collect()] == [50.0]


def test_zero_viewers_and_missing_shares(spark):
    raw = live_rows(spark, [_session("a", "10", "0", "1", likes="5"), _session("b", "10", "4", "1", likes="4")])
    rates = {r.creator: (r.engagement_rate, r.revenue_per_viewer, r.conversion_rate)
             for r in sessions_of(raw).collect()}
    assert rates["a"] == (0.0, 0.0, 0.0)
    no_shares = sessions_of(raw.drop("shares"))
    assert {r.engagement_rate for r in no_shares.collect()} == {0.0}


def test_blank_and_repeated_rows_drop(spark):
    recs = [_session("a", "10", "5", "1", sheet_row=4), _session("a", "10", "5", "1", sheet_row=4),
            {"sheet_row": 5}, _session(None, "3", "3", "3", sheet_row=6)]
    assert live.clean_live_sessions(live_rows(spark, recs)).count() == 1


def test_missing_required_column_fails(spark):
    raw = live_rows(spark, [_session("a", "10", "5", "1")]).drop("viewers")
    with pytest.raises(live.MissingColumnsError, match="viewers"):
        live.clean_live_sessions(raw)


@pytest.mark.parametrize("creators,expected_k", [(2, None), (3, 3), (5, 4)])
def test_segment_counts(spark, creators, expected_k):
    recs = [_session(f"c{i}", str(100 * (i + 1) ** 2), str(10 + 7 * i), str(i % 3), likes=str(i))
            for i in range(creators) for _ in range(2)]
    seg = models.creator_segments(sessions_of(live_rows(spark, recs)))
    rows = seg.collect()
    if expected_k is None:
        assert rows == []
    else:
        assert {r.segment_id for r in rows} == set(range(expected_k))
        by_id = {}
        for r in rows:
            by_id.setdefault(r.segment_id, []).append(r.gmv_mean)
        means = [sum(v) / len(v) for _, v in sorted(by_id.items())]
        assert means == sorted(means, reverse=True)
        assert [n for n in models.SEGMENT_NAMES[:expected_k]] == \
            [next(r.segment_name for r in rows if r.segment_id == i) for i in range(expected_k)]


def test_segments_recover_planted_clusters(spark):
    recs = []
    for group, (gmv, viewers) in enumerate([(100000, 1000), (1000, 50), (50000, 20)]):
        for j in range(4):
            recs.append(_session(f"g{group}_{j}", str(gmv + j), str(viewers + j), "1", likes=str(group)))
    rows = models.creator_segments(sessions_of(live_rows(spark, recs)), max_k=3).collect()
    clusters = {}
    for r in rows:
        clusters.setdefault(r.segment_id, set()).add(r.creator.split("_")[0])
    assert sorted(len(v) for v in clusters.values()) == [1, 1, 1]


@pytest.mark.parametrize("n", [10, 11])
def test_regression_needs_more_than_ten(spark, n):
    recs = []
    for i in range(n):
        v, likes = 10 + i, (i * 7) % 5
        eng = likes / v * 100
        recs.append(_session(f"c{i}", repr(5 + 2 * v + 3 * eng), str(v), "1", likes=str(likes)))
    rows = models.revenue_regression(sessions_of(live_rows(spark, recs))).collect()
    if n == 10:
        assert rows == []
    else:
        r = rows[0]
        assert (r.intercept, r.coef_viewers, r.coef_engagement, r.r_squared) == \
            (pytest.approx(5), pytest.approx(2), pytest.approx(3), pytest.approx(1))


def test_regression_collinear_is_minimum_norm(spark):
    recs = [_session(f"c{i}", str(4 + 3 * (10 + i)), str(10 + i), "1") for i in range(12)]
    r = models.revenue_regression(sessions_of(live_rows(spark, recs))).first()
    assert r.coef_engagement == 0.0 and r.coef_viewers == pytest.approx(3)
    assert r.r_squared == pytest.approx(1)


def test_correlations_symmetric_and_constant_null(spark):
    recs = [_session(f"c{i}", str(i * i), "50", str(i)) for i in range(6)]
    rows = {(r.metric_x, r.metric_y): r.r for r in
            models.metric_correlations(sessions_of(live_rows(spark, recs))).collect()}
    assert len(rows) == 36
    assert rows[("viewers", "viewers")] is None and rows[("gmv", "viewers")] is None
    assert rows[("gmv", "gmv")] == 1.0
    for (x, y), r in rows.items():
        assert r == rows[(y, x)]


def test_filter_sessions_parameters(spark):
    recs = [_session("a", "10", "5", "1", started_at="2024-07-01 10:00:00"),
            _session("b", "20", "5", "1", started_at="2024-07-03 10:00:00"),
            _session("c", "30", "5", "1")]
    sessions = sessions_of(live_rows(spark, recs))
    scores = {r.creator: r.score for r in sessions.collect()}
    assert live.filter_sessions(sessions, creators=[]).count() == 3
    picked = live.filter_sessions(sessions, creators=["a", "c"])
    assert {r.creator: r.score for r in picked.collect()} == {"a": scores["a"], "c": scores["c"]}
    dated = live.filter_sessions(sessions, dates=("2024-07-01", "2024-07-02"))
    assert [r.creator for r in dated.collect()] == ["a"]
    segments = spark.createDataFrame([("a", "Power Players"), ("b", "Rising Stars")],
                                     "creator string, segment_name string")
    assert live.filter_sessions(sessions, segments=[], segment_table=segments).count() == 0
    kept = live.filter_sessions(sessions, segments=["Rising Stars"], segment_table=segments)
    assert [r.creator for r in kept.collect()] == ["b"]
    assert live.filter_sessions(sessions, score_range=(scores["b"], 100.0)).count() == \
        sum(1 for s in scores.values() if s >= scores["b"])


def test_attach_segments_keeps_unsegmented_sessions(spark):
    sessions = sessions_of(live_rows(spark, [_session("a", "10", "5", "1"), _session("z", "20", "5", "1")]))
    segments = spark.createDataFrame([("a", 0, "Power Players")], "creator string, segment_id int, segment_name string")
    rows = {r.creator: (r.segment_id, r.segment_name) for r in models.attach_segments(sessions, segments).collect()}
    assert rows == {"a": (0, "Power Players"), "z": (None, None)}


def _three_sessions(spark):
    """Engagement 10, 50 and 20 %, conversion 10, 5 and 20 %, revenue per viewer 10, 3 and 20."""
    plain = {"comments": "0", "shares": "0"}
    return sessions_of(live_rows(spark, [
        _session("a", "100", "10", "1", likes="1", duration_text="30m", **plain),
        _session("b", "300", "100", "5", likes="50", duration_text="1h", **plain),
        _session("c", "200", "10", "2", likes="2", duration_text="45m", **plain)]))


def test_insights_by_hand(spark):
    got = {r.insight: (r.creator, r.value, r.reference, r.session_count) for r in models.live_insights(_three_sessions(spark)).collect()}
    assert got == {"revenue": ("b", 300.0, pytest.approx(50.0), None), "engagement": ("b", 50.0, None, 1),
                   "conversion": ("c", 20.0, pytest.approx(35 / 3), None), "duration": (None, 45.0, None, None)}


def test_segment_summary_and_creator_tables_by_hand(spark):
    sessions = _three_sessions(spark)
    segments = spark.createDataFrame([("a", 0, "Power Players"), ("c", 0, "Power Players"), ("x", 1, "Rising Stars")],
                                     "creator string, segment_id int, segment_name string")
    row = models.segment_summary(sessions, segments).collect()
    scores = {r.creator: r.score for r in sessions.collect()}
    assert [tuple(r) for r in row] == [(0, "Power Players", 2, 150.0, 10.0, pytest.approx(15.0), pytest.approx((scores["a"] + scores["c"]) / 2))]
    best = {(r.metric, r.position): (r.creator, r.value) for r in live.top_creators(sessions, 2).collect()}
    assert best[("gmv_sum", 1)] == ("b", 300.0) and best[("rpv_mean", 2)] == ("a", 10.0) and len(best) == 8
    assert {tuple(r) for r in live.creator_efficiency(sessions).collect()} == {("a", 100.0, 10.0, 10.0, 10.0), ("b", 300.0, 100.0, 3.0, 5.0), ("c", 200.0, 10.0, 20.0, 20.0)}
