"""Live-selling jobs over a folder of landed tables: ``job(spark, tables) -> DataFrame``.

Sessions are cleaned and scored over the whole export first; filters and
per-creator views come after, so scores never depend on a selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapak.functions.observe import warn_on
from lapak.operators import airtime, audit, live, models, settlement
from lapak.session import work_folder, written
from lapak.sources import csv_files, workbooks
from lapak.sources.tables import LIVE_SESSIONS, ORDER_LINES, read_table

EXPORT_SESSION_COLUMNS = live.SCORED_COLUMNS + ("segment_name",)
EXPORT_SESSION_SCHEMA = (
    "export_file string, sheet_row bigint, creator string, started_at_ts timestamp_ntz, "
    "duration_minutes bigint, gmv double, viewers double, live_orders double, engagement_rate double, "
    "revenue_per_viewer double, conversion_rate double, retention_rate double, product_conversion double, "
    "score double, segment_name string")
LEADERBOARD_SCHEMA = (
    "rank bigint, creator string, gmv_sum double, viewers_sum double, engagement_mean double, "
    "rpv_mean double, conversion_mean double, score_mean double, tier string")


def sessions_of(raw: DataFrame) -> DataFrame:
    """Cleaned, rated and scored sessions of a raw live export."""
    return live.performance_score(rated_sessions_of(raw))


def rated_sessions_of(raw: DataFrame) -> DataFrame:
    """Cleaned sessions with their rates, for jobs that don't look at the score."""
    return live.complete_columns(live.session_rates(live.clean_live_sessions(raw)))


def _sessions(spark: SparkSession, tables: str) -> DataFrame:
    return sessions_of(read_table(spark, tables, LIVE_SESSIONS))


def _rated(spark: SparkSession, tables: str) -> DataFrame:
    return rated_sessions_of(read_table(spark, tables, LIVE_SESSIONS))


def _stored(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """The rated sessions, written once, and the same with their scores. To score and segment them takes several passes."""
    rated = written(_rated(spark, tables), "live-sessions")
    return rated, live.performance_score(rated)


def _selected(spark: SparkSession, tables: str, selection: dict, scored: bool = False) -> DataFrame:
    """The sessions that meet ``selection``, as ``filter_sessions`` takes it. Without one, these
    are all, and they get a score only if the caller needs it."""
    if not selection:
        return _sessions(spark, tables) if scored else _rated(spark, tables)
    segments = creator_segments(spark, tables) if selection.get("segments") is not None else None
    return live.filter_sessions(_sessions(spark, tables), segment_table=segments, **selection)


def clean_live_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return live.clean_live_sessions(read_table(spark, tables, LIVE_SESSIONS))


def scored_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return live.scored_sessions(_sessions(spark, tables))


def live_overview(spark: SparkSession, tables: str) -> DataFrame:
    return live.live_overview(_sessions(spark, tables))


def live_quality_checks(spark: SparkSession, tables: str) -> DataFrame:
    return live.with_quality_warnings(live.live_quality_checks(_rated(spark, tables)))


def filter_sessions(spark: SparkSession, tables: str, **selection) -> DataFrame:
    """Scored sessions that meet ``selection`` (``score_range``, ``creators``, ``dates``, ``segments``)."""
    return live.scored_sessions(_selected(spark, tables, selection, scored=True))


def low_performers(spark: SparkSession, tables: str, below: float = 40.0) -> DataFrame:
    return live.with_low_performer_warning(live.low_performers(_sessions(spark, tables), below))


def live_kpis(spark: SparkSession, tables: str, **selection) -> DataFrame:
    return live.live_kpis(_selected(spark, tables, selection, scored=True))


def live_revenue_kpis(spark: SparkSession, tables: str, **selection) -> DataFrame:
    return live.live_revenue_kpis(_selected(spark, tables, selection))


def live_audience_kpis(spark: SparkSession, tables: str, **selection) -> DataFrame:
    return live.live_audience_kpis(_selected(spark, tables, selection))


def live_product_kpis(spark: SparkSession, tables: str, **selection) -> DataFrame:
    return live.live_product_kpis(_selected(spark, tables, selection))


def live_daily_trend(spark: SparkSession, tables: str, **selection) -> DataFrame:
    return live.live_daily_trend(_selected(spark, tables, selection))


def creator_efficiency(spark: SparkSession, tables: str, **selection) -> DataFrame:
    return live.creator_efficiency(_selected(spark, tables, selection))


def creator_product_performance(spark: SparkSession, tables: str, **selection) -> DataFrame:
    return live.creator_product_performance(_selected(spark, tables, selection))


def creator_leaderboard(spark: SparkSession, tables: str, **selection) -> DataFrame:
    return live.creator_leaderboard(_selected(spark, tables, selection, scored=True))


def top_creators(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return live.top_creators(_rated(spark, tables), k)


def top_session_profile(spark: SparkSession, tables: str) -> DataFrame:
    return live.top_session_profile(_sessions(spark, tables))


def first_creators(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    return live.first_creators(_rated(spark, tables), k)


def format_creator_table(spark: SparkSession, tables: str) -> DataFrame:
    return live.format_creator_table(live.creator_leaderboard(_sessions(spark, tables)))


def live_metric_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return live.live_metric_histogram(_sessions(spark, tables))


def creator_segments(spark: SparkSession, tables: str) -> DataFrame:
    return models.creator_segments(_rated(spark, tables))


def creator_segment_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Every scored session with its creator's segment."""
    rated, sessions = _stored(spark, tables)
    return audit.segment_sessions(live.scored_sessions(sessions), models.creator_segments(rated))


def segment_summary(spark: SparkSession, tables: str) -> DataFrame:
    rated, sessions = _stored(spark, tables)
    return models.segment_summary(sessions, models.creator_segments(rated))


def revenue_regression(spark: SparkSession, tables: str) -> DataFrame:
    return models.revenue_regression(_rated(spark, tables))


def metric_correlations(spark: SparkSession, tables: str) -> DataFrame:
    return models.metric_correlations(_sessions(spark, tables))


def live_insights(spark: SparkSession, tables: str) -> DataFrame:
    return models.live_insights(_rated(spark, tables))


def engagement_p75_approx(spark: SparkSession, tables: str) -> DataFrame:
    return models.engagement_p75_approx(_rated(spark, tables))


def export_sessions_to(sessions: DataFrame, segments: DataFrame, path: str) -> DataFrame:
    """Write every session with its derived columns and segment name to CSV
    with a header; return the records read back."""
    rows = models.attach_segments(sessions, segments).select(*EXPORT_SESSION_COLUMNS)
    csv_files.write_csv(rows, path)
    return csv_files.read_csv(sessions.sparkSession, path, EXPORT_SESSION_SCHEMA)


def export_leaderboard_to(sessions: DataFrame, path: str) -> DataFrame:
    """Write the whole creator leaderboard to CSV in rank order; return it read back."""
    board = live.creator_leaderboard(sessions).orderBy("rank")
    csv_files.write_csv(board, path)
    return csv_files.read_csv(sessions.sparkSession, path, LEADERBOARD_SCHEMA)


def export_sessions(spark: SparkSession, tables: str, out: str | None = None, **selection) -> DataFrame:
    """Write the sessions that meet ``selection`` to CSV; without one, all of them."""
    rated, sessions = _stored(spark, tables)
    segments = written(models.creator_segments(rated), "live-segments")
    chosen = live.filter_sessions(sessions, segment_table=segments, **selection) if selection else sessions
    return export_sessions_to(chosen, segments, out or work_folder(spark, "sessions-csv"))


def export_leaderboard(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return export_leaderboard_to(_sessions(spark, tables), out or work_folder(spark, "leaderboard-csv"))


def live_report_bundle_of(raw: DataFrame, out: str) -> DataFrame:
    """Whole live job: validate, clean, score and segment every session, then
    write ``sessions`` and ``leaderboard`` CSV files under ``out`` (replacing
    earlier output). Returns output_name and the number of data rows written."""
    live.require_columns(raw)
    spark = raw.sparkSession
    sessions = written(sessions_of(raw), "live-sessions")
    segments = written(models.creator_segments(sessions), "live-segments")
    base = out.rstrip("/")
    exported = export_sessions_to(sessions, segments, f"{base}/sessions")
    board = export_leaderboard_to(sessions, f"{base}/leaderboard")
    counts = [("sessions", exported.count()), ("leaderboard", board.count())]
    return spark.createDataFrame(counts, "output_name string, row_count bigint")


def live_report_bundle(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    return live_report_bundle_of(read_table(spark, tables, LIVE_SESSIONS),
                                 out or work_folder(spark, "live-report"))


def live_report_from_exports(spark: SparkSession, exports: str, out: str, **selection) -> DataFrame:
    """From a folder of live export workbooks to the session file and leaderboard.

    Workbooks may lack all but the required columns. Scores and segments come
    from all sessions; ``selection`` (``score_range``, ``creators``, ``dates``,
    ``segments``, as in ``operators.live.filter_sessions``) then picks those
    that are written, as CSV under ``out``. Returns the leaderboard read back.
    """
    raw = written(workbooks.ingest_live_sessions(spark, exports), "live-exports")
    live.require_columns(raw)
    sessions = written(sessions_of(raw), "live-sessions")
    segments = written(models.creator_segments(sessions), "live-segments")
    chosen = live.filter_sessions(sessions, segment_table=segments, **selection)
    base = out.rstrip("/")
    export_sessions_to(chosen, segments, f"{base}/sessions")
    return export_leaderboard_to(chosen, f"{base}/leaderboard")


def orders_during_broadcasts(spark: SparkSession, tables: str) -> DataFrame:
    """The orders placed while each broadcast was on air."""
    orders = airtime.placed_orders(settlement.resolve_order_dates(read_table(spark, tables, ORDER_LINES)))
    return airtime.orders_during_broadcasts(orders, clean_live_sessions(spark, tables))


def broadcast_series(spark: SparkSession, tables: str, pause: int = 30) -> DataFrame:
    """Each creator's broadcasts, joined where pauses are at most ``pause`` minutes."""
    return airtime.broadcast_series(clean_live_sessions(spark, tables), pause)


def live_selection_report(spark: SparkSession, tables: str, out: str | None = None, creators: Sequence[str] | None = None,
                          **selection) -> DataFrame:
    """The whole dashboard for a selection of broadcasts.

    Scores and segments come from all sessions. ``creators`` and ``selection`` (as in
    ``operators.live.filter_sessions``) then pick those that every output is about; without
    ``creators`` these are the first five of the export, and an empty list keeps all.
    Writes ``sessions`` and ``leaderboard`` as CSV and ``daily_trend``, ``creator_efficiency``,
    ``creator_products`` and ``top_creators`` as Parquet under ``out``, in place of
    earlier output, and returns the headline figures.
    """
    sessions = written(_sessions(spark, tables), "live-sessions")
    segments = written(models.creator_segments(sessions), "live-segments")
    if creators is None:
        creators = [r.creator for r in live.first_creators(sessions).collect()]
    chosen = live.filter_sessions(sessions, creators=creators, segment_table=segments, **selection)
    chosen = written(warn_on(chosen, {"low": (F.count_if(F.col("score") < 40) > 0, "some selected live sessions score below 40")}), "live-selection")
    base = (out or work_folder(spark, "live-selection-report")).rstrip("/")
    export_sessions_to(chosen, segments, f"{base}/sessions")
    export_leaderboard_to(chosen, f"{base}/leaderboard")
    for name, table in {"daily_trend": live.live_daily_trend, "creator_efficiency": live.creator_efficiency,
                        "creator_products": live.creator_product_performance, "top_creators": live.top_creators}.items():
        table(chosen).write.mode("overwrite").parquet(f"{base}/{name}")
    return live.all_figures(chosen)
