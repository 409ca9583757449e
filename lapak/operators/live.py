"""Live-selling analytics: clean broadcast exports, score sessions, rank creators.

``raw`` is the live export as landed: one row per broadcast with every metric
as exported text, plus ``export_file``/``sheet_row``. ``sessions`` is the
output of ``score_sessions(clean_live_sessions(raw))``.

Scores are computed over every cleaned session of the export and never
rescaled after filtering. Per-creator results group on the exact creator text,
so a trailing-space variant is another creator. Hot creators are safe: every
per-creator result is a partial (map-side) aggregation, and whole-table
rankings use ``lapak.functions.ordering.ranked`` rather than a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.functions import formatting as fmt
from lapak.functions.observe import warn_on
from lapak.functions.cleaning import (DEFAULT_TIME_FORMATS, clean_number, clean_percentage,
                                      duration_minutes, is_numeric_type, parse_timestamp)
from lapak.functions.ordering import FILE_ORDER, ranked, top_k
from lapak.functions.stats import equal_width_histogram
from lapak.session import written

REQUIRED_COLUMNS = ("creator", "gmv", "viewers", "live_orders")

# Metric columns read with the number cleaner, in export order.
NUMBER_COLUMNS = ("gmv_gross", "products_added", "products_sold", "orders_created", "live_orders",
                  "units_sold", "buyers", "avg_price", "gmv", "viewers", "views", "avg_watch_time",
                  "comments", "shares", "likes", "new_followers", "product_views", "product_clicks")
# Rate columns read with the percentage cleaner.
RATE_COLUMNS = ("click_order_rate", "ctr")
TEXT_COLUMNS = ("creator_id", "creator", "nickname")

# Performance score: weights of the z-scored metrics.
SCORE_WEIGHTS = (("gmv", 0.3), ("viewers", 0.2), ("live_orders", 0.2),
                 ("engagement_rate", 0.1), ("revenue_per_viewer", 0.1), ("conversion_rate", 0.1))

SCORED_COLUMNS = ("export_file", "sheet_row", "creator", "started_at_ts", "duration_minutes", "gmv",
                  "viewers", "live_orders", "engagement_rate", "revenue_per_viewer", "conversion_rate",
                  "retention_rate", "product_conversion", "score")


class MissingColumnsError(ValueError):
    """Raised before any work when required input columns are absent."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing)


def normalize_schema(df: DataFrame, mapping: dict[str, str], required: Sequence[str] = ()) -> DataFrame:
    """Trim header names, rename known headers with ``mapping`` (header ->
    column), keep unknown ones, and fail naming every missing required column.
    Headers that already carry a mapped name are accepted."""
    names = []
    for c in df.columns:
        text = c.strip()
        names.append(mapping.get(text, text))
    out = df.toDF(*names)
    require_columns(out, required)
    return out


def drop_blank_sessions(df: DataFrame) -> DataFrame:
    """Drop rows without a creator, which covers rows with every cell blank."""
    return df.where(F.col("creator").isNotNull())


def clean_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each named text column with its ``clean_number`` value."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: clean_number(F.col(c), is_numeric_type(types[c])) for c in columns if c in types})


def clean_percentages(df: DataFrame, columns: Sequence[str] = RATE_COLUMNS) -> DataFrame:
    """Replace each named rate column with its ``clean_percentage`` value."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.withColumns({c: clean_percentage(F.col(c), is_numeric_type(types[c])) for c in columns if c in types})


def clean_durations(df: DataFrame, source: str = "duration_text") -> DataFrame:
    """Add ``duration_minutes`` parsed from the duration text."""
    return df.withColumn("duration_minutes", duration_minutes(F.col(source)))


def clean_timestamps(df: DataFrame, formats: Sequence[str] = DEFAULT_TIME_FORMATS,
                     source: str = "started_at") -> DataFrame:
    """Add ``started_at_ts`` parsed with the first matching format (else null)."""
    return df.withColumn("started_at_ts", parse_timestamp(F.col(source), formats))


def fill_missing_metrics(sessions: DataFrame) -> DataFrame:
    """Replace remaining nulls with 0 in numeric columns only; text and times stay null."""
    numeric = [f.name for f in sessions.schema.fields if is_numeric_type(f.dataType)]
    return sessions.fillna(0, subset=numeric)


def clean_live_sessions(raw: DataFrame, formats: Sequence[str] = DEFAULT_TIME_FORMATS,
                        deduplicate: bool = True) -> DataFrame:
    """Typed session rows from raw export text.

    Drops blank rows and rows without a creator, keeps one copy per
    (export_file, sheet_row), parses money and counts (``clean_number``),
    rates (``clean_percentage``), durations and start times. Optional metric
    columns missing from the input are missing from the output. With
    ``deduplicate=False`` repeated places are left for the caller to drop.
    """
    require_columns(raw)
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    present = set(raw.columns)
    out: list[Column] = [F.col(c) for c in (*FILE_ORDER, *TEXT_COLUMNS) if c in present]
    if "started_at" in present:
        out.append(parse_timestamp(F.col("started_at"), formats).alias("started_at_ts"))
    if "duration_text" in present:
        out.append(duration_minutes(F.col("duration_text")).alias("duration_minutes"))
    for c in NUMBER_COLUMNS:
        if c in present:
            out.append(clean_number(F.col(c), is_numeric_type(types[c])).alias(c))
    for c in RATE_COLUMNS:
        if c in present:
            out.append(clean_percentage(F.col(c), is_numeric_type(types[c])).alias(c))
    cleaned = raw.where(F.col("creator").isNotNull()).select(*out)
    if not deduplicate:
        return cleaned
    # Rows at the same place are identical copies, so one per place is exact.
    # Grouping on the place and the text columns leaves only fixed-width
    # values to carry (a hash aggregation with a map-side combine), and a job
    # that never reads a metric has it pruned before the shuffle.
    keys = [c for c in (*FILE_ORDER, *TEXT_COLUMNS) if c in present]
    carried = [c for c in cleaned.columns if c not in keys]
    return cleaned.groupBy(*keys).agg(*[F.first(c).alias(c) for c in carried]).select(*cleaned.columns)


def _rate(num: Column, den: Column, scale: float) -> Column:
    return F.when(den > 0, num / den * F.lit(scale)).otherwise(F.lit(0.0))


def session_rates(clean: DataFrame) -> DataFrame:
    """engagement_rate, revenue_per_viewer, conversion_rate, retention_rate and
    product_conversion, each 0 when its denominator is not positive.
    Engagement is 0 when likes, comments or shares is absent."""
    cols = set(clean.columns)
    v = F.col("viewers")
    if {"likes", "comments", "shares"} <= cols:
        engagement = _rate(F.col("likes") + F.col("comments") + F.col("shares"), v, 100.0)
    else:
        engagement = F.lit(0.0)
    out = clean.withColumns({
        "engagement_rate": engagement,
        "revenue_per_viewer": _rate(F.col("gmv"), v, 1.0),
        "conversion_rate": _rate(F.col("live_orders"), v, 100.0),
    })
    if {"avg_watch_time", "duration_minutes"} <= cols:
        out = retention_rate(out)
    if {"products_sold", "products_added"} <= cols:
        out = product_conversion(out)
    return out


def complete_columns(rated: DataFrame) -> DataFrame:
    """Add what an export without the optional columns lacks: metrics and rates
    as 0, texts and start times as null."""
    missing = {c: F.lit(0.0) for c in (*NUMBER_COLUMNS, *RATE_COLUMNS, "retention_rate", "product_conversion")}
    missing |= {c: F.lit(None).cast("string") for c in TEXT_COLUMNS}
    missing |= {"duration_minutes": F.lit(0).cast("long"), "started_at_ts": F.lit(None).cast("timestamp_ntz")}
    return rated.withColumns({c: value for c, value in missing.items() if c not in rated.columns})


def retention_rate(sessions: DataFrame) -> DataFrame:
    """Mean watch time / duration minutes × 100; 0 unless the duration is positive; not capped."""
    return sessions.withColumn("retention_rate",
                               _rate(F.col("avg_watch_time"), F.col("duration_minutes"), 100.0))


def product_conversion(sessions: DataFrame) -> DataFrame:
    """Products sold / products added × 100; 0 unless products were added."""
    return sessions.withColumn("product_conversion",
                               _rate(F.col("products_sold"), F.col("products_added"), 100.0))


def performance_score(df: DataFrame, weights=SCORE_WEIGHTS) -> DataFrame:
    """Weighted z-score of six metrics, min-max scaled to ``score`` in 0-100.

    z uses the population standard deviation over all rows; a metric whose
    values are all equal adds 0. When every weighted sum is equal, every score
    is 50. Two one-row aggregates travel to the rows by broadcast.
    """
    names = [m for m, _ in weights]
    stats = df.agg(*[e for m in names for e in (
        F.avg(m).alias(f"_mean_{m}"), F.stddev_pop(m).alias(f"_sd_{m}"),
        F.min(m).alias(f"_min_{m}"), F.max(m).alias(f"_max_{m}"))])
    with_stats = df.crossJoin(F.broadcast(stats))
    total = None
    for m, w in weights:
        z = F.when(F.col(f"_min_{m}") == F.col(f"_max_{m}"), F.lit(0.0)).otherwise(
            (F.col(m) - F.col(f"_mean_{m}")) / F.col(f"_sd_{m}"))
        term = z * F.lit(w)
        total = term if total is None else total + term
    summed = with_stats.withColumn("_s", total).drop(*[c for c in stats.columns])
    span = summed.agg(F.min("_s").alias("_smin"), F.max("_s").alias("_smax"))
    scored = summed.crossJoin(F.broadcast(span))
    scaled = F.lit(100.0) * (F.col("_s") - F.col("_smin")) / (F.col("_smax") - F.col("_smin"))
    # the one-row statistics may be evaluated more than once, and floating sums
    # can differ in the last bit between evaluations; the score is 0-100 by definition
    score = F.when(F.col("_smax") == F.col("_smin"), F.lit(50.0)).otherwise(
        F.least(F.greatest(scaled, F.lit(0.0)), F.lit(100.0)))
    return scored.withColumn("score", score).drop("_s", "_smin", "_smax")


def score_sessions(clean: DataFrame) -> DataFrame:
    """Cleaned sessions with every derived rate and the performance score."""
    return performance_score(session_rates(clean))


def scored_sessions(sessions: DataFrame) -> DataFrame:
    """The scored-session view: place, creator, start, duration, core metrics, rates, score."""
    return sessions.select(*SCORED_COLUMNS)


def performance_tier(score: Column) -> Column:
    """Excellent from 80, Good from 60, Average from 40, else Needs Improvement."""
    return (F.when(score >= 80, F.lit("Excellent")).when(score >= 60, F.lit("Good"))
            .when(score >= 40, F.lit("Average")).otherwise(F.lit("Needs Improvement")))


def live_overview(sessions: DataFrame) -> DataFrame:
    """Distinct creators, sessions, first broadcast date and mean score."""
    return sessions.agg(F.count_distinct("creator").cast("long").alias("creator_count"),
                        F.count(F.lit(1)).cast("long").alias("session_count"),
                        F.min(F.to_date("started_at_ts")).alias("first_date"),
                        F.avg("score").alias("mean_score"))


def live_quality_checks(sessions: DataFrame) -> DataFrame:
    """Flags: GMV sums to 0, viewers sum to 0, exactly one creator."""
    return sessions.agg(
        (F.coalesce(F.sum("gmv"), F.lit(0.0)) == 0).alias("gmv_all_zero"),
        (F.coalesce(F.sum("viewers"), F.lit(0.0)) == 0).alias("viewers_all_zero"),
        (F.count_distinct("creator") == 1).alias("single_creator"))


def with_quality_warnings(checks: DataFrame) -> DataFrame:
    """The quality flags, observed so that each true flag is logged as a
    warning when the caller's action runs (no extra job)."""
    return warn_on(checks, {
        "warn_gmv": (F.max(F.col("gmv_all_zero").cast("int")) == 1, "live export has no GMV"),
        "warn_viewers": (F.max(F.col("viewers_all_zero").cast("int")) == 1, "live export has no viewers"),
        "warn_single": (F.max(F.col("single_creator").cast("int")) == 1, "live export has a single creator"),
    })


def with_low_performer_warning(low: DataFrame) -> DataFrame:
    """Low performers, observed so that a warning is logged when any is returned."""
    return warn_on(low, {"low": (F.count(F.lit(1)) > 0,
                                 "some live sessions score below the low-performance threshold")})


def filter_sessions(sessions: DataFrame, score_range: tuple[float, float] = (0.0, 100.0),
                    creators: Sequence[str] = (), dates=None, segments: Sequence[str] | None = None,
                    segment_table: DataFrame | None = None) -> DataFrame:
    """Sessions in an inclusive score range, of the given creators (empty keeps
    all), in an inclusive date range (a null start fails it) and, when
    ``segments`` is given, of creators in those segments (empty keeps none)."""
    lo, hi = score_range
    out = sessions.where(F.col("score").between(F.lit(float(lo)), F.lit(float(hi))))
    if creators:
        out = out.where(F.col("creator").isin(list(creators)))
    if dates is not None:
        start, end = dates
        day = F.to_date("started_at_ts")
        out = out.where(day.isNotNull() & day.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if segments is not None:
        if segment_table is None:
            raise ValueError("filtering by segment needs the creator segment table")
        members = segment_table.where(F.col("segment_name").isin(list(segments))).select("creator")
        out = out.join(members, "creator", "left_semi")
    return out


def low_performers(sessions: DataFrame, below: float = 40.0) -> DataFrame:
    """Sessions scoring strictly below ``below``."""
    return sessions.where(F.col("score") < F.lit(float(below))).select(
        *FILE_ORDER, "creator", "started_at_ts", "score")


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def live_kpis(sessions: DataFrame) -> DataFrame:
    """Session count, mean score, GMV/viewer/order sums and means, and mean and
    maximum engagement and conversion (unweighted means of session rates)."""
    return sessions.agg(
        F.count(F.lit(1)).cast("long").alias("session_count"), F.avg("score").alias("score_mean"),
        _sum0("gmv").alias("gmv_sum"), F.avg("gmv").alias("gmv_mean"),
        _sum0("viewers").alias("viewers_sum"), F.avg("viewers").alias("viewers_mean"),
        _sum0("live_orders").alias("orders_sum"), F.avg("live_orders").alias("orders_mean"),
        F.avg("engagement_rate").alias("engagement_mean"), F.max("engagement_rate").alias("engagement_max"),
        F.avg("conversion_rate").alias("conversion_mean"), F.max("conversion_rate").alias("conversion_max"))


def live_revenue_kpis(sessions: DataFrame) -> DataFrame:
    """Revenue per viewer and conversion (mean, max), total orders and order
    value = ΣGMV / Σorders (0 unless Σorders > 0)."""
    out = sessions.agg(
        F.avg("revenue_per_viewer").alias("rpv_mean"), F.max("revenue_per_viewer").alias("rpv_max"),
        F.avg("conversion_rate").alias("conversion_mean"), F.max("conversion_rate").alias("conversion_max"),
        _sum0("live_orders").alias("total_orders"), _sum0("gmv").alias("_gmv"))
    value = F.when(F.col("total_orders") > 0, F.col("_gmv") / F.col("total_orders")).otherwise(F.lit(0.0))
    return out.withColumn("order_value", value).drop("_gmv")


def live_audience_kpis(sessions: DataFrame) -> DataFrame:
    """Viewers and watch time (mean, max) and new followers (sum, mean)."""
    return sessions.agg(
        F.avg("viewers").alias("viewers_mean"), F.max("viewers").alias("viewers_max"),
        F.avg("avg_watch_time").alias("watch_time_mean"), F.max("avg_watch_time").alias("watch_time_max"),
        _sum0("new_followers").alias("new_followers_sum"), F.avg("new_followers").alias("new_followers_mean"))


def live_product_kpis(sessions: DataFrame) -> DataFrame:
    """Products added and sold (sum, mean) and CTR (mean, max)."""
    return sessions.agg(
        _sum0("products_added").alias("products_added_sum"), F.avg("products_added").alias("products_added_mean"),
        _sum0("products_sold").alias("products_sold_sum"), F.avg("products_sold").alias("products_sold_mean"),
        F.avg("ctr").alias("ctr_mean"), F.max("ctr").alias("ctr_max"))


def all_figures(sessions: DataFrame) -> DataFrame:
    """The figures of all four KPI tables, one in each row; a figure in several tables once."""
    out, seen = None, set()
    for table in (live_kpis, live_revenue_kpis, live_audience_kpis, live_product_kpis):
        one = table(sessions)
        new = [c for c in one.columns if c not in seen]
        seen.update(new)
        rows = one.select(F.inline(F.array(*[F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value")) for c in new])))
        out = rows if out is None else out.unionByName(rows)
    return out


def live_daily_trend(sessions: DataFrame) -> DataFrame:
    """Per broadcast date: session count and sums of GMV, viewers and orders."""
    dated = sessions.where(F.col("started_at_ts").isNotNull())
    return dated.groupBy(F.to_date("started_at_ts").alias("live_date")).agg(
        F.count(F.lit(1)).cast("long").alias("session_count"), _sum0("gmv").alias("gmv_sum"),
        _sum0("viewers").alias("viewers_sum"), _sum0("live_orders").alias("orders_sum"))


def creator_efficiency(sessions: DataFrame) -> DataFrame:
    """Per creator: total GMV and viewers, mean revenue per viewer and conversion."""
    return sessions.groupBy("creator").agg(
        _sum0("gmv").alias("gmv_sum"), _sum0("viewers").alias("viewers_sum"),
        F.avg("revenue_per_viewer").alias("rpv_mean"), F.avg("conversion_rate").alias("conversion_mean"))


def creator_product_performance(sessions: DataFrame) -> DataFrame:
    """Per creator: products added and sold, mean product conversion, and the
    creator's position by name (binary order)."""
    per = sessions.groupBy("creator").agg(
        _sum0("products_added").alias("products_added_sum"), _sum0("products_sold").alias("products_sold_sum"),
        F.avg("product_conversion").alias("product_conversion_mean"))
    numbered = ranked(per, [F.col("creator").asc()])
    return numbered.select("position", "creator", "products_added_sum", "products_sold_sum",
                           "product_conversion_mean")


def creator_leaderboard(sessions: DataFrame) -> DataFrame:
    """Creators ranked 1..n by mean score (rounded to 9 decimals, descending;
    ties by creator), with totals, mean rates and a performance tier."""
    per = sessions.groupBy("creator").agg(
        _sum0("gmv").alias("gmv_sum"), _sum0("viewers").alias("viewers_sum"),
        F.avg("engagement_rate").alias("engagement_mean"), F.avg("revenue_per_viewer").alias("rpv_mean"),
        F.avg("conversion_rate").alias("conversion_mean"), F.avg("score").alias("score_mean"))
    key = F.round(F.col("score_mean"), 9)
    numbered = ranked(per.withColumn("_key", key), [F.col("_key").desc(), F.col("creator").asc()], position="rank")
    return numbered.select("rank", "creator", "gmv_sum", "viewers_sum", "engagement_mean", "rpv_mean",
                           "conversion_mean", "score_mean", performance_tier(F.col("score_mean")).alias("tier"))


def top_creators(sessions: DataFrame, k: int = 10) -> DataFrame:
    """Four top-k creator lists: total GMV, total viewers, mean revenue per
    viewer and mean retention, by value rounded to 9 decimals, ties by creator."""
    per = sessions.groupBy("creator").agg(
        _sum0("gmv").alias("gmv_sum"), _sum0("viewers").alias("viewers_sum"),
        F.avg("revenue_per_viewer").alias("rpv_mean"), F.avg("retention_rate").alias("retention_mean"))
    per = written(per, "creators")  # read for each list
    out = None
    for metric in ("gmv_sum", "viewers_sum", "rpv_mean", "retention_mean"):
        one = per.select("creator", F.col(metric).alias("value"))
        best = top_k(one, [F.round("value", 9).desc_nulls_last(), F.col("creator").asc()], k)
        best = best.select(F.lit(metric).alias("metric"), "position", "creator", "value")
        out = best if out is None else out.unionByName(best)
    return out


def top_session_profile(sessions: DataFrame, k: int = 3) -> DataFrame:
    """Mean engagement and revenue per viewer of the k best-scoring sessions
    (earliest in file order on ties)."""
    best = sessions.orderBy(F.col("score").desc(), *[F.col(c).asc() for c in FILE_ORDER]).limit(k)
    return best.agg(F.count(F.lit(1)).cast("long").alias("session_count"),
                    F.avg("engagement_rate").alias("engagement_mean"),
                    F.avg("revenue_per_viewer").alias("rpv_mean"))


def first_creators(sessions: DataFrame, k: int = 5) -> DataFrame:
    """The first k distinct creators by their first session in file order."""
    firsts = sessions.groupBy("creator").agg(F.min(F.struct(*FILE_ORDER)).alias("_first"))
    firsts = firsts.select("creator", F.col("_first.export_file").alias("first_file"),
                           F.col("_first.sheet_row").alias("first_row"))
    best = top_k(firsts, [F.col("first_file").asc(), F.col("first_row").asc()], k)
    return best.select("position", "creator", "first_file", "first_row")


def format_creator_table(leaderboard: DataFrame) -> DataFrame:
    """Display text for the leaderboard: 'Rp 1,234,568' money, compact viewer
    counts ('1.2K', '3.4M'), engagement to one decimal and conversion to two."""
    return leaderboard.select(
        "rank", "creator",
        fmt.rupiah_or_zero(F.col("gmv_sum")).alias("gmv_text"),
        fmt.compact_count(F.col("viewers_sum")).alias("viewers_text"),
        fmt.rupiah_or_zero(F.col("rpv_mean")).alias("rpv_text"),
        fmt.percent_text(F.col("engagement_mean"), 1).alias("engagement_text"),
        fmt.percent_text(F.col("conversion_mean"), 2).alias("conversion_text"))


def metric_histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of one metric column (bin, bin_low, bin_high, row_count)."""
    return equal_width_histogram(df, column, bins)


def live_metric_histogram(sessions: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histograms of score, GMV, engagement and product conversion."""
    long = sessions.select(F.expr(
        "stack(4, 'score', score, 'gmv', gmv, 'engagement_rate', engagement_rate, "
        "'product_conversion', product_conversion) AS (metric, value)"))
    return equal_width_histogram(long, "value", bins, group="metric")
