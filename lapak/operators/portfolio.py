"""Rankings, filters, quadrants and distribution statistics over the product table.

``products`` is the output of ``lapak.operators.profit.product_profit``: one
row per (seller_sku, product_name, variation) with total_qty, revenue,
total_cost, profit and margin_pct, where the margin may be ±Infinity (zero
revenue) or null (zero revenue and zero profit).

Ties always break by seller_sku, product_name, then variation in binary order,
and null margins sort last. Top-k lists use a distributed top-k; whole-table
numberings (Pareto, quadrant members) use ``lapak.functions.ordering.ranked``
so no window runs in a single task. Medians and quartiles are exact
(``lapak.functions.stats.column_quantiles``) and sort no table either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.functions import formatting as fmt
from lapak.functions.numbers import MONEY, mean_with_infinities, ratio_or_zero
from lapak.functions.ordering import ranked, top_k
from lapak.functions.stats import column_quantiles, equal_width_histogram, exact_quantiles
from lapak.operators.profit import PRODUCT_KEYS, business_kpis, product_profit
from lapak.session import written

PRODUCT_VIEW = PRODUCT_KEYS + ("total_qty", "revenue", "total_cost", "profit", "margin_pct")

# Volume-versus-margin quadrants, in display order.
QUADRANTS = ("Star", "Workhorse", "Niche", "Problem")


def key_order() -> list[Column]:
    return [F.col(k).asc() for k in PRODUCT_KEYS]


def top_products_by_profit(products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the largest profit, numbered 1..k."""
    best = top_k(products, [F.col("profit").desc(), *key_order()], k)
    return best.select("position", *PRODUCT_VIEW)


def top_products_by_revenue(products: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the largest revenue, numbered 1..k."""
    best = top_k(products, [F.col("revenue").desc(), *key_order()], k)
    return best.select("position", *PRODUCT_VIEW)


def products_by_margin(products: DataFrame, k_high: int = 10, k_low: int = 5) -> DataFrame:
    """Margin leaders ('highest', descending) and laggards ('lowest', ascending).

    +Infinity is the highest margin, -Infinity the lowest; null margins come
    last in both lists.
    """
    high = top_k(products, [F.col("margin_pct").desc_nulls_last(), *key_order()], k_high)
    low = top_k(products, [F.col("margin_pct").asc_nulls_last(), *key_order()], k_low)
    return (high.select(F.lit("highest").alias("list"), "position", *PRODUCT_VIEW)
            .unionByName(low.select(F.lit("lowest").alias("list"), "position", *PRODUCT_VIEW)))


def filter_products(products: DataFrame, min_revenue: float = 0, min_profit: float = 0,
                    min_margin: float = 0) -> DataFrame:
    """Products meeting inclusive lower bounds; a null margin never passes.

    With the defaults every loss-making product is hidden.
    """
    keep = ((F.col("revenue") >= F.lit(min_revenue)) & (F.col("profit") >= F.lit(min_profit))
            & (F.col("margin_pct") >= F.lit(float(min_margin))))
    return products.where(keep).select(*PRODUCT_VIEW)


def filtered_reconciliation(lines: DataFrame, costs: DataFrame, min_revenue: float = 0,
                            min_profit: float = 0, min_margin: float = 0) -> DataFrame:
    """Filtered product totals next to the order-level totals.

    coverage_pct = filtered revenue / actual revenue × 100 (0 unless actual
    revenue > 0). It can exceed 100, because product revenue counts a
    multi-line order's settlement once per line.
    """
    kept = filter_products(product_profit(lines, costs), min_revenue, min_profit, min_margin)
    filtered = kept.agg(
        F.count(F.lit(1)).cast("long").alias("filtered_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("filtered_revenue"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast(MONEY).alias("filtered_profit"),
        mean_with_infinities(F.col("margin_pct")).alias("filtered_mean_margin"))
    actual = business_kpis(lines, costs).select(F.col("total_revenue").alias("actual_revenue"),
                                                F.col("total_profit").alias("actual_profit"))
    out = filtered.crossJoin(actual)
    return out.withColumn("coverage_pct",
                          ratio_or_zero(F.col("filtered_revenue"), F.col("actual_revenue"), 100.0))


def executive_summary(lines: DataFrame, costs: DataFrame, k: int = 5) -> DataFrame:
    """Headline revenue and profit, mean product margin and the k most profitable products.

    One row per top product; with no products, one row with null product columns.
    """
    products = product_profit(lines, costs)
    best = top_products_by_profit(products, k).select("position", *PRODUCT_KEYS, "profit")
    kpis = business_kpis(lines, costs).select("total_revenue", "total_profit")
    mean_margin = products.agg(mean_with_infinities(F.col("margin_pct")).alias("mean_margin_pct"))
    head = kpis.crossJoin(mean_margin)
    # the right side holds at most k rows
    out = head.join(F.broadcast(best), F.lit(True), "left")
    return out.select("position", *PRODUCT_KEYS, "profit", "total_revenue", "total_profit",
                      "mean_margin_pct")


def revenue_pareto(products: DataFrame) -> DataFrame:
    """Products by descending revenue with running revenue and running share.

    cumulative_pct is null when total revenue is 0. Negative revenues take
    part, so the running share need not rise steadily.
    """
    order = [F.col("revenue").desc(), *key_order()]
    numbered = ranked(products.select(*PRODUCT_KEYS, "revenue"), order,
                      running={"cumulative_revenue": F.col("revenue")})
    total = products.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("_total"))
    out = numbered.crossJoin(F.broadcast(total))
    pct = F.when(F.col("_total") != 0,
                 F.col("cumulative_revenue").cast("double") / F.col("_total").cast("double") * 100.0)
    return out.select("position", *PRODUCT_KEYS, "revenue",
                      F.col("cumulative_revenue").cast(MONEY).alias("cumulative_revenue"),
                      pct.alias("cumulative_pct"))


def top_revenue_share(products: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Share of product revenue earned by the top floor(n × fraction) products.

    0 when there are fewer than 5 products; null when total revenue is 0.
    """
    order = [F.col("revenue").desc(), *key_order()]
    counts = products.agg(F.count(F.lit(1)).cast("long").alias("product_count"),
                          F.coalesce(F.sum("revenue"), F.lit(0)).alias("_total"))
    counts = counts.withColumn(
        "top_count",
        F.when(F.col("product_count") >= 5,
               F.floor(F.col("product_count") * F.lit(float(fraction)))).otherwise(F.lit(0)).cast("long"))
    numbered = ranked(products.select(*PRODUCT_KEYS, "revenue"), order)
    top = (numbered.crossJoin(F.broadcast(counts.select("top_count")))
           .where(F.col("position") <= F.col("top_count"))
           .agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("_top")))
    out = counts.crossJoin(top)
    share_pct = (F.when(F.col("product_count") < 5, F.lit(0.0))
                 .when(F.col("_total") == 0, F.lit(None).cast("double"))
                 .otherwise(F.col("_top").cast("double") / F.col("_total").cast("double") * 100.0))
    return out.select("product_count", "top_count", share_pct.alias("top_share_pct"))


def portfolio_medians(products: DataFrame, *, stored: bool = False) -> DataFrame:
    """One row: exact median quantity over all products and exact median margin
    over products with a non-null margin (infinities are extreme values).
    ``stored`` products are a written table, which is cheap to read again."""
    medians = column_quantiles(products, ["total_qty", "margin_pct"], {"median": 0.5}, stored=stored)
    return medians.agg(*[F.max(F.when(F.col("metric") == metric, F.col("median"))).alias(name)
                         for metric, name in (("total_qty", "median_qty"), ("margin_pct", "median_margin"))])


def with_quadrants(products: DataFrame) -> DataFrame:
    """Every product column plus median_qty, median_margin and quadrant.

    Star (high volume and margin), Workhorse (high volume), Niche (high
    margin) or Problem, where high means at least the portfolio median. A null
    margin has no quadrant. The medians travel as one broadcast row.
    """
    products = written(products, "products")  # read for each median and again for the result
    both = products.crossJoin(F.broadcast(portfolio_medians(products, stored=True)))
    high_qty = F.col("total_qty") >= F.col("median_qty")
    high_margin = F.col("margin_pct") >= F.col("median_margin")
    quadrant = (F.when(F.col("margin_pct").isNull(), F.lit(None).cast("string"))
                .when(high_qty & high_margin, F.lit("Star"))
                .when(high_qty, F.lit("Workhorse"))
                .when(high_margin, F.lit("Niche"))
                .otherwise(F.lit("Problem")))
    return both.withColumn("quadrant", quadrant)


def product_quadrants(products: DataFrame) -> DataFrame:
    """Each product's volume-versus-margin quadrant with the portfolio medians."""
    return with_quadrants(products).select(*PRODUCT_KEYS, "total_qty", "margin_pct", "median_qty",
                                           "median_margin", "quadrant")


def quadrant_summary(products: DataFrame) -> DataFrame:
    """Exactly four rows: product count (0 if none) and mean revenue per quadrant."""
    spark = products.sparkSession
    labels = spark.createDataFrame([(q,) for q in QUADRANTS], "quadrant string")
    stats = (with_quadrants(products).where(F.col("quadrant").isNotNull())
             .groupBy("quadrant")
             .agg(F.count(F.lit(1)).alias("product_count"),
                  F.avg(F.col("revenue").cast("double")).alias("mean_revenue")))
    out = labels.join(stats, "quadrant", "left")
    return out.select("quadrant", F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count"),
                      "mean_revenue")


def quadrant_members(products: DataFrame) -> DataFrame:
    """Quadrant members in display order: stars and workhorses by descending
    quantity, niche and problem products by descending margin."""
    members = with_quadrants(products).where(F.col("quadrant").isNotNull())
    by_qty = F.col("quadrant").isin("Star", "Workhorse")
    sort_value = F.when(by_qty, F.col("total_qty").cast("double")).otherwise(F.col("margin_pct"))
    members = members.withColumn("_sort", sort_value)
    numbered = ranked(members, [F.col("_sort").desc(), *key_order()],
                      partition_by=["quadrant"])
    return numbered.select("quadrant", "position", *PRODUCT_KEYS, "total_qty", "revenue", "profit",
                           "margin_pct")


def with_review_flags(products: DataFrame, *, stored: bool = False) -> DataFrame:
    """Every product column plus review_price (margin below 10) and
    optimise_cost (quantity at least the median and margin below 15). A null
    margin raises neither flag. ``stored`` products are a written table already."""
    products = products if stored else written(products, "products")
    medians = exact_quantiles(products, "total_qty", {"_median_qty": 0.5}, stored=True).select("_median_qty")
    both = products.crossJoin(F.broadcast(medians))
    review = F.coalesce(F.col("margin_pct") < 10, F.lit(False))
    optimise = F.coalesce((F.col("total_qty") >= F.col("_median_qty")) & (F.col("margin_pct") < 15),
                          F.lit(False))
    return both.withColumns({"review_price": review, "optimise_cost": optimise}).drop("_median_qty")


def product_review_flags(products: DataFrame) -> DataFrame:
    """Products whose price needs review or whose cost needs optimising."""
    return with_review_flags(products).select(*PRODUCT_KEYS, "total_qty", "margin_pct", "review_price",
                                              "optimise_cost")


def portfolio_health(products: DataFrame) -> DataFrame:
    """Counts of products, profitable ones, margins above 20, both review flags,
    and the top-fifth revenue share."""
    products = written(products.select(*PRODUCT_KEYS, "total_qty", "revenue", "profit", "margin_pct"), "products")
    counts = with_review_flags(products, stored=True).agg(
        F.count(F.lit(1)).cast("long").alias("product_count"),
        F.count_if(F.col("profit") > 0).cast("long").alias("profitable_count"),
        F.count_if(F.col("margin_pct") > 20).cast("long").alias("high_margin_count"),
        F.count_if(F.col("review_price")).cast("long").alias("review_price_count"),
        F.count_if(F.col("optimise_cost")).cast("long").alias("optimise_cost_count"))
    share_row = top_revenue_share(products, 0.2).select(F.col("top_share_pct").alias("top20_share_pct"))
    return counts.crossJoin(share_row)


def margin_statistics(products: DataFrame) -> DataFrame:
    """Count, mean, exact median, minimum and maximum of non-null margins."""
    m = written(products.select("margin_pct").where(F.col("margin_pct").isNotNull()), "margins")
    median = exact_quantiles(m, "margin_pct", {"median_margin": 0.5}, stored=True).select("median_margin")
    return m.agg(
        F.count(F.lit(1)).cast("long").alias("margin_count"),
        mean_with_infinities(F.col("margin_pct")).alias("mean_margin"),
        F.min("margin_pct").alias("min_margin"),
        F.max("margin_pct").alias("max_margin")).crossJoin(median).select(
        "margin_count", "mean_margin", "median_margin", "min_margin", "max_margin")


def margin_histogram(products: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of finite margins (nulls and infinities left out)."""
    finite = products.where(F.col("margin_pct").isNotNull()
                            & (F.abs(F.col("margin_pct")) != float("inf")))
    return equal_width_histogram(finite, "margin_pct", bins)


def distribution_summary(products: DataFrame) -> DataFrame:
    """Box-plot statistics of revenue, profit and quantity: linear-interpolation
    quartiles, 1.5 × IQR whiskers and outlier counts."""
    metrics = ("revenue", "profit", "total_qty")
    products = written(products.select(*metrics), "products")
    quart = (column_quantiles(products, metrics, {"q1": 0.25, "median": 0.5, "q3": 0.75}, stored=True)
             .select("metric", F.col("n").alias("value_count"), "q1", "median", "q3").where("value_count > 0"))
    long = products.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("_m")).select("_m.*")
    quart = quart.withColumns({
        "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
        "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
    })
    # one row per metric: safe to broadcast
    joined = long.join(F.broadcast(quart), "metric")
    fences = joined.groupBy("metric").agg(
        F.min(F.when(F.col("value") >= F.col("_lo"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_hi"), F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi")))
         .cast("long").alias("outlier_count"))
    out = quart.join(fences, "metric")
    return out.select("metric", "value_count", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      "outlier_count")


def format_profit_table(products: DataFrame, style: str = "rupiah") -> DataFrame:
    """Display text for the product table.

    ``rupiah``: 'Rp 1,234,568'. ``dotted``: '1.234.568', with names cut to 20
    and variations to 15 characters plus '...'. Margins read '12.3%'.
    """
    if style not in ("rupiah", "dotted"):
        raise ValueError(f"unknown style {style!r}; use 'rupiah' or 'dotted'")
    money = fmt.rupiah if style == "rupiah" else fmt.dotted
    qty = (lambda c: fmt.grouped_integer(c, ",")) if style == "rupiah" else fmt.dotted
    name = fmt.shorten(F.col("product_name"), 20) if style == "dotted" else F.col("product_name")
    variation = fmt.shorten(F.col("variation"), 15) if style == "dotted" else F.col("variation")
    return products.select(
        *PRODUCT_KEYS,
        name.alias("name_text"), variation.alias("variation_text"),
        qty(F.col("total_qty")).alias("qty_text"),
        money(F.col("revenue")).alias("revenue_text"),
        money(F.col("total_cost")).alias("cost_text"),
        money(F.col("profit")).alias("profit_text"),
        money(F.col("share_60")).alias("share_60_text"),
        money(F.col("share_40")).alias("share_40_text"),
        fmt.percent_text(F.col("margin_pct"), 1).alias("margin_text"))
