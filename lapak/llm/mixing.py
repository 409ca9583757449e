"""Mixing sources to target weights by temperature.

Source i holds a share p_i of all tokens and gets the weight p_i^a / sum(p^a).
With a = 1 the mixture is the corpus as it is; a towards 0 makes all sources
equal. The exponent is found by bisection so that the mixture reaches a target
entropy or keeps repetition within a limit. The weights then become whole
passes over each source and part of one more, dealt in blocks of documents
whose order is permuted anew for each pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lapak.functions.joins import splittable_join
from lapak.llm.rows import set_aside, text_or_empty
from lapak.session import written

BLOCKS = 1024
_UNIT = 2.0 ** 63


def token_estimate(text: str) -> Column:
    """Tokens of a text, taken as one for every four UTF-8 bytes, rounded up."""
    return F.ceil(F.octet_length(text_or_empty(text)) / 4)


def _entropy(totals: DataFrame, exponent: float) -> float:
    """Entropy in nats of the weights that ``exponent`` gives."""
    power = F.exp(exponent * F.col("log_share"))
    z, s = totals.agg(F.sum(power), F.sum(power * F.col("log_share"))).first()
    return math.log(z) - exponent * s / z


def find_exponent(totals: DataFrame, *, max_repeats: float | None = None,
                  entropy: float | None = None, steps: int = 30) -> float:
    """Bisect the exponent, between 0 and 1, for one of two targets.

    ``max_repeats`` gives the smallest exponent with which no source is passed
    over more than that many times as often as any other. ``entropy`` gives
    the exponent whose weights have that entropy, as a share of the largest
    possible (that of equal weights); a target that the corpus exceeds as it
    is gives 1. ``totals`` has a row for each source with its ``log_share``.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    n, low, high = totals.agg(F.count("log_share"), F.min("log_share"), F.max("log_share")).first()
    if n < 2:
        return 1.0

    def met(exponent: float) -> bool:
        if max_repeats is not None:
            return math.exp((1 - exponent) * (high - low)) <= max_repeats
        return _entropy(totals, exponent) <= entropy * math.log(n)

    below, above = 0.0, 1.0
    if met(below):
        return below
    for _ in range(steps):
        middle = (below + above) / 2
        below, above = (below, middle) if met(middle) else (middle, above)
    return above


def _turn(source: str, seed: int, epoch: Column) -> Column:
    """Place, from 0 to 1, of a row's block in a source's permutation for one pass."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(source), F.col("_block"), epoch), 1) / _UNIT


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", *,
                max_repeats: float | None = None, entropy: float | None = None,
                budget: int | None = None, seed: int = 7) -> DataFrame:
    """Repeat documents so that their sources reach the mixture's weights.

    ``budget`` is the number of tokens of the mixture. Without it, it is the
    smallest with which every source is passed over at least once, so no
    document is lost. A source whose share of the budget ends within a pass
    gets whole blocks (1/1024 of a source) up to that share.

    The result has a row for each time that a document is used, with the
    columns of ``docs`` and ``mix_weight`` (its source's weight), ``mix_epoch``
    (from 1) and ``mix_order`` (0 to 1: sorted by it, every stretch of the
    mixture has the target weights). Rows without a source form one of their
    own. A source without any text has weight 0 and is passed over once.
    Repeated rows are used like any others. Columns of these names are replaced.
    """
    if max_repeats is None and entropy is None:
        max_repeats = 2.0
    docs, restored = set_aside(docs.drop("mix_weight", "mix_epoch", "mix_order"), source, text, key)
    block = F.pmod(F.xxhash64(F.col(key), F.col(text)), F.lit(BLOCKS))
    blocks = written(docs.select(F.col(source).alias("_source"), block.alias("_block"),
                                 token_estimate(text).alias("_tokens"))
                     .groupBy("_source", "_block").agg(F.sum("_tokens").alias("_tokens")), "mix-blocks")
    sums = blocks.groupBy("_source").agg(F.sum("_tokens").alias("_total"))
    everything = sums.agg(F.sum("_total")).first()[0] or 0
    totals = written(sums.withColumn("log_share", F.when(
        F.col("_total") > 0, F.log(F.col("_total") / F.lit(float(max(everything, 1)))))), "mix-totals")

    exponent = find_exponent(totals, max_repeats=max_repeats, entropy=entropy)
    power = F.exp(exponent * F.col("log_share"))
    z = totals.agg(F.sum(power)).first()[0] or 1.0
    weighted = totals.withColumn("mix_weight", F.coalesce(power / z, F.lit(0.0)))
    if budget is None:
        budget = weighted.agg(F.max(F.when(F.col("mix_weight") > 0, F.col("_total") / F.col("mix_weight")))).first()[0] or 0
    passes = F.when(F.col("_total") > 0, F.round(F.col("mix_weight") * F.lit(float(budget)) / F.col("_total"), 6))
    planned = weighted.withColumn("_passes", F.coalesce(passes, F.lit(1.0))).withColumn("_whole", F.floor("_passes"))

    # the last, partial pass takes blocks in its own order up to the source's share
    dealt = (splittable_join(blocks, planned.select("_source", "_total", "_passes", "_whole"), ["_source"])
             .withColumn("_turn", _turn("_source", seed, F.col("_whole") + 1)))
    upto = Window.partitionBy("_source").orderBy("_turn", "_block").rowsBetween(Window.unboundedPreceding, 0)
    share = (F.col("_passes") - F.col("_whole")) * F.col("_total")
    last = (dealt.withColumn("_sum", F.sum("_tokens").over(upto)).where(F.col("_sum") <= share)
            .groupBy("_source").agg(F.max("_turn").alias("_last")))
    plan = written(splittable_join(planned.select("_source", "mix_weight", "_passes", "_whole"), last, ["_source"], "left"),
                   "mix-plan")

    rows = splittable_join(docs.withColumn("_source", F.col(source)).withColumn("_block", block), plan, ["_source"])
    extra = F.coalesce(_turn("_source", seed, F.col("_whole") + 1) <= F.col("_last"), F.lit(False)).cast("long")
    times = F.col("_whole") + extra
    rows = (rows.where(times > 0).withColumn("mix_epoch", F.explode(F.sequence(F.lit(1).cast("long"), times)))
            .withColumn("mix_order", (F.col("mix_epoch") - 1 + _turn("_source", seed, F.col("mix_epoch"))) / F.ceil("_passes")))
    return restored(rows.withColumn("mix_epoch", F.col("mix_epoch").cast("int")).select(
        *docs.columns, "mix_weight", "mix_epoch", "mix_order"))
