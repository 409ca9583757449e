"""How filters work together: what each removes, alone, in any order and on average.

The filters play a removal game: the value of a coalition of filters is the
number of documents that fail at least one of them. The potential of a coalition
follows from those of the coalitions with one filter less, and a filter's
Shapley value (its removals, averaged over all orders) is the potential of all
filters minus the potential without it. What a filter removes at one step of one
order is the difference between two coalitions' values.

The game needs only the number of documents for each set of failed filters, so
texts are read once and never move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.llm.rows import text_or_empty
from lapak.session import written

# A: under 100 words. B: fewer than 80 distinct words in 100. C: more than 10
# capitals A to Z in 100 characters. D: any of the symbols. E: text seen before.
FILTERS = "ABCDE"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
_REPEATED = 1 << FILTERS.index("E")
STEP_COLUMNS = "filter_order string, step int, kept long, removed long, redundant long, unique_fails long, " \
               "good_lost long, toxic_lost long, shapley long"


def failed_rules(text: str) -> int:
    """The filters A to D that a text fails, as bits from the lowest."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
             100 * (len(data) - len(data.translate(None, CAPITALS))) > 10 * len(text),
             len(data.translate(None, SYMBOLS)) < len(data))
    return sum(1 << i for i, fail in enumerate(fails) if fail)


def _judged(text: Column) -> Column:
    """``failed_rules`` and a digest of each text; null counts as empty."""
    @F.pandas_udf("failed int, digest binary")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"failed": [failed_rules(t) for t in texts],
                             "digest": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).digest()[:16] for t in texts]})
    return judge(text_or_empty(text))


def failure_counts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   part: str = "lang") -> DataFrame:
    """Documents by part and failed filters: ``part``, ``failed``, ``docs``, ``good``, ``toxic``.

    A null part counts as an empty string. Of the rows with equal texts, the one
    with the smallest key passes filter E (rows without a key come last) and
    all others fail it, so a repeated row fails. ``good`` and ``toxic`` count
    the documents that ``labels`` marks so; a key that is labelled more than
    once has each mark that any of its labels gives it.
    """
    marks = labels.groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       _judged(F.col(text)).alias("j")).select("id", "part", "j.*")
    rows = written(rows.join(marks, F.col("id") == F.col("_labelled"), "left")
                   .select("id", "part", "failed", "digest", F.coalesce("good", F.lit(0)).alias("good"),
                           F.coalesce("toxic", F.lit(0)).alias("toxic")), "filter-failures")
    sums = [F.sum(c).alias(c) for c in ("docs", "good", "toxic")]
    every = rows.groupBy("part", F.col("failed").bitwiseOR(F.lit(_REPEATED)).alias("failed")).agg(
        F.count(F.lit(1)).alias("docs"), *sums[1:])
    # the first of each text was counted as a repetition, too: move it over
    first = (rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "part", "failed", "good", "toxic"))
                                        .alias("f")).select("f.*")
             .groupBy("part", "failed").agg(F.count(F.lit(1)).alias("docs"), *sums[1:]))
    back = first.select("part", F.col("failed").bitwiseOR(F.lit(_REPEATED)).alias("failed"),
                        *[(-F.col(c)).alias(c) for c in ("docs", "good", "toxic")])
    return every.unionByName(first).unionByName(back).groupBy("part", "failed").agg(*sums)


def removal_game(counts: Sequence[int], n: int) -> list[int]:
    """The value of each coalition (a set of bits) from the documents with each set of failed filters."""
    everyone = (1 << n) - 1
    within = list(counts)  # documents whose failures all lie within a set
    for i in range(n):
        within = [c + (within[s ^ (1 << i)] if s >> i & 1 else 0) for s, c in enumerate(within)]
    return [within[everyone] - within[everyone ^ s] for s in range(1 << n)]


def potentials(values: Sequence[int], n: int) -> list[int]:
    """The potential of each coalition, times ``n`` factorial, which makes it whole.

    P(S) is the value of S plus the potentials of S without each of its members, divided by its size.
    """
    found = [0] * len(values)
    for s in range(1, len(values)):
        members = [1 << i for i in range(n) if s >> i & 1]
        found[s] = (factorial(n) * values[s] + sum(found[s ^ m] for m in members)) // len(members)
    return found


def audit_steps(docs: Sequence[int], good: Sequence[int], toxic: Sequence[int], names: str = FILTERS) -> pd.DataFrame:
    """The ``STEP_COLUMNS`` for every order of the filters, from the counts for each set of failed filters."""
    n = len(names)
    value, lost_good, lost_toxic = (removal_game(c, n) for c in (docs, good, toxic))
    potential, everyone, total = potentials(value, n), (1 << n) - 1, sum(docs)
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = value[after] - value[before]
            rows.append(("".join(names[j] for j in order), step, total - value[after], removed, value[1 << i] - removed,
                         value[everyone] - value[everyone ^ 1 << i], lost_good[after] - lost_good[before],
                         lost_toxic[after] - lost_toxic[before], potential[everyone] - potential[everyone ^ 1 << i]))
            before = after
    return pd.DataFrame(rows, columns=[c.split()[0] for c in STEP_COLUMNS.split(", ")])


def audit_filters(counts: DataFrame, names: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters, for each part of ``failure_counts``.

    ``kept`` documents are left after the step and ``removed`` go in it;
    ``redundant`` ones fail its filter but went earlier, ``unique_fails`` fail
    no other. ``good_lost`` and ``toxic_lost`` are removed and marked so.
    ``shapley`` sums the filter's removals over all orders. A part without
    documents has no rows. ``names`` has a letter for each filter.
    """
    def steps(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        by_set = rows.set_index("failed").reindex(range(1 << len(names)), fill_value=0)
        found = audit_steps(*[[int(x) for x in by_set[c]] for c in ("docs", "good", "toxic")], names)
        found.insert(0, "part", key[0])
        return found

    return counts.groupBy("part").applyInPandas(steps, f"part string, {STEP_COLUMNS}")
