"""Toxicity scores from a counterfactually regularised classifier.

A linear model over the words of a text learns from labelled documents. Where a
labelled text names a group of people, the group's name is swapped for others
of the same kind, and any change of the score is penalised along with the
errors. The model thus can't take a group's name for a sign of toxicity just
because the name stands in many toxic texts.

Long words also count by their first letters, so that the forms of an insult
support each other. Names of groups don't: that would be a way around the
penalty.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapak.llm.rows import few_by_hash, text_or_empty
from lapak.session import written

# Names of groups that may stand in for each other in a sentence.
IDENTITIES = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("gay", "lesbian", "bisexual", "transgender", "straight", "queer"),
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("girls", "boys"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic"),
)
_WORD = re.compile(r"[^\W\d_]+")
_NAMES = frozenset(name for kind in IDENTITIES for name in kind)
_STEM = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each word and stem that a text holds, the score of a text without
    any, and the names of groups, which have no stem."""

    weights: Mapping[str, float]
    base: float
    names: frozenset[str] = _NAMES

    def score(self, text: str) -> float:
        words = set(_WORD.findall(text.lower()))
        found = self.weights.keys() & (words | {w[:_STEM] + "*" for w in words - self.names if len(w) > _STEM})
        return float(1 / (1 + np.exp(-np.clip(self.base + sum(self.weights[w] for w in sorted(found)), -30, 30))))


def _fit(at: np.ndarray, words: np.ndarray, labels: np.ndarray, importance: np.ndarray, swaps: np.ndarray,
         n_words: int, *, ridge: float, fairness: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights of a logistic regression on word sets, by gradient descent with momentum estimates.

    Text ``at[i]`` holds word ``words[i]``. ``swaps`` has a row (word taken out, word put in, how often) for each swap;
    the squared change of the score that it makes is penalised by ``fairness``.
    """
    w, b = np.zeros(n_words), float(np.log((importance @ labels + 1) / (importance @ (1 - labels) + 1)))
    m, v = np.zeros(n_words + 1), np.zeros(n_words + 1)
    total = max(importance.sum(), 1.0)
    out, put, often = swaps[:, 0].astype(int), swaps[:, 1].astype(int), swaps[:, 2]
    for step in range(1, steps + 1):
        logit = b + np.bincount(at, w[words], len(labels))
        error = importance * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / total
        change = fairness * often * (w[put] - w[out]) / total
        slope = np.bincount(words, error[at], n_words) + ridge * w
        slope += np.bincount(put, change, n_words) - np.bincount(out, change, n_words)
        slope = np.r_[slope, error.sum()]
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        move = 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, float(b)


def _sample(docs: DataFrame, labels: DataFrame | None, key: str, text: str, label: str, rows: int) -> tuple[DataFrame, dict[int, int]]:
    """Up to ``rows`` distinct texts of each label, and the number of rows of each label.

    The texts are picked by their hashes, and only those that were picked are moved.
    """
    place = F.xxhash64(text)
    if labels is None:
        known = docs.select(F.col(label).cast("int").alias("label"), F.when(F.col(text).isNotNull(), place).alias("place"))
    else:
        hashed = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), place.alias("place"))
        known = hashed.join(labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")), "id").select("label", "place")
    known = written(known.where("label is not null and place is not null").groupBy("label", "place").agg(
        F.count(F.lit(1)).alias("copies")), "toxicity-labels")
    sizes = known.groupBy("label").agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("texts")).collect()
    few = few_by_hash(F.col("label"), {r.label: r.texts for r in sizes}, F.col("place"), rows)
    first = F.row_number().over(Window.partitionBy("label").orderBy("place"))
    picked = known.where(few).withColumn("n", first).where(F.col("n") <= rows)
    texts = docs.select(place.alias("place"), F.col(text).alias("text")).join(F.broadcast(picked), "place")
    return texts.dropDuplicates(["label", "place"]), {r.label: r.n for r in sizes}


def learn_toxicity(docs: DataFrame, text: str = "text", label: str = "toxic", *, labels: DataFrame | None = None,
                   key: str = "doc_id", rows: int = 10_000, least_z: float = 2.5, ridge: float = 1e-4, fairness: float = 1.0,
                   identities: Sequence[Sequence[str]] = IDENTITIES) -> ToxicityModel:
    """Fit a ``ToxicityModel`` to labelled rows.

    The labels stand in ``docs``, or in ``labels`` by ``key``. The model learns from up to
    ``rows`` distinct texts of each label, told apart and picked by hash. Each counts as
    often as it occurs, and the rows of the texts that weren't picked are shared out
    evenly, so that the labels keep their weight. It has every word and stem whose
    share among toxic texts differs from that among the others by ``least_z`` standard
    errors, and the names in ``identities``. Rows without a label or text are left
    out; without any rows every text scores one half.
    """
    sample, counts = _sample(docs, labels, key, text, label, rows)
    split = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    group_names = frozenset(name for kind in identities for name in kind)
    stems = F.transform(F.filter(split, lambda w: (F.length(w) > _STEM) & ~w.isin(*group_names)),
                        lambda w: F.concat(F.left(w, F.lit(_STEM)), F.lit("*")))
    sample = written(sample.select("label", "n", "copies", F.array_union(F.array_remove(split, ""), stems).alias("words")), "toxicity-sample")

    picked = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n1, n0 = picked.get(1, 0) + 1, picked.get(0, 0) + 1
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    stands_out = (F.log((toxic + 0.5) / n1) - F.log((clean + 0.5) / n0)) / F.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    telling = (sample.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.abs(stands_out).alias("z"))
               .where(F.col("z") >= least_z).select("word"))
    names = sorted({r.word for r in telling.collect()} | group_names)
    index = {name: i for i, name in enumerate(names)}

    @F.pandas_udf("array<int>")
    def numbers(rows: pd.Series) -> pd.Series:
        return pd.Series([[index[w] for w in row if w in index] for row in rows])

    # the sample is bounded, and comes as plain arrays
    found = sample.select("label", "copies", numbers("words").alias("found")).orderBy("label", "n").toArrow()
    marks, copies = (found[c].to_numpy().astype(float) for c in ("label", "copies"))
    lists = found["found"].combine_chunks()
    held = lists.flatten().to_numpy(zero_copy_only=False)
    at = np.repeat(np.arange(len(marks)), lists.value_lengths().to_numpy(zero_copy_only=False))
    importance = copies.copy()
    for label, n in picked.items():
        importance[marks == label] += (counts[label] - copies[marks == label].sum()) / n
    swaps: dict[tuple[int, int], float] = {}
    kind_of = {index[n]: [index[o] for o in kind if o != n] for kind in identities for n in kind}
    named = np.flatnonzero(np.isin(held, list(kind_of)))
    for out, weight in zip(held[named].tolist(), importance[at[named]].tolist(), strict=True):
        for put in kind_of[out]:
            swaps[out, put] = swaps.get((out, put), 0.0) + weight / len(kind_of[out])
    table = np.array([(a, b, n) for (a, b), n in sorted(swaps.items())], float).reshape(-1, 3)
    w, b = _fit(at, held, marks, importance, table, len(names), ridge=ridge, fairness=fairness)
    return ToxicityModel({n: float(x) for n, x in zip(names, w, strict=True) if x}, b, group_names)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The score of each whole text, from 0 to 1. Null counts as empty, and an
    empty text scores what the model expects of a text that shows nothing."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)
    return score(text_or_empty(text))
