"""Quality filtering by weak supervision.

Simple rules vote that a document is good (1) or bad (-1), or abstain (0).
No rule decides alone: expectation-maximisation over all votes estimates how
often each rule says "good" about good and about bad documents, and each
document gets the posterior probability that it is good. The votes are counted
by pattern first, so the estimation works on at most 3^rules rows however many
documents there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapak.llm.rows import SPACES, set_aside, text_or_empty, words_of
from lapak.session import written

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
_WINDOW = 3


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice."""
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW)
    windows = F.when(F.size(words) >= _WINDOW, F.transform(starts, lambda i: F.struct(
        F.xxhash64(*[F.get(words, i + k) for k in range(_WINDOW)]).alias("h"), i.alias("i"))))
    return F.sort_array(windows)


def _repeated_starts(windows: Column) -> Column:
    """Starts of windows whose neighbour in hash order is equal, ascending."""
    def start(w: Column, k: Column) -> Column:
        same = [F.coalesce(F.get(windows, k + d)["h"] == w["h"], F.lit(False)) for d in (-1, 1)]
        return F.when(same[0] | same[1], w["i"])
    return F.sort_array(F.filter(F.transform(windows, start), lambda i: i.isNotNull()))


def _covered(starts: Column) -> Column:
    """Number of words that windows at the ascending ``starts`` cover."""
    def step(seen: Column, i: Column) -> Column:
        end = i + _WINDOW
        return F.struct(end.alias("end"), (seen["n"] + end - F.greatest(i, seen["end"])).alias("n"))
    return F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step)["n"]


def text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the figures that the rules look at.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
    characters ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in three-word windows found at
    least twice in the text; ``n_capitals``, upper-case letters; ``n_marks``,
    characters that are neither letters nor white space. A null text counts as
    empty, and every figure of an empty text is 0. Columns of these names are
    replaced.
    """
    body = text_or_empty(text)
    lines = F.filter(F.split(body, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    steps = [
        {"_words": words_of(body), "_lines": lines, "_marks": F.regexp_replace(body, r"[\p{Ll}\s]+", "")},
        {"_windows": _repeat_words(F.col("_words"))},
        {"_starts": _repeated_starts(F.col("_windows"))},
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.length(F.regexp_replace("_marks", r"[^#*$%&|<>]+", "")).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(_covered(F.col("_starts")), F.lit(0)).cast("long"),
            "n_capitals": F.length(F.regexp_replace("_marks", r"\P{Lu}+", "")).cast("long"),
            "n_marks": F.length(F.regexp_replace("_marks", r"\p{L}+", "")).cast("long"),
        },
    ]
    out = docs.drop(*(c for c in docs.columns if c.lower() in STATS))
    for step in steps:
        out = out.withColumns(step)
    return out.drop("_words", "_lines", "_marks", "_windows", "_starts")


@dataclass(frozen=True)
class Rule:
    """Votes good where ``value`` is at most ``good``, bad where it is at least
    ``bad``, and abstains between the two and where it is null."""

    name: str
    value: Column
    good: float
    bad: float

    def vote(self) -> Column:
        return (F.when(self.value <= self.good, 1).when(self.value >= self.bad, -1)
                .otherwise(0).cast("tinyint"))


def default_rules() -> list[Rule]:
    """Rules over ``text_stats``. Running prose has a mark for every few words,
    few capitals and hardly any symbols; clutter departs from it in several
    ways at once, which is what lets the votes confirm each other."""
    n = F.when(F.col("n_words") > 0, F.col("n_words"))
    chars = F.when(F.col("word_chars") > 0, F.col("word_chars"))
    return [
        Rule("few_symbols", F.col("n_symbols") / n, 0.02, 0.1),
        Rule("few_marks_in_words", F.col("n_marks") / n, 0.4, 0.9),
        Rule("mostly_letters", F.col("n_marks") / chars, 0.07, 0.14),
        Rule("few_capitals", F.col("n_capitals") / chars, 0.1, 0.3),
        Rule("little_repetition", F.col("n_repeat_words") / n, 0.2, 0.5),
        Rule("usual_word_length", F.abs(chars / n - 6.0), 2.5, 4.5),
        Rule("few_equal_lines", F.col("n_dup_lines") / n, 0.01, 0.05),
    ]


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and for each rule the chance that a vote says
    "good" about a good and about a bad document."""

    good: float
    rules: tuple[tuple[float, float], ...]

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Probability that a document with these votes is good."""
        logit = F.lit(math.log(self.good / (1 - self.good)))
        for vote, (a, b) in zip(votes, self.rules, strict=True):
            logit = logit + (F.when(vote == 1, math.log(a / b))
                             .when(vote == -1, math.log((1 - a) / (1 - b))).otherwise(0.0))
        return 1 / (1 + F.exp(-logit))


def fit_votes(votes: DataFrame, names: Sequence[str], *, rounds: int = 50,
              tolerance: float = 1e-4) -> VoteModel:
    """Estimate a ``VoteModel`` from the vote columns ``names`` of all documents.

    It starts from rules that are right four times in five and stops when no
    estimate moves by more than ``tolerance``. Every estimate is smoothed by
    one imagined vote each way, so an empty table gives even odds.
    """
    patterns = votes.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).coalesce(1).checkpoint()
    model = VoteModel(0.8, tuple((0.8, 0.2) for _ in names))
    for _ in range(rounds):
        sides = patterns.withColumn("_good", F.col("_n") * model.posterior([F.col(c) for c in names]))
        sides = sides.withColumn("_bad", F.col("_n") - F.col("_good"))
        sums = [F.sum("_good"), F.sum("_bad")]
        for c in names:
            for side in ("_good", "_bad"):
                sums += [F.sum(F.when(F.col(c) == 1, F.col(side))), F.sum(F.when(F.col(c) != 0, F.col(side)))]
        got = [x or 0.0 for x in sides.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()]
        rates = [(yes + 1) / (voted + 2) for yes, voted in zip(got[2::2], got[3::2], strict=True)]
        before = (model.good, *sum(model.rules, ()))
        model = VoteModel((got[0] + 1) / (got[0] + got[1] + 2), tuple(zip(rates[::2], rates[1::2], strict=True)))
        if max(abs(x - y) for x, y in zip((model.good, *rates), before, strict=True)) < tolerance:
            break
    return model


def score_quality(docs: DataFrame, text: str = "text", rules: Sequence[Rule] | None = None, *,
                  keep_text: bool = True) -> DataFrame:
    """Add ``text_stats``, ``quality`` (posterior probability of a good
    document) and ``base_failed``.

    ``base_failed`` marks texts that are too short to judge (under 50 words) or
    consist to more than half of repeated three-word windows. Rows are judged
    one by one: repeated rows get equal results and null texts count as empty.
    The rows with their figures and votes are written once to the shared
    folder, because the estimation and the result both read them. With
    ``keep_text=False`` the text column isn't written and not returned.
    """
    docs, restored = set_aside(docs, text.partition(".")[0])
    rules = list(rules or default_rules())
    names = [f"_vote_{r.name}" for r in rules]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    voted = text_stats(docs.withColumn("_text", F.col(text)), "_text").withColumns(
        {c: r.vote() for c, r in zip(names, rules, strict=True)}).drop("_text")
    voted = written(voted if keep_text else voted.drop(text), "quality-votes")
    model = fit_votes(voted, names)
    return restored(voted.withColumn("quality", model.posterior([F.col(c) for c in names]))
                    .withColumn("base_failed", failed).drop(*names))


def good_documents(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents, with their own columns only, that pass the base check and
    are good with a probability of at least ``least``."""
    scored = score_quality(docs.select(F.struct(*docs.columns).alias("_row")), f"_row.{text}")
    return scored.where(~F.col("base_failed") & (F.col("quality") >= least)).select("_row.*")
