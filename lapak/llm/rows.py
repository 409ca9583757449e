"""Helpers that the corpus operators share.

Words are runs of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed and carriage return).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"


def text_or_empty(text: Column | str) -> Column:
    """The text, or an empty string where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text, in order, as an array."""
    return F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with room for an operator's own columns, and what restores the table's own in the result.

    The columns that operators add for themselves begin with an underscore. Those of the table
    that do so too, but for the ones in ``used``, travel in a single column meanwhile.
    """
    aside = [c for c in docs.columns if c.startswith("_") and c not in used]
    if not aside:
        return docs, lambda result: result

    def restored(result: DataFrame) -> DataFrame:
        own = [F.col("_aside").getField(c).alias(c) if c in aside else F.col(c) for c in docs.columns if c in aside or c in result.columns]
        return result.select(*own, *[c for c in result.columns if c != "_aside" and c not in docs.columns])

    return docs.select(*[c for c in docs.columns if c not in aside], F.struct(*aside).alias("_aside")), restored


def few_by_hash(group: Column, counts: Mapping[object, int], place: Column, rows: int) -> Column:
    """True for about three times ``rows`` texts of each group, those with the lowest hash.

    Picking exactly ``rows`` of these takes one small task for each group,
    however many texts the table has. ``counts`` has the number of distinct
    texts of each group. Copies of a text share its hash, so all or none of
    them are chosen, and must be reduced to one before texts are counted off.
    """
    chosen = F.lit(False)
    for name, count in counts.items():
        highest = int(-(1 << 63) + min(1.0, 3 * rows / count) * (1 << 64)) if 3 * rows < count else (1 << 63) - 1
        chosen = chosen | ((group == F.lit(name)) & (place <= F.lit(highest)))
    return chosen
