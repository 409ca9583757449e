"""Display text for report tables, built from ``format_number`` (which rounds
the exact binary value half-to-even, like Python's ``format``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_integer(x: Column, sep: str = ",") -> Column:
    """Round half-even to an integer and group thousands with ``sep``."""
    text = F.format_number(x, 0)
    return text if sep == "," else F.translate(text, ",", sep)


def fixed(x: Column, places: int) -> Column:
    """Python's ``f"{x:.{places}f}"``: fixed decimals, no grouping, 'inf' for infinities."""
    text = F.regexp_replace(F.format_number(x, places), ",", "")
    return (F.when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .otherwise(text))


def rupiah(x: Column) -> Column:
    """'Rp 1,234,568'; negatives read 'Rp -1,234,568'."""
    return F.concat(F.lit("Rp "), grouped_integer(x, ","))


def dotted(x: Column) -> Column:
    """'1.234.568', the dot-grouped style of the desktop report."""
    return grouped_integer(x, ".")


def shorten(text: Column, width: int) -> Column:
    """Cut to ``width`` characters and add '...' when longer."""
    return F.when(F.char_length(text) > width,
                  F.concat(F.substring(text, 1, width), F.lit("..."))).otherwise(text)


def percent_text(x: Column, places: int) -> Column:
    """'12.3%' with ``places`` decimals; null stays null."""
    return F.when(x.isNotNull(), F.concat(fixed(x, places), F.lit("%")))


def compact_count(x: Column) -> Column:
    """Viewer counts: '0' for null or 0, '1.2M' from a million, '1.2K' from a
    thousand, else the integer with comma thousands."""
    return (F.when(x.isNull() | (x == 0), F.lit("0"))
            .when(F.abs(x) >= 1_000_000, F.concat(fixed(x / 1_000_000, 1), F.lit("M")))
            .when(F.abs(x) >= 1_000, F.concat(fixed(x / 1_000, 1), F.lit("K")))
            .otherwise(grouped_integer(x, ",")))


def rupiah_or_zero(x: Column) -> Column:
    """Money for the creator table: null or 0 gives 'Rp 0'."""
    return F.when(x.isNull() | (x == 0), F.lit("Rp 0")).otherwise(rupiah(x))
