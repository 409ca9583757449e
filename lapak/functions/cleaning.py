"""Column expressions that turn exported text into typed values.

Every parser here is a built-in Spark expression (regular expressions, casts
and ``try_*`` functions), so cleaning runs inside whole-stage code generation
and a bad value gives 0 or null instead of failing the job.

Known quirks kept on purpose, because reported figures depend on them:

* thousands separators are not understood: ``Rp 15.000`` reads as 15 and
  ``1.234.567`` (two dots) as 0;
* all digits of a value run together, so a watch time of ``1m 30s`` reads as 130;
* percentages are not divided by 100 (``12,5%`` is 12.5, ``0.125`` stays 0.125).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# A number as Python's float() reads the cleaned text: optional minus, digits
# with at most one decimal point, at least one digit.
NUMBER_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Order and session start times, tried in this order. Month-first, never day-first.
DEFAULT_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm", "MM/dd/yyyy HH:mm:ss")

_FIELDS = {"yyyy": ("year", 4), "MM": ("month", 2), "dd": ("day", 2),
           "HH": ("hour", 2), "mm": ("minute", 2), "ss": ("second", 2)}
_TOKEN = re.compile(r"yyyy|MM|dd|HH|mm|ss")


def clean_number(c: Column, source_is_numeric: bool = False) -> Column:
    """Exported number text to a double; anything unreadable (null, '', '-') is 0.

    Keeps only digits, '.', ',' and '-', turns each ',' into '.', then reads the
    rest when it is a plain decimal number. Numeric-typed input passes through.
    """
    if source_is_numeric:
        return F.coalesce(c.cast("double"), F.lit(0.0))
    kept = F.translate(F.regexp_replace(c, r"[^0-9.,\-]", ""), ",", ".")
    return F.when(kept.rlike(NUMBER_TEXT), kept.try_cast("double")).otherwise(F.lit(0.0))


def clean_percentage(c: Column, source_is_numeric: bool = False) -> Column:
    """Rate text to a double: drop '%', turn ',' into '.', read a plain decimal,
    else 0. Not divided by 100. Other characters, spaces too, are not dropped, so '1d' and ' 5' are 0."""
    if source_is_numeric:
        return F.coalesce(c.cast("double"), F.lit(0.0))
    text = F.translate(F.regexp_replace(c, "%", ""), ",", ".")
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double")).otherwise(F.lit(0.0))


def duration_minutes(c: Column) -> Column:
    """Duration text to whole minutes.

    60 × the first number followed by 'h' plus the first number followed by
    'm' (case ignored). When both are 0, falls back to all digit runs: one run
    is minutes, two or more are hours and minutes. No digits gives 0.
    So '1h 30m' is 90, '01:30:45' is 90, '45s' is 45 and '1 jam 30 menit' is 30.
    """
    hours = F.coalesce(F.regexp_extract(c, r"(?i)(\d+)\s*h", 1).try_cast("long"), F.lit(0))
    minutes = F.coalesce(F.regexp_extract(c, r"(?i)(\d+)\s*m", 1).try_cast("long"), F.lit(0))
    runs = F.regexp_extract_all(c, F.lit(r"(\d+)"), F.lit(1))
    first = F.coalesce(F.get(runs, 0).try_cast("long"), F.lit(0))
    second = F.coalesce(F.get(runs, 1).try_cast("long"), F.lit(0))
    fallback = (F.when(F.size(runs) >= 2, first * 60 + second)
                .when(F.size(runs) == 1, first)
                .otherwise(F.lit(0)))
    return (F.when(c.isNull(), F.lit(0).cast("long"))
            .when((hours == 0) & (minutes == 0), fallback)
            .otherwise(hours * 60 + minutes)).cast("long")


def _format_layout(fmt: str) -> tuple[str, dict[str, tuple[int, int]]]:
    """A fixed-width datetime pattern as a whole-text regex and each field's
    1-based start and width in the text."""
    parts, fields, pos = ["^"], {}, 0
    for m in _TOKEN.finditer(fmt):
        parts.append(re.escape(fmt[pos:m.start()]))
        name, width = _FIELDS[m.group(0)]
        parts.append(rf"\d{{{width}}}")
        fields[name] = (m.start() + 1, width)
        pos = m.end()
    parts.append(re.escape(fmt[pos:]))
    parts.append(r"\z")
    return "".join(parts), fields


def parse_timestamp(c: Column, formats: Sequence[str] = DEFAULT_TIME_FORMATS) -> Column:
    """Parse text with the first pattern that matches the whole text.

    Patterns are built from yyyy, MM, dd, HH, mm and ss with literal
    separators, so once the text has a pattern's shape each field sits at a
    fixed position. The result is a ``timestamp_ntz`` (no time zone shift);
    text no pattern matches, or an impossible date, gives null rather than an error.
    """
    candidates = []
    for fmt in formats:
        regex, fields = _format_layout(fmt)
        value = {name: F.lit(0) for name in ("hour", "minute", "second")}
        for name, (start, width) in fields.items():
            value[name] = F.substring(c, start, width).try_cast("int")
        ts = F.try_make_timestamp_ntz(value["year"], value["month"], value["day"],
                                      value["hour"], value["minute"], value["second"])
        candidates.append(F.when(c.rlike(regex), ts))
    return F.coalesce(*candidates) if len(candidates) > 1 else candidates[0]


def is_numeric_type(dtype) -> bool:
    return isinstance(dtype, NumericType)
