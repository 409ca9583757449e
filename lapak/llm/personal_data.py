"""Personal data in texts, found by anchors that are expanded.

One pass of an Aho-Corasick automaton finds every place where personal data can
stand: at-signs, plus signs, digits, schemes of addresses, and words that
announce an identifier. From each such anchor a small parser goes left or right
to the value's boundaries and checks it. Text without an anchor is never parsed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lapak.llm.rows import text_or_empty

# In the order in which spans with the same start are listed. The first four
# follow fixed patterns; the others depend on the words around a value.
PATTERNED = ("email", "ip", "card", "phone")
KINDS = (*PATTERNED, "url", "account")
SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://", "mailto:", "tel:", "sip:")
CUES = (
    "account", "acct", "api key", "api-key", "api_key", "apikey", "bank account", "customer id", "driving licence",
    "driver's license", "iban", "konto", "kontonummer", "license no", "login", "numéro de compte", "passport",
    "passwd", "password", "passwort", "secret", "social security", "ssn", "tax id", "token", "user id", "userid")

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"[^\s<>\"'`|]+")
# What may stand between a cue and its value: a word such as "number", a sign and a quote.
_GAP = re.compile(r"[ \t_-]{0,3}(?:(?:number|nummer|no|nr|id|key)\b\.?)?[ \t]{0,3}(?:is\b|[:=#])?[ \t]{0,3}[\"']?", re.I)
_VALUE = re.compile(r"[A-Za-z0-9]++(?:[ -]?[0-9][A-Za-z0-9]*+|[_./+-][A-Za-z0-9]++)*+")

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _iban(value: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _is_ip(found: str) -> bool:
    return all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in found.split(".")))


def _is_account(value: str) -> bool:
    """Whether a value after a cue is an identifier rather than a word, a year or an amount."""
    plain = re.sub(r"[^A-Za-z0-9]", "", value)
    if re.fullmatch(r"[A-Za-z]{2}[0-9]{2}[A-Za-z0-9]{11,30}", plain):
        return _iban(plain.upper())
    return sum(c.isdigit() for c in plain) >= 6 or (len(plain) >= 12 and sum(c.isdigit() for c in plain) >= 3)


def _fold(text: str) -> str:
    """The text in lower case, with every character in its place."""
    return text.replace("İ", "i").lower()  # the one letter that becomes two


class Finder:
    """The automaton over all anchors, with what each anchor starts."""

    def __init__(self, cues: Iterable[str] = CUES) -> None:
        self.anchors = ahocorasick.Automaton()
        marks = {"@": "email", "+": "phone", **dict.fromkeys(string.digits, "digit"), **dict.fromkeys(SCHEMES, "url")}
        for anchor, kind in {**marks, **{_fold(c): "account" for c in cues}}.items():
            self.anchors.add_word(anchor, (kind, len(anchor)))
        self.anchors.make_automaton()

    def find(self, text: str) -> list[Span]:
        """All spans (kind, start, end) in code points, by start and then by kind.

        Spans of one kind don't overlap; the leftmost counts. A candidate that
        fails its check is passed over as a whole. Addresses and accounts are
        left out where an email, IP address, card or phone number covers them.
        """
        spans: list[Span] = []
        ends = dict.fromkeys(KINDS, 0)
        last_sign = 0

        def take(kind: str, start: int, end: int, right: bool) -> None:
            ends[kind] = end
            if right:
                spans.append((kind, start, end))

        for last, (anchor, size) in self.anchors.iter(_fold(text)):
            at = last - size + 1
            if anchor == "digit":
                if at >= ends["card"] and (found := _CARD.match(text, at)):
                    digits = re.sub("[ -]", "", found[0])
                    take("card", at, found.end(), 14 <= len(digits) <= 19 and _luhn(digits))
                starts = at == ends["ip"] or not "0" <= text[at - 1:at] <= "9"
                if at >= ends["ip"] and starts and (found := _IP.match(text, at)):
                    take("ip", at, found.end(), _is_ip(found[0]))
            elif anchor == "email":
                name = text[max(ends["email"], last_sign):at]
                start = at - len(name) + len(name.rstrip(_LOCAL))
                last_sign = at + 1
                if start < at and (found := _DOMAIN.match(text, at + 1)):
                    take("email", start, found.end(), True)
            elif anchor == "phone":
                if found := _PHONE.match(text, at):
                    take("phone", at, found.end(), 10 <= sum(c.isdigit() for c in found[0]) <= 15)
            elif at >= ends[anchor] and not text[at - 1:at].isalnum():
                if anchor == "account":
                    start, end, right = self._account(text, last + 1)
                else:
                    start, (end, right) = at, self._address(text, last + 1)
                take(anchor, start, end, right)
        return _uncovered(sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]))))

    @staticmethod
    def _address(text: str, after: int) -> tuple[int, bool]:
        """The end of an address, and whether it names a person: a mailbox, a phone
        number, or a host with a login before it."""
        found = _ADDRESS.match(text, after)
        if not found:
            return after, False
        rest = found[0].rstrip(".,;:!?)]}")
        if text[after - 1] == "/":
            personal = "@" in re.split("[/?#]", rest, maxsplit=1)[0][1:]
        else:
            personal = "@" in rest[1:] or "%40" in rest[1:] or sum("0" <= c <= "9" for c in rest) >= 7
        return (after + len(rest), True) if personal else (found.end(), False)

    @staticmethod
    def _account(text: str, after: int) -> tuple[int, int, bool]:
        """The value that a cue announces, and whether it is an identifier."""
        if text[after:after + 1].isalpha():
            return after, after, False
        found = _VALUE.match(text, _GAP.match(text, after).end())
        if found and _is_account(found[0]):
            return *found.span(), True
        return after, after, False


def _uncovered(spans: list[Span]) -> list[Span]:
    """Sorted spans without the addresses and accounts that a patterned span covers."""
    left, reach = [], 0
    for kind, start, end in spans:
        if kind in PATTERNED:
            reach = max(reach, end)
        if kind in PATTERNED or end > reach:
            left.append((kind, start, end))
    return left


def find_personal_data(text: Column | str, cues: Sequence[str] = CUES) -> Column:
    """The personal data in each whole text, as an array of ``kind``, ``start`` and ``end``.

    Places count code points from 0, ends are exclusive. Null and empty texts
    have none. ``cues`` are words, in any case, that announce an identifier.
    """
    words, ready = tuple(cues), []

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        if not ready:
            ready.append(Finder(words))
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in ready[0].find(t)] for t in texts], dtype=object)
    return spans(text_or_empty(text))


def mask(text: str, spans: Iterable[Span]) -> str:
    """The text with its spans replaced by their kinds, such as ``<email>``.
    Spans that overlap are replaced as one, by the kind of the first."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(out) + text[done:]
