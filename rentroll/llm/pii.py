"""Personal identifiers in text, plain and disguised.

Plain e-mail addresses, IPv4 addresses, card numbers and phone numbers are found as written.
Disguised ones are found by rewriting a text through a chain of small transducers - look-alike
characters to ASCII, bracketed or spoken ``at`` and ``dot`` to ``@`` and ``.``, spelled digits to digits -
that carry the source position of every character they write. Identifiers in the rewritten text are then
mapped back to the characters they came from.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def plain_spans(text: str) -> list[Span]:
    """Identifiers as written: leftmost matches of each kind that pass the check of their kind."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


# Cyrillic and Greek letters that look like a Latin one, each above its look-alike.
_LOOK_ALIKE = dict(zip(
    "АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo",
))
_HIDDEN = "­​‌‍⁠﻿"
_DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_WORD = "(?:" + "|".join(_DIGIT_WORDS) + ")"
_SPELLED = re.compile(
    rf"\b(?:plus[ -]+)?(?:{_WORD}|[0-9]+(?=\.)|[0-9])(?:[ -]+(?:{_WORD}|[0-9])|\.(?:{_WORD}|[0-9]+))+\b", re.I
)
_SPELLED_PAIR = re.compile(rf"{_WORD}[ .-]+(?:{_WORD}|[0-9])|[0-9][ .-]+{_WORD}")
_SPELLED_PART = re.compile(rf"plus|{_WORD}|[0-9.]", re.I)
_NUMBER = re.compile(rf"(?:{_WORD}|[0-9+-])+", re.I)
_BRACKETED = r"(?:(?<!\s)\s++)?+[\[({<]\s*+(?:at|dot)\s*+[\])}>]\s*+"
_BRACKETS = re.compile(_BRACKETED, re.I)
_JOINT = re.compile(rf"[.@]| @ | +(?:at|dot) +|{_BRACKETED}", re.I)
_CHAIN = re.compile(rf"(?<![\w%+-])[\w%+-]++(?:(?:{_JOINT.pattern})[\w%+-]++)++", re.I)
_FOREIGN = re.compile(rf"[^\x00-ɏ‐-‧‰-⁞]|[{_HIDDEN}]")


def _suspect(text: str) -> bool:
    """A quick test that no disguised identifier fails."""
    if any(c in text for c in "[({<") and _BRACKETS.search(text):
        return True
    if not text.isascii() and _FOREIGN.search(text):
        return True
    lower = text.lower()
    if " dot " in lower or " @ " in text:
        return True
    return bool(_SPELLED_PAIR.search(lower)) and bool(_SPELLED.search(text))


class _Tape:
    """A text in which every character knows the stretch of the source it stands for."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, list(range(len(text))), list(range(1, len(text) + 1))

    def rewrite(self, edits: Iterator[tuple[int, int, str]]) -> None:
        """Replace ``text[start:end]`` by at most one character for each edit, in order."""
        text, starts, ends, done = [], [], [], 0
        for start, end, new in edits:
            text += self.text[done:start], new
            starts += self.starts[done:start]
            ends += self.ends[done:start]
            if new:
                starts.append(self.starts[start])
                ends.append(self.ends[end - 1])
            done = end
        self.text = "".join(text) + self.text[done:]
        self.starts = starts + self.starts[done:]
        self.ends = ends + self.ends[done:]


def _letters(text: str) -> Iterator[tuple[int, int, str]]:
    for i, c in enumerate(text):
        if c < "Ā" and c != "­":
            continue
        if c in _HIDDEN:
            yield i, i + 1, ""
        elif c in _LOOK_ALIKE:
            yield i, i + 1, _LOOK_ALIKE[c]
        elif "！" <= c <= "～":
            yield i, i + 1, chr(ord(c) - 0xFEE0)
        elif (digit := unicodedata.digit(c, None)) is not None:
            yield i, i + 1, str(digit)


def _sign(joint: str) -> str:
    return "@" if "@" in joint or "at" in joint.lower() else "."


def _spoken(text: str, start: int, end: int) -> Iterator[tuple[int, int, str]]:
    """The joints to rewrite in one chain of words that ``at`` and ``dot`` join in any spelling.

    The last ``at`` before a domain makes the address. A spoken one needs a disguised dot in the domain, for
    "look at example.com" is no address. Between numbers every dot counts.
    """
    joints = [(*m.span(), _sign(m[0])) for m in _JOINT.finditer(text, start, end)]
    words = [start, *(b for _, b, _ in joints)], [*(a for a, _, _ in joints), end]
    numbers = [bool(_NUMBER.fullmatch(text, a, b)) for a, b in zip(*words)]
    yield from (j for i, j in enumerate(joints) if j[2] == "." and numbers[i] and numbers[i + 1])
    stop = len(joints)
    ats = [i for i, j in enumerate(joints) if j[2] == "@"]
    while ats:
        at = ats.pop()
        domain = joints[at + 1 : stop]
        spoken = text[joints[at][0] : joints[at][1]].strip().lower() == "at"
        if domain and (not spoken or any(b - a > 1 for a, b, _ in domain)):
            first = ats[-1] + 1 if ats else 0
            yield from joints[first:stop]
            stop = first
        else:
            stop = at


def _separators(text: str) -> Iterator[tuple[int, int, str]]:
    edits = [(*m.span(), _sign(m[0])) for m in _BRACKETS.finditer(text)]
    for m in _CHAIN.finditer(text):
        edits += _spoken(text, *m.span())
    done = 0
    for start, end, new in sorted(edits):
        if start >= done:
            yield start, end, new
            done = end


def _digits(text: str) -> Iterator[tuple[int, int, str]]:
    for m in _SPELLED.finditer(text):
        if m[0].isascii() and not any(c.isalpha() for c in m[0]):
            continue
        at = m.start()
        for p in _SPELLED_PART.finditer(text, *m.span()):
            if p.start() > at:
                yield at, p.start(), ""
            word = p[0].lower()
            yield *p.span(), "+" if word == "plus" else _DIGIT_WORDS.get(word, word)
            at = p.end()


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that appear only after rewriting, as spans of the source text."""
    if not _suspect(text):
        return []
    tape = _Tape(text)
    for transducer in (_letters, _separators, _digits):
        tape.rewrite(transducer(tape.text))
    if tape.text == text:
        return []
    return [(kind, tape.starts[a], tape.ends[b - 1]) for kind, a, b in plain_spans(tape.text)]


def _in_order(spans: list[Span]) -> str:
    ordered = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def find_identifiers(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans and the disguised ones that no plain span of their kind covers.

    Positions count code points, ends are exclusive; null counts as empty.
    """
    plain = plain_spans(text or "")
    hidden = [
        (kind, a, b) for kind, a, b in disguised_spans(text or "")
        if not any(kind == k and c <= a and b <= d for k, c, d in plain)
    ]
    return plain, hidden


_FOUND = T.StructType(
    [T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS]
    + [T.StructField(name, T.StringType()) for name in ("plain", "spans")]
)


@F.pandas_udf(_FOUND)
def identifiers_udf(texts: pd.Series) -> pd.DataFrame:
    """Counts of plain identifiers, and the plain and all spans as ``kind:start:end`` lists."""
    rows = []
    for text in texts:
        plain, hidden = find_identifiers(text)
        rows.append((*(sum(k == kind for k, _, _ in plain) for kind in KINDS), _in_order(plain), _in_order(plain + hidden)))
    return pd.DataFrame(rows, columns=_FOUND.names)


def personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every input row with a struct ``identifiers`` (see ``identifiers_udf``).

    It replaces a column of that name. Null and empty texts have no identifiers; texts are read
    whole, and repeated rows are judged alike.
    """
    return docs.withColumn("identifiers", identifiers_udf(F.col(text_col)))
