"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Every span has a score from 0 to 1.  Emails, addresses of four byte-sized
parts, card numbers that pass Luhn and international phone numbers of 9 to 15
digits score 1.  An account number that passes mod-97 scores 0.7, a local phone
number or an assigned value 0.3, and each gains 0.4 when a word that announces
it stands shortly before; spans below ``LEAST_SCORE`` are dropped.

All patterns run in time proportional to the text, also over long runs of
letters or digits without a match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "secret")
LEAST_SCORE = 0.5
CONTEXT_CHARS = 32
CONTEXT = {
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "local_phone": ("phone", "call", "tel", "fax", "mobile"),
    "secret": ("password", "passwd", "token", "secret", "key"),
}

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A digit that no digit precedes, so that a run of digits is tried from its start only.
_FIRST = r"[0-9](?<![0-9]{2})"
_IP = re.compile(_FIRST + r"[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(_FIRST + r"(?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# The start of an account number, and by lookahead all that may belong to it.
_IBAN = re.compile(r"[A-Z](?<![A-Za-z0-9].)(?=([A-Z][0-9]{2}(?:\x20?[A-Z0-9]){11,30}))")
_WORD_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(_FIRST + r"[0-9]{2}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])")
_SECRET = re.compile(r"[=:]\x20?[\"']?([A-Za-z0-9+/_-]{12,})")
# How many characters an account number has in each country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def luhn(digits: str) -> bool:
    """Whether a digit text passes the Luhn checksum."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number without spaces passes the mod-97 checksum."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that pass mod-97, without the words after them.

    A number ends where its country prescribes, if a word ends there and the
    checksum agrees, and otherwise as late as possible.
    """
    done = 0
    for m in _IBAN.finditer(text):
        if m.start() < done:
            continue
        ends = [e.start() for e in _WORD_END.finditer(text, m.start(), m.end(1) + 1) if e.start() <= m.end(1)]
        numbers = [(end, text[m.start() : end].replace(" ", "")) for end in ends]
        prescribed = [n for n in numbers if len(n[1]) == _IBAN_LENGTHS.get(n[1][:2])]
        for end, number in prescribed + numbers[-1:]:
            if len(number) >= 15 and mod97(number):
                yield m.start(), end
                done = end
                break


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _candidates(text: str) -> Iterator[tuple[int, int, str, float]]:
    for start, end in _emails(text):
        yield start, end, "email", 1.0
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield *m.span(), "ip", 1.0
    for m in _CARD.finditer(text):
        if 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield *m.span(), "card", 1.0
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield *m.span(), "phone", 1.0
    for start, end in _accounts(text):
        yield start, end, "iban", 0.7
    for m in _LOCAL_PHONE.finditer(text):
        yield *m.span(), "local_phone", 0.3
    for m in _SECRET.finditer(text):
        yield *m.span(1), "secret", 0.3


def find_spans(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, kind, score) in code points, end exclusive, by start and then by kind."""
    spans = []
    for start, end, kind, score in _candidates(text):
        if score < 1:
            before = text[max(0, start - CONTEXT_CHARS) : start].lower()
            score = min(1.0, score + 0.4 * any(word in before for word in CONTEXT[kind]))
        if score >= LEAST_SCORE:
            spans.append((start, end, kind, score))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def personal_data(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each row's id with ``spans``: array of (start, end, kind, score).

    A null or empty text has no spans; repeated rows each keep theirs.
    """

    def work():
        return lambda texts: [[find_spans(t) for t in texts]]

    return map_texts(docs, [doc_id], text, work, "spans array<struct<start:int,end:int,kind:string,score:double>>")


def _redact(text: str) -> str:
    parts, done = [], 0
    for start, end, kind, _ in find_spans(text):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redacted(text: str) -> Column:
    """The text column with every span replaced by its kind in angle brackets; null stays null."""

    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(_redact, na_action="ignore")

    return F.pandas_udf(redact, "string")(text)
