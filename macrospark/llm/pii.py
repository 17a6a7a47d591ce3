"""Personal data: proposed by patterns, confirmed by checksums, scored by context.

Regular expressions propose spans, validators such as Luhn and mod-97 confirm
them, and words near a span raise its score. Offsets count characters, the end
is exclusive. Matches of one kind never overlap; a match that fails its
validator is dropped and the search goes on behind it. Null and empty texts
have no spans; other columns and repeated rows pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Runs of digits are matched whole, which keeps very long runs linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
DIGIT = re.compile(r"[0-9]")

KINDS = ("email", "ip", "card", "phone", "iban")
CONTEXT = {
    "email": ("mail", "contact", "write"), "ip": ("ip", "address", "host", "server"),
    "card": ("card", "credit", "visa", "payment"), "phone": ("phone", "tel", "call", "mobile"),
    "iban": ("iban", "account", "bank", "konto"),
}
# Characters before and after a span that are searched for context words.
NEAR = 40
# Score without context: higher where a checksum confirms the span.
CONFIDENCE = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8}

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum of payment cards."""
    odd = sum(int(d) for d in digits[-1::-2])
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number passes the mod-97 checksum of its country code."""
    turned = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ backwards: the local part may begin where
    the previous address ended."""
    floor = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > floor and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            floor = m.end()


def small(part: str) -> bool:
    """Whether a number of any length is at most 255."""
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind, by kind, then place."""
    if "@" in text:
        yield from (("email", *span) for span in emails(text))
    if not DIGIT.search(text):
        return
    for m in ADDRESS.finditer(text):
        if all(map(small, m[0].split("."))):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(number := digits(m[0])) <= 19 and luhn(number):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(digits(m[0])) <= 15:
                yield "phone", *m.span()
    for m in IBAN.finditer(text):
        if 15 <= len(number := m[0].replace(" ", "")) <= 34 and mod97(number):
            yield "iban", *m.span()


def score(text: str, kind: str, start: int, end: int) -> float:
    """Confidence of a span: that of its kind, raised by a context word nearby."""
    around = f"{text[max(0, start - NEAR):start]} {text[end:end + NEAR]}".lower()
    return min(1.0, CONFIDENCE[kind] + 0.2 * any(w in around for w in CONTEXT[kind]))


def spans_of(texts: pd.Series) -> pd.Series:
    """The spans of each text, by kind as in KINDS, then place."""
    return texts.map(lambda t: [{"kind": k, "start": a, "end": b, "score": score(t, k, a, b)}
                                for k, a, b in proposals(t)] if t else [])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``pii``, the array of its spans (kind, start, end, score)."""
    return docs.withColumn("pii", F.pandas_udf(spans_of, SPANS)(F.col(text).cast("string")))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
