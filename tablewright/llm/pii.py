"""Find and mask personal data: patterns propose spans, checksums confirm them, context adds weight."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.inputs import documents

Span = tuple[str, int, int, float]

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Characters of an account number, without spaces, and the countries that use so many.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> re.Pattern:
    """Group 1 is an account number of its country's length; with other letters, all that follows in groups."""
    known = [
        f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + f" ?[A-Z0-9]{{{length % 4}}}" * (length % 4 > 0)
        for length, codes in IBAN_LENGTHS.items()
    ]
    other = f"(?!{'|'.join(IBAN_LENGTHS.values()).replace(' ', '|')})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?(?![A-Za-z0-9])"
    return re.compile(rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=({'|'.join([*known, other])}))")


IBAN = _account_pattern()

#: Words that make a span of a kind more likely when they stand near it.
CONTEXT = {
    "email": ("mail", "contact", "write to", "@"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment", "cvv"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "bank", "account", "transfer"),
    "national_id": ("ssn", "social security", "national id", "passport"),
}
BASE_KINDS = ("email", "ip", "card", "phone")
#: Confidence before and per context word; confirmed checksums start higher.
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.3}
NEAR = 50


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn(text: str) -> bool:
    """Whether the digits pass the check of payment card numbers."""
    digits = _digits(text)[::-1]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def mod97(text: str) -> bool:
    """Whether an account number passes the mod-97 check."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; looks back from each @, so long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that pass their check; one that fails hides none that starts inside it."""
    end = 0
    for found in IBAN.finditer(text):
        if found.start() >= end and mod97(found[1]):
            end = found.end(1)
            yield found.span(1)


def _matching(pattern: re.Pattern, confirms: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if confirms(m[0]))


FINDERS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": _emails,
    "ip": _matching(IP, lambda t: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in t.split("."))),
    "card": _matching(CARD, lambda t: 13 <= len(_digits(t)) <= 19 and luhn(t)),
    "phone": _matching(PHONE, lambda t: 9 <= len(_digits(t)) <= 15),
    "iban": _accounts,
    "national_id": _matching(NATIONAL_ID, lambda t: t[:3] not in ("000", "666") and t[0] != "9" and t[4:6] != "00" and t[7:] != "0000"),
}


def find_personal_data(text: str | None, least_score: float = 0.5) -> list[Span]:
    """Spans (kind, start, end, score) by kind, then start; positions count characters.

    Patterns of one kind never overlap.  A checksum-free kind outside the base ones needs a
    context word within NEAR characters to reach ``least_score``; base kinds are always kept.
    """
    spans: list[Span] = []
    if not text:
        return spans
    for kind, find in FINDERS.items():
        for start, end in find(text):
            near = (text[max(0, start - NEAR) : start] + " " + text[end : end + NEAR]).lower()
            score = min(1.0, BASE_SCORE[kind] + 0.3 * any(word in near for word in CONTEXT[kind]))
            if kind in BASE_KINDS or score >= least_score:
                spans.append((kind, start, end, round(score, 2)))
    return spans


def mask(text: str | None) -> str | None:
    """Put ``<KIND>`` in the place of every span; overlapping ones become the first one's mark."""
    spans = sorted(find_personal_data(text), key=lambda s: (s[1], -s[2]))
    if not spans:
        return text
    parts, left = [], 0
    for kind, start, end, _ in spans:
        if start >= left:
            parts += [text[left:start], f"<{kind.upper()}>"]
        left = max(left, end)
    return "".join([*parts, text[left:]])


def personal_data_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of each document, with counts and a digest of the base kinds.

    Null and empty texts have none.  Every row is judged by itself, so repeated ids stay apart;
    other columns are not read.  ``spans`` holds kind:start:end, ``scores`` their confidence.
    """
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, scores array<double>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, content in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = find_personal_data(content)
                kinds = [s[0] for s in found]
                names = [f"{k}:{a}:{b}" for k, a, b, _ in found]
                base = ",".join(n for n, k in zip(names, kinds) if k in BASE_KINDS)
                rows.append((doc, *map(kinds.count, BASE_KINDS), hashlib.sha256(base.encode()).hexdigest(), ",".join(names), [s[3] for s in found]))
            types = (*[pa.int64()] * 5, pa.string(), pa.string(), pa.list_(pa.float64()))
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), types)], names=[c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(scan, schema)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data masked in ``text``."""
    at = docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(at, batch.schema.field(at), pa.array(map(mask, batch.column(at).to_pylist()), pa.string()))

    return docs.mapInArrow(clean, docs.schema)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers, accounts and ids in every document."""
    return personal_data_report(documents(spark, data_dir))
