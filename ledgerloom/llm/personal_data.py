"""Personal data in text: patterns propose spans, checksums and context decide.

Addresses, IP numbers, payment cards and international phone numbers count
whenever their pattern and checks hold. Weaker patterns start with a low score
that a checksum (mod-97 for bank accounts) or a telling word shortly before
the span ("password", "passport") raises; they count from a threshold on.

Offsets are in code points, the end exclusive. NULL and empty texts have no
spans. Every pattern runs in time proportional to the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import in_blocks

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "secret", "national_id")
CONTEXT_CHARS = 40
LEAST_SCORE = 0.7


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGIT = re.compile(r"[0-9]")
_LETTER = re.compile(r"[A-Za-z]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
_WORD_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
_KEY_ID = re.compile(r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])")
_ASSIGNED = re.compile(r"[=:][ \"']{0,2}([A-Za-z0-9_/+.-]{12,}+)(?![A-Za-z0-9_/+.-])")
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: The length of a bank account number by its country code.
_IBAN_LENGTHS = {code: int(length) for length, codes in (part.split(":") for part in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA "
    "23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM "
    "28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU").split()) for code in codes.split(",")}

_CONTEXT = {
    "iban": re.compile(r"\b(?:iban|account|konto|cuenta|compte)\b", re.I),
    "secret": re.compile(r"\b(?:pass(?:word|wd)?|pwd|token|secret|api[_ -]?key)\b", re.I),
    "national_id": re.compile(r"\b(?:ssn|social security|passport|national id)\b", re.I),
}
#: Words that announce a secret right before it; after the last two, ordinary words are common.
_ANNOUNCED = re.compile(r"\b(?:(pass(?:word|wd)?|pwd|api[_ -]?key)|token|secret)[\"']? ?$", re.I)


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """The check digits of an international bank account number."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _account_end(text: str, start: int, end: int) -> int:
    """Where the valid account number at `start` ends, `end` at the latest; 0 if there is none.

    Capitals and digits may follow it, so it ends with the word that completes
    its country's length, or for other codes with the last word that fits.
    """
    # One more character is searched, as it tells whether a word ends at `end`.
    for cut in reversed([m.start() for m in _WORD_END.finditer(text, start, end + 1) if m.start() <= end]):
        account = text[start:cut].replace(" ", "")
        if len(account) >= 15 and len(account) == _IBAN_LENGTHS.get(account[:2], len(account)) and mod_97(account):
            return cut
    return 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at + 1), at
        if domain:
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield Span(start, done, "email", 1.0)
        at = text.find("@", max(at + 1, done))


def _numbers(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield Span(*m.span(), "ip", 1.0)
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            yield Span(*m.span(), "card", 1.0)
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_DIGIT.findall(m[0])) <= 15:
                yield Span(*m.span(), "phone", 1.0)


def _scored(text: str, kind: str, start: int, end: int, score: float) -> Iterator[Span]:
    if _CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start):
        score += 0.4
    if score >= LEAST_SCORE:
        yield Span(start, end, kind, min(score, 1.0))


def _proposed(text: str) -> Iterator[Span]:
    done = 0
    for m in _IBAN.finditer(text):
        if m.start() >= done and (end := _account_end(text, *m.span(1))):
            done = end
            yield from _scored(text, "iban", m.start(), end, 0.9)
    for m in _NATIONAL.finditer(text):
        yield from _scored(text, "national_id", *m.span(), 0.4)


def _secrets(text: str) -> Iterator[Span]:
    if "AKIA" in text or "ASIA" in text:
        for m in _KEY_ID.finditer(text):
            yield from _scored(text, "secret", *m.span(), 0.9)
    for m in _ASSIGNED.finditer(text):
        digits, letters = _DIGIT.search(m[1]), _LETTER.search(m[1])
        if letters and not digits:
            announced = _ANNOUNCED.search(text, max(0, m.start() - CONTEXT_CHARS), m.start())
            if not announced or not announced[1] and (m[1].islower() or m[1].istitle()):
                continue
        # Rules such as "----" and the rest of "https://..." are no values.
        weak = 0.3 if (digits or letters) and not m[1].startswith("//") else 0.1
        yield from _scored(text, "secret", *m.span(1), 0.4 if digits and letters else weak)


def spans_of(text: str | None) -> list[Span]:
    """All personal data in a text, by start and then by kind."""
    if not text:
        return []
    found = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += [*_numbers(text), *_proposed(text)]
    found += _secrets(text)
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def found_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, the spans with their scores, and base_sha256.

    base_sha256 is a digest of the spans whose pattern and checks suffice, for
    comparing runs without comparing spans.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in in_blocks(batches, "text"):
            found = [spans_of(t) for t in batch.column(1).to_pylist()]
            digests = [hashlib.sha256(listed([s for s in own if s.kind in BASE_KINDS]).encode()).hexdigest() for own in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([[s._asdict() for s in own] for own in found], kind), pa.array(digests, pa.string())],
                ["doc_id", "spans", "base_sha256"])

    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, "doc_id long, spans array<struct<kind string, start int, end int, score double>>, base_sha256 string")


def redacted_text(text: str | None) -> str | None:
    """The text with each span replaced by its kind, as in <email>.

    Of overlapping spans, the first stands for all of them.
    """
    spans = spans_of(text)
    if not spans:
        return text
    parts, done = [], 0
    for s in spans:
        if s.start >= done:
            parts += [text[done:s.start], f"<{s.kind}>"]
        done = max(done, s.end)
    return "".join([*parts, text[done:]])


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data replaced in `text`."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_blocks(batches, text):
            columns = list(batch.columns)
            columns[at] = pa.array([redacted_text(t) for t in columns[at].to_pylist()], columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
