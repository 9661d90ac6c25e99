"""Find and mask personal data in texts.

Regular expressions propose spans and validators confirm them: octets of at most 255
for addresses, the Luhn sum for payment cards, mod-97 for bank accounts. Some kinds are
too common as plain numbers to be told by their form alone; for these, words nearby
raise or lower a score, and only spans that reach ``MIN_SCORE`` count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed. The first four always count.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "local_phone")

_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an account by country, from the IBAN registry.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC"}.items() for country in countries.split()}
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?0?[0-9]{2,4}\)?[ -][0-9]{3,4}[ -][0-9]{3,4}(?![0-9.-])")

#: Spans of the kinds below count from this score on.
MIN_SCORE = 0.7
#: Characters before and after a span that are searched for context words.
CONTEXT_CHARS = 40
#: Score by form alone; words that raise it by 0.4; words that lower it by 0.4.
CONTEXT = {
    "iban": (0.9, re.compile(r"\b(?:iban|account|konto|compte|cuenta)\b", re.I), re.compile(r"\bexample\b", re.I)),
    "national_id": (0.5, re.compile(r"\b(?:ssn|social security|national id|tax id)\b", re.I),
                    re.compile(r"\b(?:part|order|invoice|version|serial)\b", re.I)),
    "local_phone": (0.4, re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b", re.I),
                    re.compile(r"\b(?:order|invoice|version|isbn|id)\b", re.I)),
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that payment cards have."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(int(d) * 2 - 9 * (d > "4") for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the two digits after the country code are right for a bank account (IBAN)."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Accounts without the capitals and digits that follow them, such as a currency or another account.

    An account ends where a word does, at the length of its country; for other countries, at
    the last place that gives right check digits.
    """
    m = _IBAN.search(text)
    while m:
        ends = [m.end(), *(m.start() + i for i in range(len(m[0]) - 1, 0, -1) if m[0][i] == " ")]
        length = _IBAN_LENGTHS.get(m[0][:2])
        for end in ends:
            account = text[m.start():end].replace(" ", "")
            if (len(account) == length if length else len(account) >= 12) and mod97(account):
                yield m.start(), end
                break
        else:
            end = m.start() + 4
        m = _IBAN.search(text, end)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, so that long runs of letters cost nothing."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _AT_DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


class _Taken:
    """Spans by start, with the furthest end up to each, so that one search tells whether any overlaps."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        spans = sorted(spans)
        self.starts = [a for a, _, _ in spans]
        self.ends = list(accumulate((b for _, _, b in spans), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def find_spans(text: str | None) -> list[tuple[int, int, int]]:
    """Spans of personal data by start, then kind: start, kind (as a number), end; in characters."""
    if not text:
        return []
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    taken = _Taken(found)
    for kind, spans in (("iban", _accounts(text)), ("national_id", map(re.Match.span, _NATIONAL_ID.finditer(text))),
                        ("local_phone", map(re.Match.span, _LOCAL_PHONE.finditer(text)))):
        for start, end in spans:
            if _score(kind, text, start, end) >= MIN_SCORE and not taken.overlaps(start, end):
                found.append((start, KINDS.index(kind), end))
    return sorted(found)


def _score(kind: str, text: str, start: int, end: int) -> float:
    score, raises, lowers = CONTEXT[kind]
    near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
    return score + 0.4 * bool(raises.search(near)) - 0.4 * bool(lowers.search(near))


def masked(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with each span replaced by its kind, such as ``[email]``; overlapping spans become one."""
    if not spans:
        return text
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in each whole text.

    Returns a row per row of ``docs``: its id, ``spans`` (kind, start, end; in characters,
    the end exclusive; by start, then in the order of ``KINDS``) and ``masked_text``, in which
    the kind stands in place of each span. A null text has no spans and stays null.
    Other columns are ignored, so their names can't clash; ids may be null or repeat.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [find_spans(t) for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in x] for x in found], pa.list_(span)),
                pa.array([masked(t, x) for t, x in zip(texts, found)], pa.string()),
            ], names=[id_col, "spans", "masked_text"])

    return docs.select(id_col, text_col).mapInArrow(
        scan, f"`{id_col}` {id_type}, spans array<struct<kind: string, start: bigint, end: bigint>>, masked_text string")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the texts replaced by its kind; all rows and columns stay."""
    at = docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [masked(t, find_spans(t)) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def _joined(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and positions of the personal data in each document."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
    base = KINDS[:4]
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in base]
    return found.select("doc_id", *counts,
                        F.sha2(_joined(F.filter("spans", lambda s: s.kind.isin(*base))), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))
