"""Secrets in texts: sure patterns, and weaker parts that only count together.

A password field, a cloud access id and a long hexadecimal string are reported wherever they stand.
A short password, a user name, an unlabelled random token or a server address says little by itself;
it is reported only if a part that completes it stands close by in the same paragraph.  To find
these pairs, the stretch around each part is joined to the parts within it, paragraph by paragraph.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.batches import prepare_session

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
_ANY_CASE = re.ASCII | re.IGNORECASE
_ASSIGN = re.compile(rf"(?:password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)", _ANY_CASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_SECRET = re.compile(rf"\b(?:pass(?:word|wd|phrase)?|pwd|secret|token|api_?key|private_?key){_VALUE}([^\s\"',;]{{4,}})", _ANY_CASE)
_TOKEN = re.compile(r"(?<![\w+/=-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9a-z+/_-]*+[A-Z])(?=[0-9A-Z+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}+={0,2}(?![\w+/=-])", re.ASCII)
_IDENTIFIER = re.compile(rf"\b(?:user(?:_?name|_?id)?|login|account|client_?id|app_?id|access_?key(?:_?id)?){_VALUE}([A-Za-z0-9._@+-]{{3,}})", _ANY_CASE)
_ADDRESS = re.compile(r"\b[A-Za-z][A-Za-z0-9+.-]{1,19}://[^\s\"'<>]+", re.ASCII)
_HOST = re.compile(rf"\b(?:host(?:_?name)?|server|endpoint|database_?url){_VALUE}([A-Za-z0-9.:-]{{3,}})", _ANY_CASE)
_BLANK_LINE = re.compile(r"\n[^\S\n]*+\n")

# Order of kinds that start at the same place; the first three are always reported.
KINDS = ("assign", "access", "hex", "identifier", "secret", "token", "endpoint")
SURE = 3
#: Kinds that make each other usable: who, with what secret, and where.
COMPLEMENTS = {
    "assign": ("identifier", "access", "endpoint"),
    "access": ("assign", "secret", "token"),
    "hex": ("identifier",),
    "identifier": ("assign", "secret", "token", "hex"),
    "secret": ("identifier", "access", "endpoint"),
    "token": ("identifier", "access"),
    "endpoint": ("assign", "secret"),
}
REACH = 400

Part = tuple[int, int, int]  # start, number of the kind, end


def sure_spans(text: str) -> list[Part]:
    """Parts that are secrets by themselves, leftmost and without overlap per kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def weak_parts(text: str, sure: list[Part]) -> list[Part]:
    """Parts that need a complement; none overlaps a sure one or an earlier one."""
    patterns = [(5, _TOKEN)]
    if ":" in text or "=" in text:
        patterns += [(3, _IDENTIFIER), (4, _SECRET), (6, _HOST)]
    if "://" in text:
        patterns.append((6, _ADDRESS))
    kept, taken, k, free = [], sorted((start, end) for start, _, end in sure), 0, 0
    for start, kind, end in sorted((m.start(), kind, m.end()) for kind, pattern in patterns for m in pattern.finditer(text)):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if start >= free and not (k < len(taken) and taken[k][0] < end):
            free = end
            kept.append((start, kind, end))
    return kept


def nearest_complements(text: str, parts: list[Part], reach: int = REACH) -> list[int | None]:
    """For each part the start of the nearest part that completes it, or None.

    Both must lie in one paragraph (text without a blank line) and at most ``reach`` characters apart.
    """
    breaks = [m.start() for m in _BLANK_LINE.finditer(text)] if len(parts) > 1 else []
    by_kind = {name: [p for p in parts if KINDS[p[1]] == name] for name in KINDS}
    starts = {name: [p[0] for p in found] for name, found in by_kind.items()}
    ends = {name: [p[2] for p in found] for name, found in by_kind.items()}
    nearest = []
    for start, kind, end in parts:
        k = bisect_right(breaks, start)
        low = max(start - reach, breaks[k - 1] if k else 0)
        high = min(end + reach, breaks[k] if k < len(breaks) else len(text))
        near = []
        for name in COMPLEMENTS[KINDS[kind]]:
            after = bisect_left(starts[name], start)
            if after and ends[name][after - 1] > low:
                near.append((max(start - ends[name][after - 1], 0), starts[name][after - 1]))
            if after < len(starts[name]) and starts[name][after] < high:
                near.append((max(starts[name][after] - end, 0), starts[name][after]))
        nearest.append(min(near)[1] if near else None)
    return nearest


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """(doc_id, spans) with spans as array<struct(kind, start, stop, sure, completes)>.

    Offsets count code points, the end excluded; spans are ordered by start, then kind.  ``completes``
    is the start of the nearest part that completes the credential.  Only spans that are ``sure`` may
    lack one.  Null and empty texts have no spans; repeated rows give repeated rows; other columns
    are ignored.
    """
    prepare_session(docs.sparkSession)
    fields = [("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("sure", pa.bool_()), ("completes", pa.int32())]

    @F.arrow_udf("array<struct<kind: string, start: int, stop: int, sure: boolean, completes: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            sure = sure_spans(text) if text else []
            parts = sorted(sure + weak_parts(text, sure)) if text else []
            linked = zip(parts, nearest_complements(text, parts, reach)) if parts else ()
            found.append([(KINDS[k], a, b, k < SURE, other) for (a, k, b), other in linked if k < SURE or other is not None])
        names = [name for name, _ in fields]
        return pa.array([[dict(zip(names, s)) for s in row] for row in found], pa.list_(pa.struct(fields)))

    return docs.select("doc_id", spans("text").alias("spans"))
