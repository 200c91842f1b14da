"""Secrets in texts, with weak candidates reported only where the parts of a credential stand together.

Strong patterns are reported wherever they match: an assignment to a name such as `token`, an access identifier, and
a long run of hex digits. Weak ones mean little alone: a long random-looking string, a login or client name, a service
address. A credential takes several parts, so a weak candidate is reported only if complementary parts overlap its
scope, a stretch of text around it that ends at a blank line: a string needs an identifier or an address, and an
identifier or an address needs a secret.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.llm.tables import read_documents, text_bytes

#: Characters before and after a candidate in which its complementary parts may begin.
SCOPE = 300
STRONG = ("assign", "access", "hex")
WEAK = ("string", "login", "address")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ASSIGN_NAMES = (b"password", b"passwd", b"secret", b"token", b"api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
_LOGIN = re.compile(r"""(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.A | re.I)
_LOGIN_NAMES = (b"user", b"login", b"client", b"account")
_ADDRESS = re.compile(r"[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+")
_BLANK = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, int, str]


def strong_spans(text: str, folded: bytes) -> list[Span]:
    """Matches of the strong patterns, leftmost first for each kind. `folded` holds the text's small-letter bytes."""
    spans = []
    if any(name in folded for name in _ASSIGN_NAMES):
        spans += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    return spans + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def _random_looking(s: str) -> bool:
    """Small letters, capitals and digits mixed throughout, unlike a word, a number or a path."""
    kinds = (sum(map(str.islower, s)), sum(map(str.isupper, s)), sum(map(str.isdigit, s)))
    return min(kinds) >= max(2, len(s) // 16) and len(set(s)) >= 12


def weak_spans(text: str, folded: bytes) -> list[Span]:
    spans = [(m.start(), m.end(), "string") for m in _STRING.finditer(text) if _random_looking(m[0])]
    if any(name in folded for name in _LOGIN_NAMES):
        spans += [(m.start(), m.end(), "login") for m in _LOGIN.finditer(text)]
    if b"://" in folded:
        spans += [(m.start(), m.end(), "address") for m in _ADDRESS.finditer(text)]
    return spans


def linked_spans(text: str, strong: list[Span], weak: list[Span]) -> list[Span]:
    """The weak candidates whose scope holds a complementary part: an interval join on sorted beginnings."""
    if not weak or len(strong) + len(weak) < 2:
        return []
    taken = sorted((s, e) for s, e, _ in strong)
    reach = list(accumulate((e for _, e in taken), max))  # strong spans may lie inside one another
    inside = lambda s, e: (k := bisect_left(taken, (e,))) and reach[k - 1] > s
    weak = [(s, e, kind) for s, e, kind in weak if not inside(s, e)]
    breaks = [m.start() for m in _BLANK.finditer(text)]
    secrets = sorted([s for s, _, kind in strong if kind != "access"] + [s for s, _, kind in weak if kind == "string"])
    others = sorted([s for s, _, kind in strong if kind == "access"] + [s for s, _, kind in weak if kind != "string"])
    found = []
    for start, end, kind in weak:
        k = bisect_left(breaks, start)
        low = max(start - SCOPE, breaks[k - 1] if k else 0)
        high = min(end + SCOPE, breaks[k] if k < len(breaks) else len(text))
        parts = others if kind == "string" else secrets
        k = bisect_left(parts, low)
        if k < len(parts) and parts[k] < high:
            found.append((start, end, kind))
    return found


def listed(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """`kind:start:end` of each span by start, then kind as listed, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[0], kinds.index(s[2])))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = STRONG + WEAK
    for batch in batches:
        rows = []
        for raw in text_bytes(batch.column("text")):
            text, folded = raw.decode(), raw.lower()
            strong = strong_spans(text, folded)
            spans = strong + linked_spans(text, strong, weak_spans(text, folded))
            of = [sum(s[2] == kind for s in strong) for kind in STRONG]
            rows.append((*of, hashlib.sha256(listed(strong, kinds).encode()).hexdigest(), listed(spans, kinds)))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kind = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        arrays = [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kind, strict=True))]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def secret_spans(docs: DataFrame) -> DataFrame:
    """`docs(doc_id, text)` -> per document the numbers of strong matches, their digest, and all spans reported.

    Offsets count characters, ends are exclusive. Null texts count as empty. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.mapInArrow(_scanned, schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets and linked credential parts of every document."""
    return secret_spans(read_documents(spark, data_dir))
