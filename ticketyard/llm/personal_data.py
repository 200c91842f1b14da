"""Personal data in texts: exact patterns, and more spans that boosted trees accept.

Strict patterns report e-mail addresses, IP addresses, card numbers that pass the Luhn check and international phone
numbers. High-recall generators then propose overlapping candidates: any group of digits with separators, and any word
around an @ or "at". Boosted trees score a candidate by its format and its context, but see no feature that the strict
patterns test. They learn from a bounded sample of documents: from the candidates that the strict patterns confirm or not,
and from national phone numbers, written-out addresses and ordinary numbers and places put between the documents' words.
A document's own candidates in such forms have no label, so they never count as errors. The threshold is calibrated on
held-out documents: it is the lowest score from which nearly all candidates are right, both among the documents' own and
among those put in. Accepted candidates that no strict match overlaps are reported as `likely`.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.llm.secret_links import Span, listed
from ticketyard.llm.tables import read_documents, text_bytes, text_sample

#: Documents that the trees learn from at most, by a fixed random order.
SAMPLE_DOCUMENTS = 4000
#: Share of accepted candidates that must be right on the held-out half of the sample.
PRECISION = 0.98
#: Forms that no strict pattern matches, and others that look like them. Each 0 is any digit, each * any word.
PERSONAL_FORMS = (
    "(000) 000-0000", "* at *.com", "000-000-0000", "* (at) *.org", "000.000.0000", "*[at]*.net", "000 000 0000", "* at * dot com",
    "(000)000-0000", "*.* at *.com", "1-000-000-0000", "* [at] * [dot] org", "00 00 00 00 00", "*@* dot com", "0000 000000", "*00 at *.*.com",
    "000/0000000", "*.*(at)*.de", "1 (000) 000-0000", "* at * dot * dot com",
)
ORDINARY_FORMS = (
    "0000-00-00", "* at 00.00", "00.00.0000", "available at *.com", "00/00/0000 00:00", "look at *.org", "0000-00-00 00:00:00", "found at *.net",
    "0000 - 0000", "* at *.The", "000-0-00-000000-0", "* at 0.00", "0 000 000", "see us at *.com", "0000-0000", "* at *.And", "00:00:00.000", "00000000",
)
TREES = 40
STRICT = ("email", "ip", "card", "phone")
KINDS = (*STRICT, "likely")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
#: Digits with up to three separators between two of them, and with one: the first joins "(555) 123-4567", the second
#: tells apart numbers that stand side by side.
_NUMBERS = [re.compile(rf"(?<![0-9A-Za-z])[0-9(](?:[ ().:/-]{{0,{n}}}[0-9]){{6,}}+(?![A-Za-z])") for n in (3, 1)]
_DOT = r"(?:\.| dot | ?[(\[]dot[)\]] ?)"
_AT_DOMAIN = re.compile(rf"(?i)(?:@| at | ?[(\[]at[)\]] ?)[\w-]{{1,64}}(?:{_DOT}[\w-]{{1,64}})*{_DOT}[\w-]{{2,64}}")
_NAME_BEFORE = re.compile(r"[\w.+-]{1,64}\Z")
_TOP_DOMAIN = re.compile(r"(?i)\b(?:com|org|net|edu|gov|info|[a-z]{2})\Z")
_PLACE_BEFORE = re.compile(r"(?i)(?:available|look|found|see|visit|us|it|is|are|online|hosted|more|here|information)\b")
_LABELS = re.compile(r"(?i)\b(?:tel|phone|call|fax|mobile|contact|e-?mail|card|account|ssn|id)\b[^\n]{0,12}$")


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches: for each @ in turn, the longest run before it that no earlier match holds."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            last = domain.end()
            yield start, last, "email"
        at = text.find("@", max(last, at + 1))


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _small_number(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def strict_spans(text: str) -> list[Span]:
    spans = list(_emails(text))
    if _DIGITS.search(text):
        spans += [(m.start(), m.end(), "ip") for m in _IP.finditer(text) if all(map(_small_number, m[0].split(".")))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(d):
                spans.append((m.start(), m.end(), "card"))
        spans += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_DIGITS.findall(m[0])) <= 15]
    return spans


def candidates(text: str, known: list[Span] = ()) -> list[tuple[int, int]]:
    """Spans that may be personal data outside the known ones; of those that overlap, the longest come first."""
    parts, last = [], 0
    for start, end, _ in sorted(known):
        if end > last:
            parts += [text[last:start], chr(0) * (end - max(start, last))]
            last = end
    text = "".join([*parts, text[last:]])
    found = {m.span() for numbers in _NUMBERS for m in numbers.finditer(text)} if _DIGITS.search(text) else set()
    for m in _AT_DOMAIN.finditer(text):
        if name := _NAME_BEFORE.search(text, max(0, m.start() - 64), m.start()):
            found.add((name.start(), m.end()))
    return sorted(found, key=lambda span: (span[0] - span[1], span))


def features(text: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate; nothing that the strict patterns check beyond its own characters."""
    s = text[start:end]
    groups = re.findall(r"[0-9]+", s)
    before, after = text[max(0, start - 30) : start], text[end : end + 30]
    return [
        len(s), sum(map(len, groups)), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        s.count("-"), s.count(" "), s.count("."), s.count("(") + s.count("["), s.count("/") + s.count(":"), sum(map(str.isalpha, s)),
        bool(_LABELS.search(before)), sum(map(str.isdigit, before)), sum(map(str.isdigit, after)), sum(map(str.isalpha, before)),
        bool(_TOP_DOMAIN.search(s)), bool(_PLACE_BEFORE.match(s)),
    ]


class BoostedTrees:
    """Gradient boosting of the logistic loss with trees of two levels."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = TREES, rate: float = 0.3):
        self.trees, self.rate = [], rate
        self.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        score = np.full(len(y), self.base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, p * (1 - p) + 1e-6
            root = self._split(x, slope, curve)
            sides = x[:, root[0]] <= root[1]
            halves = []
            for side in (sides, ~sides):
                f, cut = self._split(x[side], slope[side], curve[side])
                low = side & (x[:, f] <= cut)
                leaves = [slope[part].sum() / (curve[part].sum() + 1) for part in (low, side & ~low)]
                halves.append((f, cut, *leaves))
            self.trees.append((root, halves))
            score = score + rate * self._tree(x, root, halves)

    @staticmethod
    def _split(x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, float]:
        best = (-1.0, 0, np.inf)
        for f in range(x.shape[1]):
            for cut in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17), method="lower"))[:-1] if len(x) else ():
                low = x[:, f] <= cut
                a, b = slope[low].sum(), slope[~low].sum()
                best = max(best, (a * a / (curve[low].sum() + 1) + b * b / (curve[~low].sum() + 1), f, float(cut)))
        return best[1:]

    @staticmethod
    def _tree(x: np.ndarray, root: tuple, halves: list[tuple]) -> np.ndarray:
        values = [np.where(x[:, f] <= cut, low, high) for f, cut, low, high in halves]
        return np.where(x[:, root[0]] <= root[1], *values)

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = self.base + self.rate * sum(self._tree(x, *t) for t in self.trees)
        return 1 / (1 + np.exp(-total))


def _overlaps(start: int, end: int, spans: list[Span]) -> bool:
    return any(s < end and start < e for s, e, _ in spans)


def _form(s: str) -> str:
    return re.sub(r"[0-9]", "0", s)


_NUMBER_FORMS = {_form(form) for form in PERSONAL_FORMS if "*" not in form}


def _own_examples(text: str) -> Iterator[tuple[list[float], bool]]:
    """A text's candidates and whether strict patterns confirm them, without those in forms that such patterns leave out."""
    spans, unlabelled = strict_spans(text), []
    for s, e in candidates(text):
        if right := _overlaps(s, e, spans):
            yield features(text, s, e), right
        elif _form(text[s:e]) in _NUMBER_FORMS or _AT_DOMAIN.search(text, s, e):
            unlabelled.append((s, e, "likely"))
        elif not _overlaps(s, e, unlabelled):
            yield features(text, s, e), right


def _put_in(text: str, k: int) -> Iterator[tuple[list[float], bool]]:
    """One personal and one ordinary form, filled at random by a fixed seed, between words of the text."""
    rng = random.Random(k)
    for forms, right in ((PERSONAL_FORMS, True), (ORDINARY_FORMS, False)):
        filled = re.sub("0", lambda _: rng.choice("0123456789"), rng.choice(forms))
        filled = re.sub(r"\*", lambda _: "".join(rng.choices("aeilmnorst", k=rng.randint(2, 10))), filled)
        at = text.find(" ", rng.randrange(len(text) + 1))
        before, after = (text[max(0, at - 30) : at], text[at : at + 30]) if at >= 0 else (text[-30:], "")
        whole = f"{before} {filled}{after}"
        # "see us at" is a candidate from its last word before "at" on.
        yield from ((features(whole, s, e), right) for s, e in candidates(whole) if e == len(before) + 1 + len(filled) and filled.endswith(whole[s:e]))


def _least_score(scores: np.ndarray, truth: np.ndarray) -> float:
    """The lowest score from which nearly all examples are right; above all scores if there is none."""
    if not len(scores):
        return 0.0
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(truth[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero((right >= PRECISION) & (np.append(np.diff(scores[order]), -1) < 0))
    return float(scores[order][enough[-1]] if len(enough) else np.nextafter(scores.max(), 2))


def trained(texts: list[str]) -> tuple[BoostedTrees, float] | None:
    """Trees and their threshold, learned from one half of the texts and calibrated on the other."""
    halves: tuple[list, list] = ([], [])
    for k, text in enumerate(texts):
        halves[k % 2].extend((x, right, False) for x, right in _own_examples(text))
        halves[k % 2].extend((x, right, True) for x, right in _put_in(text, k))
    if min(map(len, halves)) < 20:
        return None
    (x, y, _), (check, truth, put_in) = ([np.array(c, float) for c in zip(*h, strict=True)] for h in halves)
    model = BoostedTrees(x, y)
    scores = model.scores(check)
    return model, max(_least_score(scores[put_in == kind], truth[put_in == kind]) for kind in (0, 1))


def _scanned(model: tuple[BoostedTrees, float] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, open_, rows = [], [], []
            for k, raw in enumerate(text_bytes(batch.column("text"))):
                text = raw.decode()
                found.append(strict_spans(text))
                if model:
                    open_ += [(k, s, e, features(text, s, e)) for s, e in candidates(text, found[k])]
            base = [list(spans) for spans in found]
            if open_:
                accepted = model[0].scores(np.array([f for *_, f in open_], float)) >= model[1]
                for (k, s, e, _), yes in zip(open_, accepted, strict=True):
                    if yes and not _overlaps(s, e, found[k]):
                        found[k].append((s, e, "likely"))
            for strict, spans in zip(base, found, strict=True):
                of = [sum(s[2] == kind for s in strict) for kind in STRICT]
                rows.append((*of, hashlib.sha256(listed(strict, KINDS).encode()).hexdigest(), listed(spans, KINDS)))
            kind = (*[pa.int64()] * 4, pa.string(), pa.string())
            columns = [pa.array(c, k) for c, k in zip(list(zip(*rows, strict=True)) or [()] * 6, kind, strict=True)]
            names = ["doc_id", *(f"n_{k}" for k in STRICT), "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return run


def personal_spans(docs: DataFrame) -> DataFrame:
    """`docs(doc_id, text)` -> per document the numbers of strict matches, their digest, and all spans reported.

    Offsets count characters, ends are exclusive. Null texts count as empty. With too few candidates to learn from, only
    strict matches are reported. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    model = trained(sorted(r["text"] for r in text_sample(docs, SAMPLE_DOCUMENTS).select("text").collect()))
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.mapInArrow(_scanned(model), schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_spans(read_documents(spark, data_dir))
