"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs that form a piece, ordered by the piece's score and then from left
to right. The best pair merges, and its new neighbours enter the agenda, until no pair forms a piece. Characters
without a piece become one byte piece for each of their UTF-8 bytes.

Merges never cross a place that no piece spans, so a text is cut there. The short parts that a batch brings for the
first time are merged side by side in arrays, one row and one agenda per part; they are remembered from then on. Whole
Arrow batches can be checked against the sentencepiece library.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.llm.tables import read_documents, small_batches, text_bytes

SPACE = "▁"
#: Parts that a task remembers, and the longest that is merged in arrays and remembered.
_REMEMBERED = 300_000
_LONGEST_SHORT = 48
_ROWS = 4096
_NO_PAIR = np.iinfo(np.int32).max


class PieceCodec:
    """Encodes and decodes with a model whose spaces are escaped and that normalises nothing else."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        plain = [k for k in range(n) if not (sp.is_control(k) or sp.is_unknown(k) or sp.is_byte(k))]
        self.pieces = {sp.id_to_piece(k): (-sp.get_score(k), k) for k in plain}
        self.byte_ids = {int(sp.id_to_piece(k)[3:5], 16): k for k in range(n) if sp.is_byte(k)}
        if len(self.byte_ids) != 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("a piece holds a space after other characters")
        self.begin, self.end = sp.bos_id(), sp.eos_id()
        text = {k: p.replace(SPACE, " ").encode() for p, (_, k) in self.pieces.items()}
        text |= {k: bytes([b]) for b, k in self.byte_ids.items()}
        self.bytes_of = [text.get(k, b"") for k in range(n)]
        apart = "".join(c for c in "\n\t\r" if not any(c in p for p in self.pieces if len(p) > 1))
        self.parts = re.compile(f"{SPACE}+[^{SPACE}{apart}]*|[^{SPACE}{apart}]+" + (f"|[{apart}]" if apart else ""))
        self.known: dict[str, bytes] = {}
        self._build_arrays()

    def _build_arrays(self) -> None:
        """Pairs of ids that form a piece, with the piece's place in the order of scores."""
        by_score = sorted(self.pieces.values())
        place = {k: n for n, (_, k) in enumerate(by_score)}
        self.id_at = np.array([k for _, k in by_score], np.int64)
        pairs = {}
        for piece, (_, k) in self.pieces.items():
            for cut in range(1, len(piece)):
                if (a := self.pieces.get(piece[:cut])) and (b := self.pieces.get(piece[cut:])):
                    pairs[a[1] << 32 | b[1]] = place[k]
        self.pair_keys = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.pair_places = np.array([pairs.get(k, _NO_PAIR) for k in self.pair_keys.tolist()], np.int32)
        self.id_of_char = np.full(0x110000, -1, np.int64)
        for piece, (_, k) in self.pieces.items():
            if len(piece) == 1:
                self.id_of_char[ord(piece)] = k

    def _places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = np.where((a >= 0) & (b >= 0), a << 32 | b, -1)
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_places[at], _NO_PAIR)

    def _merge_short(self, parts: list[str]) -> None:
        """Merges parts of about one length together and remembers them."""
        sizes = np.array([len(p) for p in parts])
        width = sizes.max() + 1
        inside = np.arange(width) < sizes[:, None]
        symbols = np.full(inside.shape, -1)
        symbols[inside] = self.id_of_char[np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")]
        odd = (symbols[inside] < 0).any() and ((symbols < 0) & inside).any(axis=1)
        agenda = np.full(inside.shape, _NO_PAIR, np.int32)
        agenda[:, :-1] = self._places(symbols[:, :-1], symbols[:, 1:])
        left = np.tile(np.arange(-1, width - 1), (len(parts), 1))
        right = np.minimum(left + 2, width - 1)
        rows = np.arange(len(parts))
        while len(rows):
            a = agenda[rows].argmin(axis=1)
            best = agenda[rows, a]
            rows, a, best = (x[best < _NO_PAIR] for x in (rows, a, best))
            b = right[rows, a]
            after, before = right[rows, b], left[rows, a]
            symbols[rows, a] = self.id_at[best]
            symbols[rows, b], agenda[rows, b] = -1, _NO_PAIR
            right[rows, a], left[rows, after] = after, a
            agenda[rows, a] = self._places(symbols[rows, a], symbols[rows, after])
            again = before >= 0
            r, c = rows[again], before[again]
            agenda[r, c] = self._places(symbols[r, c], symbols[r, a[again]])
        kept = symbols >= 0
        ids, ends = symbols[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(axis=1)) * 4
        at = 0
        for part, end in zip(parts, ends.tolist(), strict=True):
            self.known[part] = ids[at:end]
            at = end
        for k in np.flatnonzero(odd):
            self.known[parts[k]] = self._merge(parts[k])

    def _merge(self, part: str) -> bytes:
        symbols = list(part)
        left, right = list(range(-1, len(part) - 1)), [*range(1, len(part)), -1]
        agenda: list[tuple[float, int, int, str]] = []

        def propose(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and (found := self.pieces.get(symbols[a] + symbols[b])):
                heapq.heappush(agenda, (found[0], a, b, symbols[a] + symbols[b]))

        for k in range(len(part) - 1):
            propose(k, k + 1)
        while agenda:
            _, a, b, piece = heapq.heappop(agenda)
            if not symbols[a] or not symbols[b] or len(symbols[a]) + len(symbols[b]) != len(piece):
                continue  # one side has merged with another neighbour since
            symbols[a], symbols[b] = piece, ""
            right[a] = right[b]
            if right[b] >= 0:
                left[right[b]] = a
            propose(left[a], a)
            propose(a, right[a])
        ids: list[int] = []
        for s in filter(None, symbols):
            ids += [self.pieces[s][1]] if s in self.pieces else [self.byte_ids[b] for b in s.encode()]
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, the begin and end ids included."""
        split = [self.parts.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        known = self.known
        fresh = sorted({p for parts in split for p in parts if p not in known and len(p) <= _LONGEST_SHORT}, key=len)
        for k in range(0, len(fresh), _ROWS):
            self._merge_short(fresh[k : k + _ROWS])
        begin, end = (np.array([x], "<u4").tobytes() for x in (self.begin, self.end))
        joined = (b"".join([known.get(p) or self._merge(p) for p in parts]) for parts in split)
        return [np.frombuffer(begin + ids + end, "<u4") for ids in joined]

    def forget(self) -> None:
        self.known.clear()

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the ids, without the space that encoding puts first."""
        table = self.bytes_of
        return b"".join([table[k] for k in ids.tolist()]).removeprefix(b" ")


@functools.lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """One codec per worker process; `forget` it after a task, or idle workers hold what it remembers."""
    return PieceCodec(model)


def _chunks(texts: list[str], most: int = 1 << 19) -> Iterator[list[str]]:
    """Consecutive texts of about `most` characters together: their parts take some 20 times that many bytes."""
    chunk, size = [], 0
    for t in texts:
        chunk.append(t)
        size += len(t)
        if size >= most:
            yield chunk
            chunk, size = [], 0
    yield chunk


def _compare(codec: PieceCodec, texts: list[str], ids: list[np.ndarray]) -> None:
    """Fails if any text's ids differ from the sentencepiece library's."""
    for text, own in zip(texts, ids, strict=True):
        if codec.library.encode(text, add_bos=True, add_eos=True) != own.tolist():
            raise ValueError(f"encoding differs from the library's for {text[:200]!r}")


def _encoded(model: bytes, check: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in small_batches(batches, 2000):
            texts = [t.decode() for t in text_bytes(batch.column(1))]
            ids = [x for chunk in _chunks(texts) for x in codec.encode(chunk)]
            decoded = [codec.decode(x) for x in ids]
            if check:
                _compare(codec, texts, ids)
            columns = [batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])
        codec.forget()

    return run


def piece_ids(docs: DataFrame, model: bytes, check: bool = False) -> DataFrame:
    """`docs(doc_id, text)` -> `doc_id`, `ids` (begin and end included) and `decoded`, one row per document.

    Null texts count as empty and get the begin and end ids alone. With `check`, a batch in which any text's ids differ
    from the sentencepiece library's fails. Rows keep their number; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_encoded(model, check), "doc_id long, ids array<int>, decoded string")


def _digests(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in small_batches(batches, 2000):
            texts = [t.decode() for t in text_bytes(batch.column(1))]
            ids = [x for chunk in _chunks(texts) for x in codec.encode(chunk)]
            _compare(codec, texts, ids)
            sha = lambda data: hashlib.sha256(data).hexdigest()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": [sha(x.tobytes()) for x in ids], "decoded_sha256": [sha(codec.decode(x)) for x in ids],
            })
        codec.forget()

    return run


def token_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Like `piece_ids`, with the number of ids and digests instead of the ids and the decoded text.

    Every batch is compared with the sentencepiece library.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_digests(model), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def read_model(path: str | None = None) -> bytes:
    """A vocabulary file's bytes; they travel to the tasks, which need no access to the file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text that they decode to."""
    return token_digests(read_documents(spark, data_dir), read_model())
