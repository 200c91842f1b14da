"""Removing repeated passages: every byte that a string of 100 bytes covers which also starts earlier in the corpus.

Suffix sorting finds equal strings, but no task can sort all texts. Texts are cut down to where repeats can be:

1. Every string of 100 bytes has an anchor: of its runs of 50 bytes, the one with the least hash. Equal strings have the
   same anchor at the same place, so only anchors that recur matter. An anchor's surroundings, 50 bytes to either side,
   hold all strings that it is the anchor of.
2. Where anchors recur with equal surroundings, as inside copies, all but the first are repeats as a whole. Tasks settle
   that for the texts they hold before anything is shuffled, so a passage that a third of all texts share arrives a few
   times.
3. Anchors that recur in different surroundings, as at the ends of a shared passage, are fetched from their texts. Strings
   that share an anchor share 25 more bytes on one side of it; by these they meet in tasks, which sort the suffixes of all
   surroundings (see :mod:`ticketyard.llm.suffix_groups`) and read equal strings off neighbours in the order. Where one
   anchor fills several tasks, each passes on the first occurrence of each string, and these are compared by digest.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.llm.shingles import mix
from ticketyard.llm.suffix_groups import suffix_order
from ticketyard.llm.tables import give_back_memory, read_documents, small_batches, stored, text_bytes

#: Bytes of a string that counts as repeated, of an anchor, of its surroundings on each side, and of half of these.
LENGTH = 100
ANCHOR = 50
SIDE = LENGTH - ANCHOR
HALF = SIDE // 2
#: Anchors that a task holds before it sends them on, and that meet in one index partition.
FLUSH_ANCHORS = 500_000
BUCKET_ANCHORS = 1_500_000
#: Surroundings whose suffixes one task sorts at once.
SORTED_TOGETHER = 10_000
_PIECE = 1 << 18
_PLACE_BITS = np.uint64(20)
_ONE, _END = np.int64(1), np.zeros(1, np.int64)
_BASE = 0x9E3779B97F4A7C15


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random odd value per byte, and the powers of a base and of its inverse."""
    values = np.random.default_rng(29).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    powers = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(_PIECE + 4 * LENGTH, base, np.uint64)
        steps[0] = 1
        powers.append(np.multiply.accumulate(steps))
    return values, *powers


def _anchors(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of the text's anchors, their hashes and the hashes of their surroundings, in pieces of bounded size."""
    values, up, down = _tables()
    data, done = np.frombuffer(text, np.uint8), -1
    for start in range(0, len(data) - LENGTH + 1, _PIECE):
        low = max(0, start - SIDE)
        part = data[low : start + _PIECE + 2 * LENGTH]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[: len(part)], out=sums[1:])
        hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(part) - ANCHOR + 1])
        # Strings that start in this piece; of equal hashes the first place is the least.
        mine = hashes[start - low : start - low + _PIECE + SIDE]
        least = mine >> _PLACE_BITS << _PLACE_BITS | np.arange(len(mine), dtype=np.uint64)
        span = 1
        while span < SIDE + 1:
            step = min(span, SIDE + 1 - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        at = np.unique(least & np.uint64((1 << 20) - 1)).astype(np.int64) + start - low
        at = at[at + low > done]
        if not len(at):
            continue
        done = at[-1] + low
        left, right = np.maximum(at - SIDE, 0), np.minimum(at + LENGTH, len(part))
        clipped = ((at - left) * LENGTH + right - at).astype(np.uint64)
        yield at + low, hashes[at], mix((sums[right] - sums[left]) * down[left] + clipped) >> np.uint64(16)


def _united(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans' union per document, touching ones joined; documents are whole numbers."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    fresh = np.diff(doc, prepend=doc[0] - 1) != 0
    run = np.cumsum(fresh) << 32
    top = np.maximum.accumulate(run + end)
    fresh[1:] |= run[1:] + start[1:] > top[:-1]
    first = np.flatnonzero(fresh)
    return doc[first], start[first], top[np.append(first[1:], len(doc)) - 1] - run[first]


def _packed(columns: list[np.ndarray]) -> bytes:
    """Columns of whole numbers by their first bytes, second bytes and so on, which makes small ones small."""
    return zstandard.compress(np.stack(columns).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), 1)


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(columns, 8, -1)
    return planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]


_FOUND = ["doc_id", "starts", "ends", "wanted"]
_FOUND_SCHEMA = "doc_id long, starts array<int>, ends array<int>, wanted array<int>"


def _by_document(doc: np.ndarray, start: np.ndarray, end: np.ndarray, wanted_doc: np.ndarray, wanted: np.ndarray) -> dict[str, list]:
    """One row per document: repeated spans found, and the anchors whose surroundings are wanted."""
    doc, start, end = _united(doc, start, end)
    order = np.argsort(wanted_doc, kind="stable")
    wanted_doc, wanted = wanted_doc[order], wanted[order]
    ids = np.union1d(doc, wanted_doc)
    cut = lambda values, owner: np.split(values.astype(np.int32), np.searchsorted(owner, ids[1:])) if len(ids) else []
    return dict(zip(_FOUND, (ids, cut(start, doc), cut(end, doc), cut(wanted, wanted_doc)), strict=True))


def _sent_anchors(buckets: int):
    """Per task, the first occurrence of each anchor for the index, and what is settled without it."""
    kinds = {"doc_id": pa.int64(), **dict.fromkeys(_FOUND[1:], pa.list_(pa.int32())), "bucket": pa.int32(), "anchors": pa.binary()}

    def sent(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        doc, at, size, anchor, around = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((at, doc, around, anchor))
        doc, at, size, anchor, around = (x[order] for x in (doc, at, size, anchor, around))
        new_anchor = np.diff(anchor, prepend=anchor[:1] + np.uint64(1)) != 0
        first = new_anchor | (np.diff(around, prepend=around[:1] + np.uint64(1)) != 0)
        several = np.bincount(np.cumsum(new_anchor) - 1, first)[np.cumsum(new_anchor) - 1] > 1
        start, end, again, wanted = np.maximum(at - SIDE, 0), np.minimum(at + LENGTH, size), ~first, first & several
        found = _by_document(doc[again], start[again], end[again], doc[wanted], at[wanted])
        none = [None] * len(found["doc_id"])
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip((*found.values(), none, none), kinds.values(), strict=True)], [*kinds])
        keep = np.flatnonzero(new_anchor)
        bucket = (anchor[keep] % np.uint64(buckets)).astype(np.int32)
        keep, rows = keep[np.argsort(bucket, kind="stable")], np.unique(bucket)
        packed = []
        for own in np.split(keep, np.searchsorted(np.sort(bucket), rows[1:])):
            steps = np.diff(anchor[own], prepend=np.uint64(0)).view(np.int64)
            packed.append(_packed([steps, around[own].view(np.int64), doc[own], at[own], np.minimum(size[own] - at[own], LENGTH), several[own].astype(np.int64)]))
        none = [None] * len(rows)
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip((none, none, none, none, rows, packed), kinds.values(), strict=True)], [*kinds])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in small_batches(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")), strict=True):
                for at, anchor, around in _anchors(text):
                    parts.append((np.full(len(at), doc), at, np.full(len(at), len(text)), anchor, around))
                    waiting += len(at)
                    if waiting >= FLUSH_ANCHORS:
                        yield from sent(parts)
                        parts, waiting = [], 0
                        give_back_memory()
        if parts:
            yield from sent(parts)

    return run


def _index_partition(group: pd.DataFrame) -> pd.DataFrame:
    """Of one partition's anchors: repeats with equal surroundings, and first occurrences in different ones."""
    parts = [_unpacked(x, 6) for x in group["anchors"]]
    for part in parts:
        np.cumsum(part[0], out=part[0])
    rows = np.concatenate(parts, 1)
    del parts
    anchor, around, doc, at, right, several = rows[:, np.lexsort(rows[3::-1])]
    new_anchor = np.diff(anchor, prepend=anchor[:1] ^ 1) != 0
    first = new_anchor | (np.diff(around, prepend=around[:1] ^ 1) != 0)
    owner = np.cumsum(new_anchor) - 1
    different = (np.bincount(owner, first) > 1) | (np.bincount(owner, several) > 0)
    again, wanted = ~first, first & different[owner] & (several == 0)
    found = _by_document(doc[again], np.maximum(at - SIDE, 0)[again], (at + right)[again], doc[wanted], at[wanted])
    give_back_memory()
    return pd.DataFrame({name: pd.Series(values, dtype=None if name == "doc_id" else object) for name, values in found.items()})


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each wanted anchor with its surroundings, once by the half side before it and once by that behind it."""
    for batch in small_batches(batches):
        out = []
        for doc, text, wanted in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")), batch.column("wanted").to_pylist(), strict=True):
            for at in {x for part in wanted for x in part}:
                if at >= HALF:
                    low = max(0, at - SIDE)
                    out.append((text[at - HALF : at + ANCHOR], True, doc, at, at - low, text[low : at + LENGTH - HALF]))
                if at + LENGTH - HALF < len(text):
                    low = max(0, at - HALF + 1)
                    out.append((text[at : at + LENGTH - HALF + 1], False, doc, at, at - low, text[low : at + LENGTH]))
        keys = [int.from_bytes(xxhash.xxh3_64_digest(o[0], o[1]), "little", signed=True) for o in out]
        columns = [keys, *([o[k] for o in out] for k in range(1, 6))]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, _AROUND.values(), strict=True)], [*_AROUND])


_AROUND = {"key": pa.int64(), "before": pa.bool_(), "doc_id": pa.int64(), "at": pa.int32(), "left": pa.int32(), "around": pa.binary()}


def _agreeing(keys: np.ndarray, ends: list[bytes]) -> np.ndarray:
    """How many first bytes each end has in common with another row of the same key, at most."""
    width = max(1, max(map(len, ends)))
    padded = np.array(ends, f"S{width}")
    order = np.lexsort((padded, keys))
    symbols = padded[order].view(np.uint8).reshape(-1, width)
    same = np.logical_and.accumulate(symbols[1:] == symbols[:-1], axis=1).sum(1) * (keys[order][1:] == keys[order][:-1])
    common = np.empty(len(ends), np.int64)
    common[order] = np.maximum(np.append(same, 0), np.insert(same, 0, 0))
    return np.minimum(common, [len(e) for e in ends])


def equal_strings(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of LENGTH bytes around the anchors of `group` that may be equal, in the order of their suffixes.

    Returns for each string its row, how many bytes of it stand before the anchor, and its class of equal strings. What the
    rows of a key share, the anchor and a half side, is one symbol of its own. What stands before and behind it is cut to
    where another row agrees; rows that agree on too little have no string in common with others.
    """
    keys, is_before = group["key"].to_numpy(), group["before"].to_numpy(bool)
    core = np.where(is_before, ANCHOR + HALF, LENGTH - HALF + 1)
    first = group["left"].to_numpy() - np.where(is_before, HALF, 0)
    left = [text[:a] for text, a in zip(group["around"], first, strict=True)]
    right = [text[a + n :] for text, a, n in zip(group["around"], first, core, strict=True)]
    split = group["parts"].to_numpy() > 1
    n_left = np.where(split, [len(x) for x in left], _agreeing(keys, [x[::-1] for x in left]))
    n_right = np.where(split, [len(x) for x in right], _agreeing(keys, right))
    open_ = np.flatnonzero(n_left + n_right + core >= LENGTH)
    names = np.unique(keys, return_inverse=True)[1] + 257
    symbols, rows, taken = [], [], []
    for row in open_.tolist():
        a, b = n_left[row], n_right[row]
        symbols += [np.frombuffer(left[row], np.uint8)[len(left[row]) - a :] + _ONE, names[row : row + 1], np.frombuffer(right[row], np.uint8)[:b] + _ONE, _END]
        more = np.arange(max(0, LENGTH - core[row] - b), a + 1)
        more = more[more <= LENGTH - core[row]]
        rows.append(np.full(len(more), row))
        taken.append(more)
    if not rows:
        return (np.empty(0, np.int64),) * 3
    text, rows, taken = np.concatenate(symbols), np.concatenate(rows), np.concatenate(taken)
    at = np.zeros(len(group), np.int64)
    at[open_] = np.flatnonzero(text > 256)
    start = at[rows] - taken
    string = np.full(len(text), -1)
    string[start] = np.arange(len(start))
    order = string[suffix_order(text)]
    order = order[order >= 0]
    # The longest string has all of LENGTH but the shorter core before and behind its one symbol.
    width = LENGTH - ANCHOR - HALF + 1
    windows = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(width, np.int64)), width)
    size = (LENGTH - core + 1)[rows[order]]
    fresh = np.ones(len(order), bool)
    for k in range(1, len(order), 100_000):
        part, n = start[order[k - 1 : k + 100_000]], size[k : k + 100_000, None]
        differ = (windows[part[1:]] != windows[part[:-1]]) & (np.arange(width) < n)
        fresh[k : k + 100_000] = differ.any(1) | (size[k : k + 100_000] != size[k - 1 : k - 1 + len(n)])
    before = taken[order] + np.where(is_before, HALF, 0)[rows[order]]
    return rows[order], before, np.cumsum(fresh) - 1


def _sorted_suffixes(group: pd.DataFrame) -> pd.DataFrame:
    """Spans repeated within the group; for anchors that fill several groups, also the first occurrence of each string."""
    group = group[group.duplicated("key", keep=False) | (group["parts"] > 1)].reset_index(drop=True)
    if not len(group):
        return pd.DataFrame({"doc_id": [], "start": [], "end": [], "digest": []}, dtype=object)
    rows, before, kind = equal_strings(group)
    doc, start = group["doc_id"].to_numpy()[rows], group["at"].to_numpy()[rows] - before
    order = np.lexsort((start, doc, kind))
    first = np.diff(kind[order], prepend=-1) != 0
    again, split = order[~first], order[first & (group["parts"].to_numpy()[rows[order]] > 1)]
    around, left, digests = group["around"].tolist(), group["left"].tolist(), []
    for row, taken in zip(rows[split].tolist(), before[split].tolist(), strict=True):
        digests.append(xxhash.xxh3_128_digest(around[row][left[row] - taken :][:LENGTH]))
    spans = _united(doc[again], start[again], start[again] + LENGTH)
    give_back_memory()
    columns = [np.append(a, b) for a, b in zip(spans, (doc[split], start[split], start[split] + LENGTH), strict=True)]
    return pd.DataFrame({**dict(zip(("doc_id", "start", "end"), columns, strict=True)), "digest": [None] * len(spans[0]) + digests})


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        out = []
        for text, starts, ends in zip(text_bytes(batch.column("text")), batch.column("starts").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            kept, removed, spans = text, 0, 0
            if starts:
                start, end = (np.array([x for part in parts for x in part], np.int64) for parts in (starts, ends))
                _, start, end = _united(np.zeros(len(start), np.int64), start, end)
                edges = [0, *np.stack([start, end], 1).ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                removed, spans = len(text) - len(kept), len(start)
            out.append((len(text), removed, spans, kept))
        columns = [batch.column("doc_id"), *(pa.array([o[k] for o in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary())))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, bucket_anchors: int = BUCKET_ANCHORS, sorted_together: int = SORTED_TOGETHER) -> DataFrame:
    """`docs(doc_id, text)` -> one row per document: `doc_id`, `n_bytes`, `n_removed`, `n_spans` and the bytes `kept`.

    Removed are the bytes of all strings of 100 bytes that also start earlier: in a document with a lesser doc_id, or earlier
    in the same one. Strings are judged on the texts as they came and never cross documents. Null counts as empty. Rows
    without doc_id stay whole and make nothing a repeat; doc_ids must not repeat. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil((size + 1) * 2 / (SIDE + 2) / bucket_anchors)
    anchors = stored(known.mapInArrow(_sent_anchors(buckets), f"{_FOUND_SCHEMA}, bucket int, anchors binary"), "anchors")
    index = anchors.where("bucket is not null").select("bucket", "anchors").groupBy("bucket").applyInPandas(_index_partition, _FOUND_SCHEMA)
    found = stored(anchors.where("bucket is null").select(*_FOUND).unionByName(index), "repeats")

    wanted = found.where("size(wanted) > 0").groupBy("doc_id").agg(F.collect_list("wanted").alias("wanted"))
    kinds = "key long, before boolean, doc_id long, at int, left int, around binary"
    around = stored(known.join(stored(wanted, "wanted"), "doc_id").mapInArrow(_surroundings, kinds), "surroundings")
    counts = around.groupBy("key").count()
    groups = math.ceil((around.count() + 1) / sorted_together)
    frequent = counts.where(F.col("count") > sorted_together)  # at most one row per full group
    dealt = around.join(F.broadcast(frequent), "key", "left").withColumn("parts", F.ceil(F.coalesce("count", F.lit(1)) / sorted_together))
    split = F.col("parts") > 1
    group = F.when(split, F.col("key")).otherwise(F.pmod("key", F.lit(groups))).alias("group")
    part = F.when(split, F.pmod(F.xxhash64("doc_id", "at"), "parts")).otherwise(F.lit(-1)).alias("part")
    dealt = dealt.select("key", "before", "doc_id", "at", "left", "around", "parts", group, part)
    again = dealt.groupBy("group", "part").applyInPandas(_sorted_suffixes, "doc_id long, start int, end int, digest binary")
    again = stored(again, "repeats")
    firsts = again.where("digest is not null")
    least = firsts.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("least"))
    later = firsts.join(least, "digest").where(F.struct("doc_id", "start") != F.col("least"))
    columns = ["doc_id", F.array("start").alias("starts"), F.array("end").alias("ends")]
    spans = found.where("size(starts) > 0").select("doc_id", "starts", "ends")
    spans = spans.unionByName(again.where("digest is null").select(*columns)).unionByName(later.select(*columns))
    spans = stored(spans.groupBy("doc_id").agg(F.collect_list("starts").alias("starts"), F.collect_list("ends").alias("ends")), "repeats")
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        _without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how much of it repeats earlier text, and the digest of what stays."""
    return without_repeats(read_documents(spark, data_dir)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
