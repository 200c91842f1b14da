"""Language identification by compression: the language whose dictionary packs a text best is its language.

Each language has a zstandard raw-content dictionary made of labelled sample texts. A text's letters, in lower case, are
compressed with every dictionary, and the smallest result wins. When the runner-up is nearly as small, the answer is
marked as not reliable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketyard.llm.tables import read_documents, text_bytes

#: The sample that dictionaries are made of: at most this many different texts and bytes for each language.
SAMPLE_DOCUMENTS = 400
DICTIONARY_BYTES = 110_000
LEVEL = 12
#: A prediction is reliable when the runner-up is larger by this share.
LEAST_MARGIN = 0.01
UNKNOWN = "und"
#: Small ASCII letters and all bytes of other characters stay; digits, signs and white space become spaces.
_WORD_BYTES = bytes(b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_ASCII_LETTER = re.compile("[A-Za-z]")


def _letters(text: str) -> bytes:
    """The text's words in lower case; nothing if it has no letter of any script."""
    if not _ASCII_LETTER.search(text) and not any(map(str.isalpha, text)):
        return b""
    return b" ".join(text.lower().encode().translate(_WORD_BYTES).split())


def language_dictionaries(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Dictionary content per language from `labelled(text, lang)`: a fixed random choice of its different texts.

    Only hashes are sorted. Every chosen text gives an equal share from its beginning, so that no long text fills a
    dictionary alone.
    """
    texts = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("_order"))
    first = Window.partitionBy("lang").orderBy("_order")
    chosen = texts.select("lang", "_order").distinct().withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= documents)
    last = chosen.groupBy("lang").agg(F.max("_order").alias("_last"), F.greatest(F.lit(200), F.lit(size) / F.count("_n")).cast("int").alias("_share"))
    # One row per language is broadcast. Signs and digits go later, so more than the share is fetched.
    begins = texts.join(F.broadcast(last), "lang").where("_order <= _last").select("lang", "_order", "_share", F.expr("left(text, 4 * _share)").alias("text"))
    found: dict[str, list[bytes]] = {}
    for r in begins.groupBy("lang", "_order").agg(F.min("text").alias("text"), F.first("_share").alias("share")).orderBy("lang", "_order").collect():
        found.setdefault(r["lang"], []).append(_letters(r["text"])[: r["share"]])
    return {lang: b" ".join(parts)[:size] for lang, parts in found.items()}


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known, write_content_size=False)


def _predicted(dictionaries: dict[str, bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = {lang: _compressor(content) for lang, content in dictionaries.items()}
        for batch in batches:
            best, score, sure = [], [], []
            for text in text_bytes(batch.column("text")):
                letters = _letters(text.decode())
                sizes = sorted((len(p.compress(letters)), lang) for lang, p in packers.items()) if letters else []
                if not sizes:
                    best.append(UNKNOWN), score.append(0.0), sure.append(False)
                    continue
                margin = sizes[1][0] / sizes[0][0] - 1 if len(sizes) > 1 else 1.0
                best.append(sizes[0][1]), score.append(1 - 0.5 / (1 + 20 * margin)), sure.append(margin >= LEAST_MARGIN)
            columns = [batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score, pa.float64()), pa.array(sure, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "reliable"])

    return run


def predicted_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """`docs(doc_id, text)` -> `doc_id`, `lang_pred`, `score`, `reliable`, one row per document.

    Texts that are null or have no letter get the language `und`, as all do without dictionaries. `score` rises from 0.5
    (no margin) towards 1. Ties go to the first language by name. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_predicted(dictionaries), "doc_id long, lang_pred string, score double, reliable boolean")


def held_out() -> Column:
    """A fixed third of the documents that dictionaries never see."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out third."""
    docs = read_documents(spark, data_dir)
    found = predicted_languages(docs, language_dictionaries(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "reliable")
