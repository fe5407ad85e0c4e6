"""Language of a text by compression: the language whose sample text helps zstandard most."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes compressed in one go. Short pieces lean on the dictionary, not on what the text itself has shown.
PIECE, LEVEL = 1024, 6
#: Whole documents in each language's dictionary.
SAMPLE_DOCS = 100
UNKNOWN = "und"

_other = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """Lower-case words with single spaces between them; nothing if no character is a letter, as in "½ ²"."""
    words = _other.sub(" ", text).lower().strip()
    return words.encode() if any(map(str.isalpha, words)) else b""


def learn_languages(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary of sample text for each value of ``lang`` among ``docs`` (text, lang, doc_id).

    The sample is bounded: ``SAMPLE_DOCS`` documents a language, each with its whole text, the same ones on every run.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (
        docs.where("lang is not null and text is not null")
        .select("lang", "doc_id", "text")
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= SAMPLE_DOCS)
    )
    found: dict[str, list[bytes]] = {}
    for row in sorted(sample.collect(), key=lambda r: (r["lang"], r["n"])):
        found.setdefault(row["lang"], []).append(letters(row["text"]))
    return {lang: b" ".join(texts) for lang, texts in found.items()}


def identify_language(docs: DataFrame, languages: dict[str, bytes], min_margin: float = 0.01) -> DataFrame:
    """The most likely language of every whole text.

    Returns doc_id, lang_pred, score (0 to 1, from the sizes' differences) and narrow, true if
    the best language saves less than ``min_margin`` of the next one's size; callers that want no
    doubtful labels drop those. Texts that are null or have no letters, and all texts if no language
    was learned, are ``und`` with score 0.
    """
    names = sorted(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = []
        for name in names:
            sample = zstandard.ZstdCompressionDict(languages[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            sample.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=sample).compress)
        for batch in batches:
            found = []
            for value in batch["text"]:
                text = letters(value.as_py() or "")
                if not text or not names:
                    found.append((UNKNOWN, 0.0, True))
                    continue
                pieces = [text[at : at + PIECE] for at in range(0, len(text), PIECE)]
                sizes = np.array([sum(map(len, map(pack, pieces))) for pack in packers])
                best = int(sizes.argmin())
                others = np.delete(sizes, best)
                score = 1 / (1 + np.exp2(np.maximum(sizes[best] - others, -60) / 2.0).sum())
                narrow = len(others) > 0 and others.min() - sizes[best] < min_margin * others.min()
                found.append((names[best], float(score), bool(narrow)))
            langs, scores, narrow = zip(*found, strict=True) if found else ((), (), ())
            columns = [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(narrow, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "narrow"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double, narrow boolean")
