"""Near duplicates by SimHash: majority-bit fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetlake.llm.components import Forest, connected_components
from facetlake.session import stash

SEED = 42
#: Fingerprints in a tile, about, and rows of a tile compared in one go.
TILE, STRIP = 4096, 256
#: Shingles whose bits are counted in one go.
COUNTED = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the text's shingle hashes; no words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    cuts = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in cuts), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, COUNTED):
        part = hashes[at : at + COUNTED]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; A-Z are lower-cased, null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle_words) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, fingerprint long")


def _compare(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, prints = (
                    [np.array(batch[side + name][row].values, dtype=np.int64) for side in ("left_", "right_")]
                    for name in ("ids", "prints")
                )
                forest = Forest(len(ids[0]) + len(ids[1]))
                for at in range(0, len(prints[0]), STRIP):
                    differ = np.bitwise_count(prints[0][at : at + STRIP, None].view(np.uint64) ^ prints[1].view(np.uint64))
                    a, b = np.nonzero(differ <= max_bits)
                    forest.link(a + at, b + len(ids[0]))
                every = np.concatenate(ids)
                a, b = forest.edges()
                yield pa.RecordBatch.from_arrays([pa.array(every[a]), pa.array(every[b])], ["a", "b"])

    return run


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all ids whose distinct fingerprints differ in ``max_bits`` bits or fewer.

    ``prints`` has one id for each distinct fingerprint. Tiles hold fingerprints with equal
    population counts in either half. Two fingerprints within the radius differ by no more
    than it in the sum of those counts, so all other pairs of tiles are skipped; the rest are compared
    bit by bit. A pair of tiles returns the links of a spanning forest, not every pair.
    """
    halves = {
        "high": F.bit_count(F.shiftrightunsigned("fingerprint", 32)).cast("int"),
        "low": F.bit_count(F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).cast("int"),
    }
    cells = prints.withColumns(halves)
    sizes = cells.groupBy("high", "low").agg(F.ceil(F.count("*") / TILE).alias("parts"))  # 33 x 33 rows at most
    tiles = (
        cells.join(F.broadcast(sizes), ["high", "low"])
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .groupBy("high", "low", "part")
        .agg(F.collect_list(F.struct("doc_id", "fingerprint")).alias("rows"))
        .select("high", "low", "part", F.col("rows.doc_id").alias("ids"), F.col("rows.fingerprint").alias("prints"))
    )
    tiles = stash(tiles, "fingerprint-tiles")
    near = [
        (high, low)
        for high in range(max_bits + 1)
        for low in range(-max_bits, max_bits + 1)
        if high + abs(low) <= max_bits and (high, low) >= (0, 0)
    ]
    steps = F.explode(F.array(*[F.struct(F.lit(h).alias("h"), F.lit(w).alias("w")) for h, w in near])).alias("step")
    left = tiles.select("*", steps).select(
        (F.col("high") + F.col("step.h")).alias("high"),
        (F.col("low") + F.col("step.w")).alias("low"),
        F.when((F.col("step.h") == 0) & (F.col("step.w") == 0), F.col("part")).otherwise(-1).alias("from_part"),
        F.col("ids").alias("left_ids"),
        F.col("prints").alias("left_prints"),
    )
    right = tiles.select("high", "low", "part", F.col("ids").alias("right_ids"), F.col("prints").alias("right_prints"))
    pairs = left.join(right, ["high", "low"]).where("from_part <= part")
    return pairs.select("left_ids", "left_prints", "right_ids", "right_prints").mapInArrow(_compare(max_bits), "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id of the group, one row
    for each input row. Copies share a fingerprint and are compared once. Documents without
    words have fingerprint zero and are linked like any other. A null id stays null and names no group.
    """
    found = stash(fingerprints(docs, shingle_words), "fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = connected_components(linked_fingerprints(distinct.where("doc_id is not null"), max_bits))
    named = distinct.join(groups, distinct.doc_id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return found.join(stash(named, "fingerprint-groups"), "fingerprint").select("doc_id", "fingerprint", "component_id")
