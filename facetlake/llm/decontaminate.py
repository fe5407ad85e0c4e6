"""Benchmark items inside documents, also with other numbers, names and units.

Texts are turned into templates: numbers, names and units become typed placeholders. Windows of template
words are joined by hash between documents and benchmark, and aligned matches are kept if what
fills the placeholders is consistent: each value of the item stands for one value in the document.
Beside them, windows of the plain lower-case words find literal passages, whatever the words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetlake.llm.words import Words, contains, split_words, whole_windows, window_hashes
from facetlake.session import stash

#: Template words in a window; shorter items are one window, and the shortest are too common to tell.
WINDOW, SHORTEST = 8, 5
#: Plain words of an item that make a literal passage; shorter items count as a whole.
PASSAGE = 13
#: Literal words that a window needs beside its placeholders.
LITERAL = 4
#: Benchmark windows looked up in one pass over the documents.
PASS = 1 << 20

UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "mg g kg t lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ml l liter liters litre litres gallon gallons "
    "s sec min h hr ms second seconds minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars euro euros cent cents usd eur degree degrees"
)

_byte = np.arange(256)
_digit = (_byte >= 48) & (_byte <= 57)
_upper = (_byte >= 65) & (_byte <= 90)
_lower = (_byte >= 97) & (_byte <= 122)
_separators = (_byte < 128) & ~(_digit | _upper | _lower)
_fold = np.where(_upper, _byte + 32, _byte).astype(np.uint8)
_stop = np.isin(_byte, [*b".!?:;\n\"()"])
#: Letters of scripts that put no blanks between words; each is a word.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_NUMBER, _UNIT, _NAME = (np.uint64(x) for x in (1, 2, 3))


def _within(mask: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many marked bytes lie in each stretch."""
    sums = np.concatenate(([0], np.cumsum(mask)))
    return sums[ends] - sums[starts]


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, template word, value) of every word; the value of a literal word is 0, of a placeholder its hash."""
    words: Words = split_words(texts, _separators, _fold)
    if not len(words.starts):
        return words.doc, words.hashes, words.hashes
    data, starts, ends, doc = words.data, words.starts, words.ends, words.doc
    first = np.concatenate(([True], doc[1:] != doc[:-1]))
    before = np.where(first, starts, np.concatenate(([0], ends[:-1])))
    number = _within(_digit[data], starts, ends) > 0
    after_number = np.concatenate(([False], number[:-1])) & ~first
    unit = after_number & np.isin(words.hashes, _units()) & ~number
    second = data[np.minimum(starts + 1, len(data) - 1)]
    name = _upper[data[starts]] & _lower[second] & (ends - starts > 1) & ~first & (_within(_stop[data], before, starts) == 0) & ~number
    word = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], words.hashes)
    value = np.where(number | unit | name, words.hashes, np.uint64(0))
    joined = number & after_number & (starts - before == 1) & np.isin(data[starts - 1], [*b".,"])  # 3.5 and 1,000 are one number
    return doc[~joined], word[~joined], value[~joined]


def _units() -> np.ndarray:
    return split_words(pa.array([UNITS.encode()])).hashes


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word, whether a sentence or line may begin with it) of every word in lower case."""
    try:
        texts = texts.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.string())
    texts = pc.utf8_lower(texts)
    if not pc.all(pc.string_is_ascii(texts)).as_py():
        texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", "\n")
        texts = pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")
    words = split_words(texts.cast(pa.binary()), _separators)
    first = np.diff(words.doc, prepend=-1) != 0
    before = np.where(first, words.starts, np.concatenate(([0], words.ends[:-1]))[: len(first)])
    return words.doc, words.hashes, first | (_within(_stop[words.data], before, words.starts) > 0)


def _template_windows(found: tuple, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, position in the row, hash, values) of the windows with enough literal words."""
    doc, word, value = found
    keys = window_hashes(word, length)
    literal = np.concatenate(([0], np.cumsum(value == 0)))
    good = whole_windows(doc, length) & (literal[length:] - literal[: len(literal) - length] >= LITERAL)[: len(keys)]
    at = np.flatnonzero(good)
    return doc[at], at - np.searchsorted(doc, doc[at]), keys[at], np.lib.stride_tricks.sliding_window_view(value, length)[at] if len(at) else value[:0].reshape(0, length)


def _plain_windows(found: tuple, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The same of plain words, without values; the shortest windows must be a sentence or line of their own."""
    doc, word, begins = found
    good = whole_windows(doc, length)
    if length < SHORTEST:
        good = good & begins[: len(good)] & np.append(begins, True)[length : length + len(good)]
    at = np.flatnonzero(good)
    return doc[at], at - np.searchsorted(doc, doc[at]), ~window_hashes(word, length)[at], np.zeros((len(at), 0), np.uint64)


#: By whether windows are of plain words: how to read words and windows, and the shortest and usual length.
_KINDS = {False: (templates, _template_windows, SHORTEST, WINDOW), True: (plain_words, _plain_windows, 1, PASSAGE)}


def _batch(ids: pa.Array, rows, positions, keys, values, extra: dict) -> pa.RecordBatch:
    values = np.ascontiguousarray(values.astype(np.uint64)).view(np.int64)
    slots = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * values.shape[1], values.ravel())
    columns = {"id": ids.take(pa.array(rows)), "position": positions, "key": keys.view(np.int64), "slots": slots, **extra}
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], list(columns))


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for plain, (read, windows, shortest, usual) in _KINDS.items():
            words = np.bincount(read(batch["text"])[0], minlength=batch.num_rows)
            for length in range(shortest, usual + 1):
                chosen = np.flatnonzero(words == length if length < usual else words >= length)
                if len(chosen):
                    part = batch.take(pa.array(chosen))
                    rows, *rest = windows(read(part["text"]), length)
                    extra = {
                        "plain": np.full(len(rows), plain),
                        "length": np.full(len(rows), length, np.int32),
                        "windows": np.bincount(rows, minlength=len(chosen))[rows],
                    }
                    yield _batch(part["id"], rows, *rest, extra)


def _look_up(keys: dict[tuple[bool, int], np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                words = {plain: _KINDS[plain][0](part["text"]) for plain in {plain for plain, _ in keys}}
                for (plain, length), wanted in keys.items():
                    rows, positions, found, values = _KINDS[plain][1](words[plain], length)
                    hit = contains(wanted, found)
                    if hit.any():
                        yield _batch(part["id"], rows[hit], positions[hit], found[hit], values[hit], {})

    return run


def _mark_own_windows(items: DataFrame) -> DataFrame:
    """Adds ``telling``: whether a window has a placeholder, or no other of the item is shared by fewer items."""
    sharers = items.groupBy("key").agg(F.count_distinct("id").alias("sharers"))
    counted = items.join(sharers, "key")
    fewest = counted.groupBy("id", "plain").agg(F.min("sharers").alias("fewest"))
    return counted.join(fewest, ["id", "plain"]).withColumn("telling", F.expr("sharers = fewest or exists(slots, x -> x != 0)")).drop("sharers", "fewest")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_coverage: float = 0.3) -> DataFrame:
    """Documents that contain a benchmark item or a re-parameterised copy of one.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns doc_id, item_id and coverage, the share of
    the item's windows found in the document with consistent placeholders, for each pair that reaches
    ``least_coverage`` or has ``PASSAGE`` consecutive words in common, or all words of a shorter item. Items under
    five words must be a sentence or line of their own. Null and empty texts match nothing. Wording that an item
    shares with others ("which of the following is true") is no leak alone: a window with a placeholder, or one
    that the fewest items share, must be found too.
    """

    def texts(table: DataFrame, key: str) -> DataFrame:
        return table.select(F.col(key).cast("long").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    schema = "id long, position long, key long, slots array<long>"
    items = stash(texts(benchmark, "item_id").distinct().mapInArrow(_item_windows, f"{schema}, plain boolean, length int, windows long"), "item-windows")
    items = stash(_mark_own_windows(items), "item-windows")
    found = None
    passes = -(-items.count() // PASS)
    for n in range(passes):
        wanted = items.where(F.pmod("key", F.lit(passes)) == n).select("plain", "length", "key").distinct().toArrow()
        kinds, lengths, keys = wanted["plain"].to_numpy(), wanted["length"].to_numpy(), wanted["key"].to_numpy().view(np.uint64)
        tables = {(k, int(x)): np.sort(keys[(kinds == k) & (lengths == x)]) for k in _KINDS for x in np.unique(lengths[kinds == k])}
        part = texts(docs, "doc_id").mapInArrow(_look_up(tables), schema)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, coverage double")
    item = items.select(F.col("id").alias("item_id"), F.col("position").alias("start"), "key", F.col("slots").alias("own"), "windows", "plain", "telling")
    pairs = F.filter(F.arrays_zip("own", "slots"), lambda x: x["own"] != 0)
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda x: x["own"])))
    placed = (
        found.join(item, "key")
        .groupBy(F.col("id").alias("doc_id"), "item_id", "plain", "windows", (F.col("position") - F.col("start")).alias("place"))
        .agg(
            F.collect_set("start").alias("starts"),
            F.bool_or("telling").alias("telling"),
            F.array_distinct(F.flatten(F.collect_set(pairs))).alias("values"),  # as many as the item has placeholders
        )
        .where(consistent)
    )
    # An inserted or dropped word moves the rest of a copy to another place; places that agree count together.
    pair = placed.groupBy("doc_id", "item_id", "plain", "windows").agg(
        F.max(F.size("starts")).alias("most"),
        F.bool_or("telling").alias("telling"),
        F.size(F.array_distinct(F.flatten(F.collect_set("starts")))).alias("all"),
        F.array_distinct(F.flatten(F.collect_set("values"))).alias("values"),
    )
    share = F.when(consistent, F.col("all")).otherwise(F.col("most")) / F.col("windows")
    leaks = pair.withColumn("coverage", share).where("plain or telling").where(F.col("plain") | (F.col("coverage") >= least_coverage))
    return leaks.groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"))
