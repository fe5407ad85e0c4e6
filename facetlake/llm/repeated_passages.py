"""Removal of passages that an earlier document has already.

Level-wise doubling: short word windows are looked up over the whole corpus first, and only those
that several documents share are extended to about twice their length, until the length asked for
is reached or no window is left. Two shuffles of packed 8-byte hashes carry each level; the texts
are shuffled once and read by every level from the same exchange.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetlake.llm.words import contains, split_words, whole_windows, window_hashes

#: Windows at or under this length aren't halved again.
SHORTEST = 8
#: Bytes of text handled together by one task, and the least number of such blocks.
BLOCK_BYTES, LEAST_BLOCKS = 16 << 20, 128
NO_ID = np.iinfo(np.int64).max


def level_lengths(window: int) -> list[int]:
    """Window lengths from short to ``window``, each at most twice the one before."""
    lengths = [window]
    while lengths[0] > SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _anchors(hashes: np.ndarray, short: int, window: int) -> np.ndarray:
    """Of each window, the smallest hash among its inner windows of ``short`` words.

    Equal windows have equal anchors, so a window can only repeat if its anchor does, and
    neighbouring windows mostly share theirs: about a quarter of all short windows is looked up.
    """
    inner = window_hashes(hashes, short)
    n = max(0, len(hashes) - window + 1)
    low, span = inner, 1
    width = window - short + 1
    while span < width:
        step = min(span, width - span)
        low = np.minimum(low[: len(low) - step], low[step:])
        span += step
    return low[:n]


class _Block:
    """The documents of one block in order of their ids, with the hashes of their windows."""

    def __init__(self, table: pa.Table, window: int):
        self.table = table.sort_by("doc_id")
        self.words = split_words(self.table["text"])
        self.ids = self.table["doc_id"].fill_null(NO_ID).to_numpy()
        self.window = window
        self.at = np.flatnonzero(whole_windows(self.words.doc, window))
        self.doc = self.ids[self.words.doc[self.at]] if len(self.at) else np.zeros(0, np.int64)

    def hashes(self) -> np.ndarray:
        return window_hashes(self.words.hashes, self.window)[self.at]

    def anchors(self, short: int) -> np.ndarray:
        return _anchors(self.words.hashes, short, self.window)[self.at]


def _keys(table: pa.Table, name: str = "keys") -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in table[name].to_pylist()]


def _all_keys(table: pa.Table) -> np.ndarray:
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *_keys(table)]))


def _deal(block: int, blocks: int, keys: np.ndarray, more: np.ndarray) -> pa.Table:
    """Sorted keys cut into one row for each bucket of the hash space, with a value for each key."""
    edges = np.array([(i << 64) // blocks for i in range(1, blocks)], np.uint64)
    cuts = np.concatenate(([0], np.searchsorted(keys, edges), [len(keys)]))
    full = np.flatnonzero(np.diff(cuts))
    return pa.table(
        {
            "bucket": pa.array(full, pa.int32()),
            "block": pa.array(np.full(len(full), block), pa.int32()),
            "keys": pa.array([keys[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary()),
            "more": pa.array([more[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary()),
        }
    )


_DEALT = "bucket int, block int, keys binary, more binary"
_ANSWERS = "block int, keys binary"


def _answer(table: pa.Table, chosen) -> pa.Table:
    """Rows for the blocks that sent ``table``: those of their keys that ``chosen`` marks."""
    keys = _keys(table)
    sizes = np.cumsum([0, *map(len, keys)])
    flat = np.concatenate(keys)
    order = np.argsort(flat, kind="stable")
    new = np.concatenate(([True], flat[order][1:] != flat[order][:-1]))
    group = np.empty(len(flat), np.int64)
    group[order] = np.cumsum(new) - 1
    marked = chosen(group, int(new.sum()))
    out = [flat[a:b][marked[a:b]] for a, b in zip(sizes, sizes[1:], strict=False)]
    some = [i for i, x in enumerate(out) if len(x)]
    return pa.table({"block": table["block"].take(pa.array(some, pa.int64())), "keys": pa.array([out[i].tobytes() for i in some], pa.binary())})


def _shared(table: pa.Table) -> pa.Table:
    """Short windows that stand in more than one document."""
    many = np.concatenate([np.frombuffer(x, bool) for x in table["more"].to_pylist()])

    def chosen(group: np.ndarray, n: int) -> np.ndarray:
        return (np.bincount(group, 1 + many, n) > 1)[group]

    return _answer(table, chosen)


def _held_earlier(table: pa.Table) -> pa.Table:
    """Full windows that a document outside the block, with a smaller id, has too."""
    holder = np.concatenate([np.frombuffer(x, np.int64) for x in table["more"].to_pylist()])

    def chosen(group: np.ndarray, n: int) -> np.ndarray:
        first = np.full(n, NO_ID)
        np.minimum.at(first, group, holder)
        return first[group] < holder

    return _answer(table, chosen)


def _at_level(look_up, level: int):
    return lambda key, table, answers: look_up(level, key, table, answers)


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that a document with a smaller id has too.

    ``docs`` has a ``doc_id`` and a ``text``; other columns are left out. Returns doc_id, text (the
    kept words joined by one space), n_words and n_removed, one row for each input row. Words are
    runs of non-blank characters, compared as they are. A null text counts as empty; rows with
    the same id don't remove each other's words; a null id counts as the largest.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, total // BLOCK_BYTES)
    parted = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")).groupBy("block")
    levels = level_lengths(window)

    def candidates(block: _Block, answers: pa.Table | None, level: int) -> np.ndarray:
        """Which windows are still in question at a level: those whose shorter windows all repeat."""
        if answers is None:
            return np.ones(len(block.at), bool)
        return contains(_all_keys(answers), block.anchors(levels[level - 1]))

    def look_up(level: int, key: tuple, table: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        """What a block asks the corpus at a level: its windows in question, each once."""
        if not len(table):
            return _deal(0, blocks, np.zeros(0, np.uint64), np.zeros(0, np.int64))
        block = _Block(table, window)
        left = candidates(block, answers, level)
        last = level == len(levels) - 1
        keys, doc = (block.hashes() if last else block.anchors(levels[level]))[left], block.doc[left]
        found, first, group = np.unique(keys, return_index=True, return_inverse=True)
        more = doc[first]
        if not last:
            more = np.zeros(len(found), bool)
            more[group[doc != doc[first][group]]] = True
        return _deal(key[0].as_py(), blocks, found, more)

    sent = parted.applyInArrow(lambda key, table: look_up(0, key, table), _DEALT)
    for level in range(1, len(levels)):
        answers = sent.groupBy("bucket").applyInArrow(_shared, _ANSWERS)
        sent = parted.cogroup(answers.groupBy("block")).applyInArrow(
            _at_level(look_up, level), _DEALT
        )
    answers = sent.groupBy("bucket").applyInArrow(_held_earlier, _ANSWERS)

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, window)
        hashes = block.hashes()
        hit = contains(_all_keys(answers), hashes)
        _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
        hit |= block.doc > block.doc[first][group]
        change = np.zeros(len(block.words.doc) + 1, np.int64)
        np.add.at(change, block.at[hit], 1)
        np.add.at(change, block.at[hit] + window, -1)
        kept = np.cumsum(change[:-1]) == 0
        out, offsets = [], block.words.offsets
        for i, text in enumerate(block.table["text"]):
            mask = kept[offsets[i] : offsets[i + 1]]
            words = text.as_py().split()
            out.append(b" ".join(words if mask.all() else [w for w, k in zip(words, mask, strict=True) if k]))
        n_words = np.diff(offsets)
        n_kept = np.diff(np.concatenate(([0], np.cumsum(kept)))[offsets])
        return pa.table(
            {
                "doc_id": block.table["doc_id"],
                "text": pa.array(out, pa.binary()).cast(pa.string()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_words - n_kept, pa.int64()),
            }
        )

    return parted.cogroup(answers.groupBy("block")).applyInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
