"""Passages that repeat one unit of words over and over, found by frequency splitting and lag scans.

A run has every word of its unit at least four times, so a word that is rarer than that within
its segment can't belong to a run there: it splits the segment, the pieces are counted anew, and so
on until nothing splits. Most text falls away in two or three rounds. What survives is compared
with itself at the lags its own windows suggest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetlake.llm.words import Words, split_words, window_hashes

#: A run's least number of words, and of repeats of its unit.
LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Bytes of text handled together; a longer text is handled alone.
GROUP_BYTES = 8 << 20
_SEGMENT_BASE = np.uint64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def surviving_segments(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """(start, end) of the longest stretches within a document whose words each occur often enough inside them."""
    at, segment, stable = np.arange(len(hashes)), doc.astype(np.int64), [np.zeros((0, 2), np.int64)]
    while len(at):
        # Words counted by segment; keys that collide could only keep a segment for the scan.
        _, which, counts = np.unique(hashes[at] + segment.astype(np.uint64) * _SEGMENT_BASE, return_inverse=True, return_counts=True)
        often = counts[which] >= LEAST_REPEATS
        splits = np.zeros(int(segment[-1]) + 1, bool)
        splits[segment[~often]] = True
        at, old = at[often], segment[often]
        if not len(at):
            break
        first = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(old) != 0)))
        begin = np.flatnonzero(first)
        size = np.diff(np.append(begin, len(at)))
        enough, again = size >= LEAST_WORDS, splits[old[begin]]
        done = enough & ~again
        stable.append(np.stack([at[begin[done]], at[begin[done]] + size[done]], axis=1))
        live = np.repeat(enough & again, size)
        segment = (np.cumsum(first) - 1)[live]
        at = at[live]
    return np.concatenate(stable)


def _agreeing(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which each word equals the one ``lag`` words on."""
    end, step, last = at, 64, len(words) - lag
    while end < last:
        part = words[end : min(end + step, last)] != words[end + lag : min(end + step, last) + lag]
        if part.any():
            end += int(part.argmax())
            break
        end, step = end + len(part), 2 * step
    start, step = at, 64
    while start > 0:
        low = max(0, start - step)
        part = words[low:start] != words[low + lag : start + lag]
        if part.any():
            start -= int(part[::-1].argmax())
            break
        start, step = low, 2 * step
    return start, end


def lag_scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, in order.

    Lags are taken in octaves. For those from n to 2n - 1, a run holds a window of 2n words that
    starts at a multiple of n and comes again one period later. Of a window's returns within the
    octave only the first can be a run's smallest period, so an octave costs one comparison a word.
    """
    found: dict[tuple[int, int], int] = {}
    octave = 1
    while LEAST_REPEATS * octave <= len(words):
        windows = window_hashes(words, 2 * octave)
        lags = np.arange(octave, min(2 * octave, len(words) // LEAST_REPEATS + 1))
        starts = np.arange(0, len(windows) - octave, octave)
        after = starts[:, None] + lags
        same = (windows[np.minimum(after, len(windows) - 1)] == windows[starts][:, None]) & (after < len(windows))
        hit = same.any(axis=1)
        starts, first = starts[hit], lags[same[hit].argmax(axis=1)]
        covered = {}
        for at, lag in zip(starts.tolist(), first.tolist(), strict=True):
            if at < covered.get(lag, 0):
                continue
            start, end = _agreeing(words, at, lag)
            covered[lag] = end
            if end + lag - start >= max(LEAST_WORDS, LEAST_REPEATS * lag):
                found.setdefault((start, end + lag), lag)  # a multiple of the period gives the same run later
        octave *= 2
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def _kept_text(words: Words, kept: np.ndarray) -> pa.Array:
    """Each document's kept words joined by one space."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts[kept]] += 1
    inside[words.ends[kept]] -= 1
    inside = np.cumsum(inside, dtype=np.int8).view(bool)
    doc, ends = words.doc[kept], words.ends[kept]
    gaps = ends[:-1][doc[:-1] == doc[1:]]  # a blank follows each word that another one follows
    inside[gaps] = True
    data = np.append(words.data, np.uint8(0))
    data[gaps] = 0x20
    n = len(words.offsets) - 1
    sizes = np.bincount(doc, ends - words.starts[kept] + 1, n).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(np.maximum(sizes - 1, 0)))).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), n, [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])


def _runs_of(texts: pa.Array) -> list[pa.Array]:
    """The runs of each text and the text without their repeats."""
    words = split_words(texts)
    rows, change = [], np.zeros(len(words.doc) + 1, np.int64)
    for begin, end in surviving_segments(words.hashes, words.doc).tolist():
        for start, length, period in lag_scan(words.hashes[begin:end]):
            rows.append((begin + start, length, period))
            change[begin + start + period] += 1
            change[begin + start + length] -= 1
    runs = np.array(sorted((start, period, length) for start, length, period in rows), np.int64).reshape(-1, 3)
    doc = words.doc[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
    offsets = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
    columns = [runs[:, 0] - words.offsets[doc], runs[:, 2], runs[:, 1]]
    listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN_TYPE)))
    return [listed, _kept_text(words, np.cumsum(change[:-1]) == 0)]


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about GROUP_BYTES of text."""
    ends = np.cumsum([0, *(len(x.as_buffer()) if x.is_valid else 0 for x in texts)])
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + GROUP_BYTES, "right")) - 1)
        yield start, end
        start = end


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, and its text with each run cut to a single unit.

    A run is a stretch of consecutive words with smallest period q (words q apart are equal) that holds
    at least four units and six words and can't be extended. Words are runs of non-blank characters,
    compared as they are. ``docs`` has a ``doc_id`` and a ``text``; other columns are left out. Returns
    doc_id, runs (array of start, length and period in words, by start, then period) and text: the
    words left, joined by one space. A word is left out if any run has it after its first unit.
    Every input row gives one row; a null or empty text has no runs and an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _groups(batch["text"]):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *_runs_of(part["text"])], ["doc_id", "runs", "text"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, runs {RUNS}, text string")
