"""Exact token counts of every prefix under a byte-level BPE vocabulary.

The text is cut into the tokenizer's own pieces, and within a piece a dynamic programme over its
bytes finds, for each prefix, the last token of the prefix's encoding: a token ``t`` ends the
encoding exactly if the tokenizer keeps the pair (token before it, ``t``) apart. A prefix's
count is then one more than that of the shorter prefix before ``t``. Prefixes recur in other pieces, so
a worker works each out once and looks it up afterwards.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE vocabularies of this family.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Prefixes, and pieces, that a worker remembers at most; longer ones than LONG are worked out anew.
REMEMBERED, LONG = 1 << 20, 64


def _printable_bytes() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class PrefixCounter(dict):
    """Token counts of prefixes, for one vocabulary file; as a dictionary, of whole pieces."""

    def __init__(self, vocabulary: str):
        super().__init__()
        tokenizer = Tokenizer.from_file(vocabulary)
        self.encode = tokenizer.model.tokenize
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.tokens = {t for t in tokenizer.get_vocab(with_added_tokens=False) if len(self.encode(t)) == 1}
        self.longest = max(map(len, self.tokens))
        self.bytes = dict(enumerate(_printable_bytes()))
        self.split = regex.compile(PIECES).findall
        self.apart: dict[tuple[str, str], bool] = {}
        self.ends: dict[str, tuple[int, str]] = {}

    def _shown(self, piece: str) -> str:
        return piece.encode().decode("latin-1").translate(self.bytes)

    def _keeps_apart(self, before: str, token: str) -> bool:
        found = self.apart.get((before, token))
        if found is None:
            found = [t.value for t in self.encode(before + token)] == [before, token]
            if len(self.apart) < REMEMBERED:
                self.apart[before, token] = found
        return found

    def _counts(self, text: str) -> list[tuple[int, str]]:
        """For each prefix of a piece in vocabulary characters: its number of tokens and its last one."""
        ends, tokens, apart, table = self.ends, self.tokens, self.apart, [(0, "")]
        known = len(text) <= LONG
        for end in range(1, len(text) + 1):
            found = ends.get(text[:end]) if known else None
            if found is None:
                for start in range(max(0, end - self.longest), end):
                    token = text[start:end]
                    if token in tokens and (not start or apart.get((table[start][1], token)) or self._keeps_apart(table[start][1], token)):
                        found = table[start][0] + 1, token
                        break
                if known:
                    ends[text[:end]] = found
            table.append(found)
        return table

    def __missing__(self, piece: str) -> int:
        text = self._shown(piece)
        found = self.ends.get(text) or self._counts(text)[-1]
        if len(piece) <= LONG:
            self[piece] = found[0]
        return found[0]

    def _forget(self) -> None:
        for table in (self, self.ends):
            if len(table) > REMEMBERED:
                table.clear()

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of the text, and characters of its longest prefix that takes ``budget`` tokens or fewer.

        Each special string in the text is one token.
        """
        self._forget()
        special = self.special.findall(text)
        pieces, counts = [], []
        for i, part in enumerate(self.special.split(text)):
            if i:
                pieces.append(special[i - 1])
                counts.append(1)
            found = self.split(part)
            pieces += found
            counts += map(self.__getitem__, found)
        total = sum(counts)
        if total <= budget:
            return total, len(text)
        up_to = list(accumulate(counts))
        at = bisect_right(up_to, budget)
        fits, left = sum(map(len, pieces[:at])), budget - (up_to[at - 1] if at else 0)
        if counts[at] > 1:
            table = self._counts(self._shown(pieces[at]))
            sizes = accumulate(len(c.encode()) for c in pieces[at])
            fits += max((n for n, size in enumerate(sizes, 1) if table[size][0] <= left), default=0)
        return total, fits


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> PrefixCounter:
    """The worker's counter, kept from task to task with what it remembers."""
    return PrefixCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, budget: int = 1024) -> DataFrame:
    """Sizes of every whole text under the vocabulary file (a path that all workers can open).

    Returns doc_id, n_bytes (UTF-8), n_tokens, and fitting_chars, the length of the longest prefix
    that stays within ``budget`` tokens; a null text counts as empty. No begin, end or other
    tokens are added; special strings inside a text are one token each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            sizes, tokens, fitting = [], [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                sizes.append(len(text.encode()))
                total, fits = counter.measure(text, budget)
                tokens.append(total)
                fitting.append(fits)
            columns = [batch["doc_id"], *(pa.array(x, pa.int64()) for x in (sizes, tokens, fitting))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "fitting_chars"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, fitting_chars long")
