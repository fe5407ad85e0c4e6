"""Neighbouring words, forms and roots against a comparison of all words, on made-up spellings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from facetlake.llm.spelling import group_spellings, one_edit_neighbours


def _without_one(word: str) -> set[str]:
    return {word[:i] + word[i + 1 :] for i in range(len(word))}


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and short in _without_one(long)


def _counts() -> dict[str, int]:
    rng = random.Random(7)
    words = {"".join(rng.choices("abé", k=rng.randrange(5, 9))) for _ in range(500)}
    words |= {"colour", "color", "colouur", "xcolour", "colou", "aaaaa", "aaaaaa", "aaaaaaa", "y" * 3000, "y" * 3001, "y" * 2999 + "x", "z" * 400}
    return {w: rng.choice([3, 3, 4, 6, 8, 12, 16, 40, 100]) for w in sorted(words)}


def test_neighbours(spark):
    counts = _counts()
    got = one_edit_neighbours(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    expected = {(a, b) for a in counts for b in counts if abs(len(a) - len(b)) < 2 and _near(a, b)}
    assert len(got) == len(expected) > 500
    assert {(r["word"], r["near"]) for r in got} == expected
    assert all((r["n"], r["near_n"]) == (counts[r["word"]], counts[r["near"]]) for r in got)


def test_forms_and_roots(spark):
    counts = {w: n for w, n in _counts().items() if len(w) < 100}
    texts = [f"{w.upper() if w.isascii() else w}, " * n for w, n in counts.items()] + ["rarer rarer", "abcd " * 9, None, "", "123 -"]
    got = {r["word"]: r for r in group_spellings(spark.createDataFrame([(t, "x") for t in texts], "text string, word string")).collect()}
    assert Counter({w: r["n"] for w, r in got.items()}) == counts
    forms = {}
    for word, n in counts.items():
        near = [v for v in counts if abs(len(v) - len(word)) < 2 and _near(word, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        assert (got[word]["n_near"], got[word]["form"], got[word]["form_n"]) == (len(near), forms[word], counts.get(forms[word]))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word]["root"] == root
    assert len({r["root"] for r in got.values()}) < len(got)


@pytest.mark.parametrize("text", [None, "", "short words only"])
def test_no_words(spark, text):
    assert group_spellings(spark.createDataFrame([(text,)], "text string")).collect() == []
