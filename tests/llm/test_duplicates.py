"""Repeated passages, SimHash groups and near vectors against brute force, odd rows included."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from facetlake.llm.components import connected_components
from facetlake.llm.pivot_index import candidates, near_vectors, nearest_pivots, spread_pivots
from facetlake.llm.repeated_passages import level_lengths, remove_repeated_passages
from facetlake.llm.simhash import simhash_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Made-up word salad with copies, shared passages, blanks of all kinds and long texts."""
    rng = random.Random(5)
    salad = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    shared = salad(30)
    texts = [" ".join(salad(rng.randrange(60)) + shared[: rng.randrange(31)] + salad(rng.randrange(20))) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4].upper(), texts[5].replace(" ", "\n\t "), " ".join(salad(9000)), "x " * 500, "y" * 50_000]
    return [*texts, None, "", " \n ", " one word", "é" * 40, "a b"]


def _groups(ids: list, linked) -> dict:
    found = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and linked(a, b) and found[a] != found[b]:
                low, high = sorted((found[a], found[b]))
                found = {k: low if v == high else v for k, v in found.items()}
    return found


def _table(spark, texts):
    rows = [(i * 3, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string, block string")


def test_levels_at_most_double():
    for window in (1, 8, 13, 50, 100):
        levels = level_lengths(window)
        assert levels[-1] == window and all(a < b <= 2 * a for a, b in zip(levels, levels[1:], strict=False))


def test_repeated_passages(spark):
    texts = _texts()
    words, first, expected = [WORD.findall(t or "") for t in texts], {}, {}
    for i, w in enumerate(words):
        for at in range(len(w) - 12):
            first.setdefault(tuple(w[at : at + 13]), i)
    for i, w in enumerate(words):
        gone = {p for at in range(len(w) - 12) if first[tuple(w[at : at + 13])] < i for p in range(at, at + 13)}
        expected[i * 3] = (" ".join(x for p, x in enumerate(w) if p not in gone), len(w), len(gone))
    got = remove_repeated_passages(_table(spark, texts), 13).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected
    assert sum(e[2] for e in expected.values()) > 100


def test_simhash_groups(spark):
    def fingerprint(text: str) -> int:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i * 3: fingerprint(t or "") for i, t in enumerate(_texts())}
    groups = _groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash_groups(_table(spark, _texts())).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in got} == {i: (prints[i], groups[i]) for i in prints}


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    rows = [(centres[i % 12] + rng.normal(scale=0.08 * (i % 5), size=16)).tolist() for i in range(240)]
    rows += [rows[0], rows[0], None, [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [1.0] * 3, []]
    unit = {i: np.array(r) / np.linalg.norm(r) for i, r in enumerate(rows[:242])}
    linked = lambda a, b: a in unit and b in unit and unit[a] @ unit[b] >= 0.9
    groups = _groups(list(range(len(rows))), linked)
    got = {r[0]: tuple(r[1:]) for r in near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")).collect()}
    links = {a: sum(linked(a, b) for b in unit if b != a) for a in range(len(rows))}
    assert len(got) == len(rows)
    assert all(got[a][0] <= n for a, n in links.items())
    assert sum(n for n, *_ in got.values()) >= 0.95 * sum(links.values())
    assert np.mean([got[a][1] == g for a, g in groups.items()]) > 0.95
    assert all(kept == (group == a) for a, (_, group, kept) in got.items())


def test_near_vectors_in_a_crowded_group(spark):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(6000, 64)) / 8
    rows[:2000] = 0.25 * rows[:2000] + np.eye(64)[0]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = near_vectors(spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>"))
    found = np.array([r["n_links"] for r in got.orderBy("vec_id").collect()])
    assert (found <= links).all() and links[:2000].min() > 1000
    assert found.sum() >= 0.99 * links.sum()


def test_few_unrelated_vectors_are_compared():
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = unit(rng.normal(size=(2000, 64)))
    aside = rng.normal(size=rows.shape)
    aside = unit(aside - (aside * rows).sum(axis=1, keepdims=True) * rows)
    near = 0.901 * rows + np.sqrt(1 - 0.901**2) * aside
    pivots = np.array(spread_pivots(unit(rng.normal(size=(4096, 64))), 512))
    ours, theirs = (nearest_pivots(x, pivots, 12) for x in (rows, near))
    met = sum(candidates(ours, theirs, p) & np.logical_and.outer((ours[:, :6] == p).any(axis=1), (theirs[:, :6] == p).any(axis=1)) for p in range(512))
    assert met.max() == 1  # no pair is compared twice
    assert np.diag(met).mean() > 0.98 and met.mean() < 0.01


def test_near_vectors_of_several_lengths(spark):
    rows = [[1.0, 2.0, 3.0]] * 3 + [[1.0, 2.0]] * 2 + [[2.0, 4.1], [3.0, -1.0], [5.0]]
    got = near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert [(r["n_links"], r["component_id"]) for r in got] == [(2, 0)] * 3 + [(2, 3)] * 3 + [(0, 6), (0, 7)]


def test_near_vectors_that_repeat_an_id_or_have_none(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (None, [1.0, 0.0]), (None, None), (3, [0.0, 1.0]), (3, [0.0, 1.0])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    expected = [(1, 1, 1, True)] * 2 + [(2, 1, 1, False)] + [(3, 0, 3, True)] * 2 + [(None, 0, None, None)] * 2
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_long_chains_are_one_component(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 100L, 101L"))
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("run", [remove_repeated_passages, simhash_groups])
def test_no_documents(spark, run):
    assert run(_table(spark, ["a"]).where("doc_id < 0")).count() == 0
