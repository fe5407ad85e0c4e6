"""Runs and collapsed texts against a scan of every lag, on made-up words."""

from __future__ import annotations

import random

from facetlake.llm.periodic_runs import collapse_runs


def _every_run(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if equal:
                continue
            length = at + period - start
            if at > start and length >= max(6, 4 * period):
                stretch = words[start : start + length]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                    found.append((start, length, period))
            start = at + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _texts() -> list[str | None]:
    rng = random.Random(11)
    texts = []
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(6)):
            unit = rng.choices("abc", k=rng.randrange(1, 9))
            words += (unit * 8)[: rng.randrange(50)] + rng.choices("abcdefg", k=rng.randrange(4))
        texts.append(rng.choice(["", " ", "\n\t"]) + rng.choice([" ", " \n", "\v"]).join(words))
    rows = [" ".join(f"w{i % 900}" for i in range(5000)), "a " * 3000, "é ü " * 9, "a a " * 6]
    return [*texts, *rows, rows[0], None, "", " \n ", "y" * 50_000]


def test_runs_and_texts_left(spark):
    texts = _texts()
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(None, "b " * 6, "other"), (3, texts[3], "other")]
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[None]["runs"] == [(0, 6, 1)] and by_id[None]["text"] == "b"
    total = 0
    for i, text in enumerate(texts):
        words = (text or "").replace(" ", "_").split()
        runs = _every_run(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(r) for r in by_id[i]["runs"]] == runs
        assert by_id[i]["text"].replace(" ", "_") == " ".join(w for at, w in enumerate(words) if at not in gone)
        total += len(runs)
    assert total > 300


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
