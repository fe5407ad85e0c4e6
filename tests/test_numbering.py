"""Dense numbering across range partitions equals a plain sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from facetlake.operators.numbering import number_rows


def test_numbering_matches_sorted_order(spark):
    rng = random.Random(11)
    rows = [(rng.choice("abc"), rng.randint(0, 50), f"v{rng.randint(0, 10**9):09d}") for _ in range(5000)]
    rows = list({(g, n, v) for g, n, v in rows})
    df = spark.createDataFrame(rows, "g string, n int, v string").repartition(7)
    got = number_rows(df, [F.col("n").desc(), F.col("v").asc()], group=["g"], name="rk").collect()
    expected = {}
    for g in "abc":
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({r: i + 1 for i, r in enumerate(ordered)})
    assert len(got) == len(rows)
    assert all(expected[(r["g"], r["n"], r["v"])] == r["rk"] for r in got)


def test_numbering_without_groups_is_dense(spark):
    names = [f"name-{i:05d}" for i in range(3000)]
    df = spark.createDataFrame([(n,) for n in reversed(names)], "name string")
    got = sorted((r["rk"], r["name"]) for r in number_rows(df, [F.col("name").asc()], name="rk").collect())
    assert got == [(i + 1, n) for i, n in enumerate(names)]
