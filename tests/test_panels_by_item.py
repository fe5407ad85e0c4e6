"""Dashboard panels under several filters, worked out item by item in plain Python from the item profile."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product
from math import floor
from statistics import median

import pytest

from facetlake import jobs


@pytest.fixture(scope="module")
def items(spark, sf0001):
    return jobs.item_profile(spark, sf0001).collect()


def _ranked(items, facet: str, n: int) -> set[str]:
    counts = Counter(value for item in items for value in set(item[facet]))
    return set(sorted(counts, key=lambda v: (-counts[v], v))[:n])


def _rounded(values: list[float]) -> float | None:
    hundredths = [round(v * 100) for v in values]
    return int(median(hundredths) + 0.5) / 100 if hundredths else None


@pytest.mark.parametrize("maturity", ["%", "Teen"])
def test_headline_figures_weigh_items_by_their_facet_pairs(spark, sf0001, items, maturity):
    chosen = [i for i in items if maturity in ("%", i["maturity"]) and i["genres"] and i["platforms"]]
    weigh = lambda name: [i[name] for i in chosen if (i[name] or 0) > 0 for _ in range(len(i["genres"]) * len(i["platforms"]))]
    got = jobs.kpis(spark, sf0001, maturity=maturity).first()
    assert got["total_games"] == len(chosen)
    assert got["median_rating"] == pytest.approx(_rounded(weigh("rating")))
    assert got["median_playtime_hrs"] == pytest.approx(median(weigh("playtime")), abs=0.05)
    assert got["total_genres"] == len({g for i in chosen for g in i["genres"]})
    assert got["total_platforms"] == len({p for i in chosen for p in i["platforms"]})


def test_facet_pairs(spark, sf0001, items):
    counts, ratings = Counter(), defaultdict(list)
    for item in items:
        for pair in product(item["genres"], item["platforms"]):
            counts[pair] += 1
            if (item["rating"] or 0) > 0:
                ratings[pair].append(item["rating"])
    axes = _ranked(items, "genres", 10), _ranked(items, "platforms", 8)
    got = {(r["genre_name"], r["platform_name"]): r["game_count"] for r in jobs.facet_matrix(spark, sf0001).collect()}
    assert got == {p: n for p, n in counts.items() if p[0] in axes[0] and p[1] in axes[1]}
    axes = _ranked(items, "genres", 8), _ranked(items, "platforms", 5)
    got = {(r["genre_name"], r["platform_name"]): r["median_rating"] for r in jobs.median_by_facet_pair(spark, sf0001).collect()}
    assert got == {p: pytest.approx(_rounded(v)) for p, v in ratings.items() if p[0] in axes[0] and p[1] in axes[1]}


def test_text_after_a_json_value_makes_it_invalid(spark):
    from facetlake.functions import json_field, json_list_names

    # Deliberately damaged values, made up for the test.
    texts = ['[{"name": "A"}]', '[{"name": "A"}] junk', "[{'name': 'A'}]", "[]", "", None, '{"name": "T"}', '{"name": "T"} junk', "{'name': 'T'}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_list_names("t", "name"), json_field("t", "name")).collect()
    assert [r[0] for r in rows] == [["A"], None, None, [], None, None, None, None, None]
    assert [r[1] for r in rows] == [None] * 6 + ["T", None, None]


def _passing(items, state: dict, skip: str | None = None) -> list:
    """Items that pass every filter but ``skip``; without a pick a filter takes items that have any value."""

    def ok(item, name):
        values = item[f"{name}s"] if name in ("genre", "platform") else [item["year_text" if name == "year" else name]]
        return name == skip or any(v is not None and state.get(name, v) == v for v in values)

    return [i for i in items if all(ok(i, name) for name in ("year", "genre", "platform", "maturity"))]


def _top(items, facet: str) -> list[tuple]:
    counts = Counter(value for item in items for value in set(item[facet]))
    return sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
@pytest.mark.parametrize("picked", [(), ("genre", "maturity"), ("year", "platform")])
def test_panels_of_a_filter_state(spark, request, folder, picked):
    data = request.getfixturevalue(folder)
    items = jobs.item_profile(spark, data).collect()
    common = {
        "genre": _top(items, "genres")[0][0],
        "platform": _top(items, "platforms")[0][0],
        "maturity": Counter(i["maturity"] for i in items).most_common(1)[0][0],
        "year": Counter(i["year_text"] for i in items if i["released"]).most_common(1)[0][0],
    }
    state = {name: common[name] for name in picked}
    ask = lambda job: [tuple(r) for r in job(spark, data, **state).collect()]
    chosen = _passing(items, state)
    rated = [i for i in chosen if (i["rating"] or 0) > 0]
    assert chosen and sorted(ask(jobs.cross_filter)) == sorted((i["item_id"],) for i in chosen)
    assert ask(jobs.top_genres) == _top(_passing(items, state, "genre"), "genres")
    assert ask(jobs.top_platforms) == _top(_passing(items, state, "platform"), "platforms")
    assert ask(jobs.top_stores) == _top(chosen, "stores")
    years = Counter(i["released"].year for i in _passing(items, state, "year") if i["released"])
    assert ask(jobs.items_per_year) == sorted((y, n) for y, n in years.items() if y < 2029)
    buckets = Counter(floor(2 * i["rating"] + 0.5) / 2 for i in rated)
    assert [(float(b), n) for b, n in ask(jobs.rating_histogram)] == sorted(buckets.items())
    points = Counter((round(i["rating"], 2), i["playtime"], i["maturity"]) for i in rated if (i["playtime"] or 0) > 0)
    assert Counter(ask(jobs.metric_scatter)) == points
    best = sorted(rated, key=lambda i: (-i["rating"], i["ratings_count"] is None, -(i["ratings_count"] or 0), i["item_id"]))
    assert [(r[0], r[3], r[5]) for r in ask(jobs.top_items)] == [(i["name"], round(i["rating"], 2), i["ratings_count"]) for i in best[:100]]
    figures = jobs.kpis_unweighted(spark, data, **state).first()
    assert figures["total_games"] == len(chosen) and figures["total_genres"] == len({g for i in chosen for g in i["genres"]})
    assert figures["median_rating"] == pytest.approx(_rounded([i["rating"] for i in rated]))
