"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from facetlake.functions import (
    blank_to_null,
    fill_default,
    json_field,
    json_list_names,
    like_pattern,
    nan_to_null,
    parse_date_lenient,
    parse_date_strict,
    remap_exact,
    year_text,
)


def test_lenient_dates(spark):
    texts = ["2019-02-28", "", "TBA", "2018/04/12", "2021-13-01", "0000-00-00", "2019-02-30", " 2019-01-01",
             "19-01-01", "2030-12-31", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_lenient("t")).collect()]
    assert got == [dt.date(2019, 2, 28), None, None, None, None, None, None, None, None, dt.date(2030, 12, 31), None]


def test_strict_dates_fail_the_job(spark):
    ok = spark.createDataFrame([("2020-02-29",), (None,)], "t string").select(parse_date_strict("t")).collect()
    assert [r[0] for r in ok] == [dt.date(2020, 2, 29), None]
    for bad in ("", "2019-02-30"):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "t string").select(parse_date_strict("t")).collect()


def test_blank_to_null_is_idempotent_and_exact(spark):
    values = ["", " ", "   ", "\t", " ", "　", " padded ", "Teen", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = [r[0] for r in df.select(blank_to_null("v").alias("v")).collect()]
    assert once == [None, None, None, "\t", " ", "　", " padded ", "Teen", None]
    twice = [r[0] for r in df.select(blank_to_null(blank_to_null("v")).alias("v")).collect()]
    assert twice == once


def test_nan_to_null_keeps_zero(spark):
    df = spark.createDataFrame([(float("nan"),), (0.0,), (None,), (3.5,)], "r double")
    got = [r[0] for r in df.select(nan_to_null("r")).collect()]
    assert got == [None, 0.0, None, 3.5]
    assert df.select(nan_to_null("r").alias("r")).where(F.col("r") > 0).count() == 1


def test_alias_and_default_are_exact(spark):
    df = spark.createDataFrame([("PC",), ("pc",), ("PC ",), ("Windows",), (None,)], "p string")
    got = [r[0] for r in df.select(remap_exact("p", {"PC": "Windows"})).collect()]
    assert got == ["Windows", "pc", "PC ", "Windows", None]
    m = spark.createDataFrame([(None,), ("",), ("  ",), ("Not Rated",), ("teen",), ("Mature ",)], "m string")
    got = [r[0] for r in m.select(fill_default("m", "Everyone", ("Not Rated",))).collect()]
    assert got == ["Everyone", "Everyone", "Everyone", "Everyone", "teen", "Mature "]


def test_json_lists_and_fields(spark):
    # Made-up list texts, including a truncated one and non-array JSON.
    rows = ['[{"name": "A"}, {"name": null}, {"other": 1}]', "[]", '{"name": "A"}', '[{"name": "A"}, {"na',
            "[1, 2]", None]
    df = spark.createDataFrame([(r,) for r in rows], "g string")
    got = [r[0] for r in df.select(json_list_names("g", ("name",))).collect()]
    assert got == [["A", None, None], [], None, None, [None, None], None]
    objs = spark.createDataFrame([('{"name": "Teen"}',), ('[{"name": "Teen"}]',), ('{"name": null}',), ("{",)], "e string")
    assert [r[0] for r in objs.select(json_field("e", ("name",))).collect()] == ["Teen", None, None, None]


def test_json_members_of_other_kinds(spark):
    # Made-up lists whose elements or members are not what the path expects.
    rows = ['[{"p": {"name": 1.50}}, {"p": {"name": ["a", 1]}}, {"p": [{"name": "A"}]}, {"p": "A"}, null, {"p": {"name": true}}]',
            '[[{"p": {"name": "A"}}]]', '[{"p": {"name": "A"}}], []', '[{"p": {"name": "A", "NAME": "B"}}]']
    df = spark.createDataFrame([(r,) for r in rows], "g string")
    got = [r[0] for r in df.select(json_list_names("g", ("p", "name"))).collect()]
    assert got == [["1.5", '["a",1]', None, None, None, "true"], [None], None, ["A"]]


@pytest.mark.parametrize(
    "pattern,expected",
    [
        ("%", ["Action", "Act", "a_b", "a\\b", "100%", "", "Ação"]),
        ("Act%", ["Action", "Act"]),
        ("_ction", ["Action"]),
        ("a\\b", ["a\\b"]),
        ("a_b", ["a_b", "a\\b"]),
        ("100%", ["100%"]),
        ("A_ão", ["Ação"]),
        ("action", []),
        (None, []),
    ],
)
def test_like_patterns(spark, pattern, expected):
    values = ["Action", "Act", "a_b", "a\\b", "100%", "", "Ação", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.where(like_pattern("v", pattern)).collect()]
    assert got == expected


def test_year_text(spark):
    df = spark.createDataFrame([(dt.date(2019, 5, 1),), (None,)], "d date")
    assert [r[0] for r in df.select(year_text("d")).collect()] == ["2019", "%"]


def test_ratings_are_rounded_once(spark):
    from facetlake.operators.panels import rating_bucket

    rows = spark.createDataFrame([(r,) for r in (3.246, 3.25, 3.249999, 0.01, 4.75, 5.0)], "rating double")
    assert [float(r[0]) for r in rows.select(rating_bucket()).collect()] == [3.0, 3.5, 3.0, 0.0, 5.0, 5.0]
