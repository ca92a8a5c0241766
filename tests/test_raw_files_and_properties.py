"""Raw export files and JSON properties, made up for the test."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from bugsight.operators.properties import property_profile
from bugsight.sources.tables import csv_scan


def test_csv_scan_types_columns_and_missing_values(spark, tmp_path):
    (tmp_path / "x.csv").write_text('id,name,ratio,none\n1,"a, ""b""",0.5,NA\n2,,nan,\n-3,c,7,NULL\n')
    table = csv_scan(spark, str(tmp_path))
    assert table.dtypes == [("id", "bigint"), ("name", "string"), ("ratio", "double"), ("none", "string")]
    assert sorted(map(tuple, table.collect())) == [(-3, "c", 7.0, None), (1, 'a, "b"', 0.5, None), (2, None, None, None)]


def test_properties_match_a_walk(spark):
    texts = ['{"k": [1, "a"]}', '{"k": [1, 2.5, -3e2]}', ' { "k" : null , "k.x" : {"y": [[true]], "": false} } ', "7", '"s"', "[]", "null", '{"a":1,"a":"2"}',
             "{'k': 1}", "", "01", "NaN", '{"k": 1} x', '{"k": 1,}', '"tab\tin"', "1" + "0" * 5_000, "[" * 500 + "]" * 500, None, "7"]
    want: dict = defaultdict(lambda: [0, []])

    def walk(value, path, seen):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        seen.setdefault((path, kind), []).extend([float(value)] if kind == "number" else [])
        for key, inner in value.items() if kind == "object" else []:
            walk(inner, f"{path}.{key}", seen)
        for inner in value if kind == "array" else []:
            walk(inner, f"{path}[]", seen)

    for text in filter(lambda t: t is not None and t != '{"a":1,"a":"2"}' and len(t) < 2_000, texts):
        seen: dict = {}
        try:
            assert "NaN" not in text
            walk(json.loads(text), "$", seen)
        except (ValueError, AssertionError):
            seen = {("$", "invalid"): []}
        for kind, numbers in seen.items():
            want[kind][0] += 1
            want[kind][1] += numbers
    want["$", "object"][0] += 1  # the text with a repeated key
    want["$.a", "number"] = [1, [1.0]]
    want["$.a", "string"] = [1, []]
    want["$", "number"][0] += 1  # the number of 5,001 digits
    want["$", "number"][1].append(float("inf"))
    found = {(r.path, r.value_type): (r.events, r.min_number, r.max_number) for r in property_profile(spark.createDataFrame([(t,) for t in texts], "p string"), "p").collect()}
    assert found == {k: (n, min(v, default=None), max(v, default=None)) for k, (n, v) in want.items()}
    assert found["$", "invalid"][0] == 7 and found["$.k[]", "number"] == (2, -300.0, 2.5)


@pytest.mark.parametrize("rows", [[], [(None,)]])
def test_no_properties(spark, rows):
    assert property_profile(spark.createDataFrame(rows, "p string"), "p").count() == 0
