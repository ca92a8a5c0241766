"""Export-line parsing against Python's csv module on every line of the test tables."""

from __future__ import annotations

import csv
import re

import pandas as pd
import pytest

from bugsight.sources import export_csv as ec
from tests.conftest import tables_dir

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def plain_parse(line_no: int, line: str):
    """(status, values) for one line, written without Spark."""
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 0:
        text = text.lstrip("﻿")
    if line_no == 0 or text == ec.EXPORT_HEADER or text == "":
        return "skipped", None
    if '"' in text:
        fields = next(csv.reader([text], quotechar='"', doublequote=True, strict=True))
    else:
        fields = text.split(",")
    if len(fields) != len(ec.EXPORT_COLUMNS) or fields[0] == "" or fields[1] == "":
        return "invalid", None
    out = []
    for value, (_, _, kind) in zip(fields, ec.EXPORT_COLUMNS):
        missing = value == "" or value in ec.MISSING_TOKENS
        if missing:
            out.append(None)
        elif kind == "string":
            out.append(value)
        elif kind == "bigint":
            if not INT.match(value):
                return "invalid", None
            out.append(int(value))
        else:
            if not DEC.match(value):
                return "invalid", None
            out.append(float(value))
    return "valid", out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_python_csv(spark, scale):
    lines = spark.read.parquet(f"{tables_dir(scale)}/metric_export_lines.parquet")
    got = ec.classify_lines(ec.distinct_lines(lines)).toPandas()
    src = pd.read_parquet(f"{tables_dir(scale)}/metric_export_lines.parquet").drop_duplicates(["file_name", "line_no"])
    want = {}
    for f, n, line in src[["file_name", "line_no", "line"]].itertuples(index=False):
        want[(f, n)] = plain_parse(n, line)
    assert len(got) == len(want)
    names = [name for _, name, _ in ec.EXPORT_COLUMNS]
    for row in got.itertuples(index=False):
        status, values = want[(row.file_name, row.line_no)]
        assert row.status == status, (row.file_name, row.line_no, row.line, row.reason)
        if status == "valid":
            mine = [None if pd.isna(getattr(row, c)) else getattr(row, c) for c in names]
            assert mine == values


def test_hand_written_lines(spark):
    # made-up export lines: quoted comma, doubled quote, missing tokens, bad number, short line
    ok = 'p,h,"a,b","q""r",1,2,3,4,NA,0.5,,nan,0,0,1'
    rows = [("f", 0, "﻿" + ec.EXPORT_HEADER), ("f", 1, ok), ("f", 2, ok.replace(",1,2,", ",x,2,")),
            ("f", 3, "p,h,a"), ("f", 4, ""), ("f", 5, ec.EXPORT_HEADER + "\r"), ("f", 6, ok + "\r")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r["line_no"]: r for r in ec.classify_lines(df).collect()}
    assert [got[i]["status"] for i in range(7)] == ["skipped", "valid", "invalid", "invalid", "skipped",
                                                   "skipped", "valid"]
    r = got[1]
    assert (r["long_name"], r["parent"], r["loc"], r["numpar"], r["cd"], r["hvol"], r["mi"]) == \
        ("a,b", 'q"r', 1, None, 0.5, None, None)
    assert got[2]["reason"] == "bad_loc" and got[3]["reason"].startswith("field_count")
