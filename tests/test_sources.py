"""CSV scan with missing-value tokens and one-pass type inference."""

from __future__ import annotations

import tempfile

from bugsight.operators.profiling import drop_zero_columns
from bugsight.sources.tables import csv_scan


def test_csv_scan_nulls_tokens_and_types(spark):
    folder = tempfile.mkdtemp(prefix="bugsight-csv-")
    # made-up rows: a blank, an NA token and a quoted field with a doubled quote
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        fh.write('k,a,b,c\nx,1,1.5,7\n,,NA,8\n"q""r",3,2.5,9\n')
    df = csv_scan(spark, folder)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "bigint", "double", "bigint"]
    rows = df.collect()
    assert tuple(rows[1]) == (None, None, None, 8)
    assert rows[2]["k"] == 'q"r'


def test_drop_zero_columns_keeps_requested(spark):
    df = spark.createDataFrame([(1, 0, 0.0, 0), (2, 0, -0.0, None)], "id long, z long, d double, n long")
    assert drop_zero_columns(df).columns == ["id", "n"]
    assert drop_zero_columns(df, keep=("z",)).columns == ["id", "z", "n"]
