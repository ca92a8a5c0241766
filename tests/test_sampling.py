"""Balancing, splitting and folds: reproducible, complete, within their error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from bugsight.operators import cleaning
from bugsight.plans.reports import cleaned_metrics
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def cleaned(spark):
    return cleaned_metrics(spark, tables_dir("sf0.01")).cache()


def test_balance_keeps_minority_and_matches_on_average(cleaned):
    result = cleaning.balance_classes(cleaned, "n_bugs", "record_id", seed=13)
    rows = result.rows
    known = cleaned.filter(F.col("n_bugs").isNotNull())
    clean = known.filter("n_bugs = 0").count()
    buggy = known.filter("n_bugs != 0").count()
    m, big = min(clean, buggy), max(clean, buggy)
    kept_buggy = rows.filter("n_bugs != 0").count()
    kept_clean = rows.filter("n_bugs = 0").count()
    assert kept_buggy == buggy
    assert abs(kept_clean - m) <= 4 * math.sqrt(m * (1 - m / big)) + 1
    again = cleaning.balance_classes(cleaned.repartition(5), "n_bugs", "record_id", seed=13).rows
    assert sorted(r[0] for r in rows.select("record_id").collect()) == \
        sorted(r[0] for r in again.select("record_id").collect())
    report = result.report.first()
    assert report["buggy_after"] == buggy and report["clean_before"] == clean


def test_balance_rejects_an_empty_class(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, None)], "record_id long, n_bugs long")
    with pytest.raises(cleaning.EmptyClassError):
        cleaning.balance_classes(df)
