"""Confusion metrics, ROC curve and areas on hand-sized cases and brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from bugsight.operators import evaluation as ev

# (label, score) pairs with ties at 0.8 and 0.2; predict 1 when score > 0.5
CASE = [(1, .9), (1, .8), (0, .8), (1, .6), (0, .55), (0, .5), (1, .3), (0, .2), (0, .2), (0, .1)]


def case_frame(spark, pairs, group="g"):
    rows = [(group, float(y), float(s), 1.0 if s > 0.5 else 0.0) for y, s in pairs]
    return spark.createDataFrame(rows, "model_version string, label double, s double, prediction double")


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_hand_case(spark):
    df = case_frame(spark, CASE)
    m = ev.confusion_metrics(df).first()
    assert (m["tn"], m["fp"], m["fn"], m["tp"]) == (4, 2, 1, 3)
    assert m["accuracy"] == pytest.approx(0.7)
    assert m["weighted_recall"] == pytest.approx(0.7)
    assert m["weighted_precision"] == pytest.approx(0.72)
    assert m["weighted_f1"] == pytest.approx(0.703030, abs=1e-6)
    assert ev.exact_auc(df).first()["roc_auc"] == pytest.approx(0.8125)


def test_never_predicted_class_has_zero_precision(spark):
    df = case_frame(spark, CASE).withColumn("prediction", F.lit(0.0))
    assert ev.confusion_metrics(df).first()["weighted_precision"] == pytest.approx(0.36)


def test_curve_area_equals_exact_auc_and_brute_force(spark):
    rng = random.Random(7)
    pairs = [(rng.random() < 0.3, round(rng.random(), 2)) for _ in range(3000)]
    pairs = [(int(y), s) for y, s in pairs]
    df = case_frame(spark, pairs)
    curve = ev.roc_curve(df)
    area = ev.curve_area(curve).first()["area"]
    exact = ev.exact_auc(df).first()["roc_auc"]
    assert area == pytest.approx(exact, abs=1e-12)
    assert exact == pytest.approx(brute_auc(pairs), abs=1e-12)
    assert ev.thinned_auc(df, bins=1000).first()["roc_auc"] == pytest.approx(exact, abs=1e-3)
    pts = curve.orderBy("point").collect()
    assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0) and (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)
    assert len(pts) == len({s for _, s in pairs}) + 1


def test_one_class_gives_no_curve_and_null_auc(spark):
    df = case_frame(spark, [(1, .4), (1, .6)])
    assert ev.roc_curve(df).count() == 0
    assert ev.exact_auc(df).first()["roc_auc"] is None


def test_top_fraction_includes_ties(spark):
    pairs = [(1, .9), (0, .9), (1, .9), (0, .1)] + [(0, .05)] * 16
    df = case_frame(spark, pairs)
    r = ev.top_fraction_precision(df, fraction=0.1).first()
    assert r["rows"] == 20 and r["flagged_rows"] == 3 and r["buggy_flagged"] == 2


def test_crowded_scores_stay_exact(spark):
    rng = random.Random(11)
    pairs = [(int(rng.random() < 0.4), 0.5 + rng.random() * 1e-4) for _ in range(6000)]
    df = case_frame(spark, pairs)
    assert ev.exact_auc(df).first()["roc_auc"] == pytest.approx(brute_auc(pairs), abs=1e-12)


def test_thinned_area_of_crowded_scores(spark):
    """Scores within a millionth of each other, and a frequent one among them."""
    rows = spark.range(20_000).selectExpr(
        "'v' as model_version", "if(id % 4 = 0, 0.5, 0.5 + id * 1e-11) as s", "cast(id * 7919 % 20000 < id as double) as label")
    exact = ev.exact_auc(rows).first()["roc_auc"]
    assert abs(ev.thinned_auc(rows).first()["roc_auc"] - exact) < 0.001


def test_area_adds_up_over_stretches(spark, monkeypatch):
    curve = spark.range(11).selectExpr("'v' as model_version", "id as point", "id / 10 as fpr", "sqrt(id / 10) as tpr")
    whole = ev.curve_area(curve).first()["area"]
    monkeypatch.setattr(ev, "STRETCH", 3)
    assert abs(ev.curve_area(curve).first()["area"] - whole) < 1e-12
