"""Tokens, hashed counts, TF-IDF, one-hot and scaling against brute-force versions."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from bugsight.functions.text import drop_tokens, name_tokens
from bugsight.operators import features as fx
from tests.murmur import bucket

STOP = {"v", "l", "z", "s", "i", "d", "f", "e", "j"}


def py_tokens(text, stop=False):
    if text is None:
        return []
    toks = [t for t in re.split(r"[./();$<>]", text.lower()) if t]
    return [t for t in toks if t.lower() not in STOP] if stop else toks


def test_token_examples(spark):
    rows = [("org.demo.Cache$Node.<init>(Ljava/lang/String;I)V",), ("a.B.get([BIJ)Z",), ("()V",), ("",), (None,),
            ("io.Grüße.Ünïcode$Ωmega.run()V",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(name_tokens(F.col("t"))).collect()]
    assert got[0] == ["org", "demo", "cache", "node", "init", "ljava", "lang", "string", "i", "v"]
    assert got[1] == ["a", "b", "get", "[bij", "z"]
    assert got[2] == ["v"]
    assert got[3] == [] and got[4] == []
    assert got[5] == py_tokens(rows[5][0])
    stopped = [r[0] for r in df.select(drop_tokens(name_tokens(F.col("t")))).collect()]
    assert stopped[0] == ["org", "demo", "cache", "node", "init", "ljava", "lang", "string"]


def test_hash_buckets_match_murmur3(spark):
    words = ["a", "org", "demo", "init", "cache", "string", "ab", "abc", "abcd", "abcde", "grüße", "ωmega", "[bij"]
    assert [bucket(w) for w in ["a", "org", "demo", "init", "cache", "string"]] == [467, 223, 952, 124, 390, 897]
    df = spark.createDataFrame([(i, [w, w]) for i, w in enumerate(words)], "record_id long, long_name_tokens array<string>")
    df = df.withColumn("parent_tokens", F.array().cast("array<string>"))
    got = {r["record_id"]: (r["bucket"], r["tf"]) for r in fx.hashed_token_counts(df).collect()}
    for i, w in enumerate(words):
        assert got[i] == (bucket(w), 2.0)


def test_hashed_counts_read_rows_once_and_hash_each_name_once(spark):
    # made-up names for the test: a repeated id, names without tokens and a null
    rows = [(1, "a.b.b", "a"), (1, "a.c", "a"), (2, "", "a.b"), (3, None, None), (None, "a.a", "")]
    df = spark.createDataFrame(rows, "record_id long, long_name string, parent string")
    hashed = fx.hashed_token_counts(fx.name_token_columns(df))
    want = Counter((i, source, bucket(t), float(n)) for i, *names in rows for source, name in zip(("long_name", "parent"), names, strict=True)
                   for t, n in Counter(py_tokens(name)).items())
    assert Counter(map(tuple, hashed.collect())) == want
    assert hashed.dtypes == [("record_id", "bigint"), ("source", "string"), ("bucket", "int"), ("tf", "double")]
    plan = hashed._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("LogicalRDD"), plan.count("UDF("), plan.count("Filter")) == (1, 2, 0)


def test_tf_idf_brute_force(spark):
    # made-up names for the test, including a repeated token, a null and an empty name
    names = ["org.a.Foo.get()V", "org.a.Foo.set(I)V", "org.b.Bar.get()Z", None, "", "org.org.org.x()V"]
    df = spark.createDataFrame([(i, n, n) for i, n in enumerate(names)], "record_id long, long_name string, parent string")
    toks = fx.name_token_columns(df)
    got = {(r["record_id"], r["source"], r["bucket"]): r["tfidf"]
           for r in fx.tf_idf(fx.hashed_token_counts(toks), len(names)).collect()}
    per_row = [Counter(bucket(t) for t in py_tokens(n, stop=True)) for n in names]
    d = Counter(b for c in per_row for b in c)
    want = {}
    for i, c in enumerate(per_row):
        for b, tf in c.items():
            for src in ("long_name", "parent"):
                want[(i, src, b)] = tf * math.log((len(names) + 1) / (d[b] + 1))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_one_hot_drops_last_and_handles_one_category(spark):
    df = spark.createDataFrame([(1, "b"), (2, "b"), (3, "a"), (4, "a"), (5, "c"), (6, "c"), (7, "c"), (8, "d")],
                               "record_id long, project string")
    idx = fx.category_index(df, "project")
    order = {r["project"]: r["project_index"] for r in idx.collect()}
    assert order == {"c": 0, "a": 1, "b": 2, "d": 3}
    vecs = {r["record_id"]: r["project_vec"] for r in fx.one_hot(df, idx).collect()}
    assert vecs[5] == [1.0, 0.0, 0.0] and vecs[8] == [0.0, 0.0, 0.0] and vecs[1] == [0.0, 0.0, 1.0]
    single = df.filter("project = 'c'")
    assert {len(r["project_vec"]) for r in fx.one_hot(single, fx.category_index(single)).collect()} == {0}


def test_feature_model_scaling_and_unseen_values(spark):
    rows = [(1, "p1", "org.a.Foo.get()V", "org.a.Foo", 10, 1.5, 0),
            (2, "p1", "org.a.Foo.set(I)V", "org.a.Foo", 20, 2.5, 1),
            (3, "p2", "org.b.Bar.run()V", None, 30, 2.5, 2),
            (4, "p3", "org.c.Baz.run()V", "org.c.Baz", 40, 2.5, 0)]
    df = spark.createDataFrame(rows, "record_id long, project string, long_name string, parent string, "
                                     "loc long, cd double, n_bugs long")
    model = fx.FeatureModel.fit(df, ["loc", "cd"])
    assert model.width == 2 + 2000 + 2
    feats = {r["record_id"]: r["features"] for r in model.transform(df).collect()}
    for v in feats.values():
        assert len(v) == model.width and all(0.0 <= x <= 1.0 for x in v)
    assert feats[1][-2:] == [0.0, 0.0] and feats[4][-2:] == [1.0, 1.0]
    assert feats[1][:2] == [1.0, 0.0] and feats[3][:2] == [0.0, 1.0] and feats[4][:2] == [0.0, 0.0]
    constant = [b for b in range(1000) if model.idf["long_name"][b] == 0]
    assert constant and all(feats[1][2 + b] == 0.5 for b in constant)
    # a project and tokens never seen in fitting do not fail
    new = spark.createDataFrame([(9, "p9", "zz.Qq.neverSeen()V", "zz.Qq", 25, 2.0, 0)], df.schema)
    out = model.transform(new).collect()[0]["features"]
    assert out[:2] == [0.0, 0.0] and len(out) == model.width


def test_leave_one_out_models_equal_direct_fits(spark):
    from bugsight.plans.reports import cleaned_metrics
    from tests.conftest import tables_dir
    rows = fx.complete_rows(cleaned_metrics(spark, tables_dir("sf0.001")),
                            fx.metric_feature_columns(cleaned_metrics(spark, tables_dir("sf0.001")))).cache()
    cols = fx.metric_feature_columns(rows)
    models = fx.FeatureModel.fit_leave_one_out(rows, "project", cols)
    for held in sorted(models)[:3]:
        direct = fx.FeatureModel.fit(rows.filter(F.col("project") != held), cols)
        got = models[held]
        assert got.projects == direct.projects and got.n_rows == direct.n_rows
        for a, b in zip(got.mins + got.maxs + got.idf["long_name"] + got.idf["parent"],
                        direct.mins + direct.maxs + direct.idf["long_name"] + direct.idf["parent"]):
            assert a == pytest.approx(b)


def test_forest_vector_matches_scaled_array_with_constants_zeroed(spark):
    from bugsight.plans.reports import cleaned_metrics
    from tests.conftest import tables_dir
    rows = fx.complete_rows(cleaned_metrics(spark, tables_dir("sf0.001")),
                            fx.metric_feature_columns(cleaned_metrics(spark, tables_dir("sf0.001"))))
    model = fx.FeatureModel.fit(rows, fx.metric_feature_columns(rows))
    const = model.constant_slots()
    dense = {r["record_id"]: r["features"] for r in model.transform(rows).select("record_id", "features").collect()}
    vecs = {r["record_id"]: r["features_vec"].toArray() for r in
            model.forest_vector(rows).select("record_id", "features_vec").collect()}
    assert dense.keys() == vecs.keys()
    for key, arr in dense.items():
        want = [0.0 if c else x for x, c in zip(arr, const)]
        assert vecs[key].tolist() == pytest.approx(want, rel=1e-12, abs=1e-15)


def test_scaled_vector_is_sparse_and_holds_the_scaled_array(spark):
    rows = spark.createDataFrame([(i, f"p{i % 2}", " ".join(f"w{j}." for j in range(900)) if i == 0 else f"w{i}.w{i + 1}", None, i, 0) for i in range(4)],
                                 "record_id long, project string, long_name string, parent string, loc long, n_bugs long")
    model = fx.FeatureModel.fit(rows, ["loc"], fx.Roles(texts=("long_name",)))
    vectors = {r.record_id: r.features for r in model.scaled_vector(rows).collect()}
    raw = {r.record_id: r.features_raw for r in model.raw_features(rows).collect()}
    for key, values in raw.items():
        want = [0.5 if lo == hi else (x - lo) / (hi - lo) for x, lo, hi in zip(values, model.mins, model.maxs)]
        assert vectors[key].toArray().tolist() == pytest.approx(want)
    assert isinstance(vectors[3], SparseVector) and len(vectors[3].indices) < model.width / 1.5


def test_stored_term_counts_serve_fitting_and_features(spark):
    rows = spark.createDataFrame([(1, "p", "org.a.Foo.get()V", "org.a.Foo", 3, 0), (2, "q", "org.b.Bar.run()V", None, 5, 1)],
                                 "record_id long, project string, long_name string, parent string, loc long, n_bugs long")
    counted = fx.with_term_counts(rows, fx.Roles()).drop("long_name", "parent")
    model = fx.FeatureModel.fit(counted, ["loc"])
    assert model == fx.FeatureModel.fit(rows, ["loc"])
    assert [r.features_raw for r in model.raw_features(counted).collect()] == [r.features_raw for r in model.raw_features(rows).collect()]
