"""Every corpus operator and pipeline stage on empty tables and on odd rows, made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from bugsight.llm import bpe, exact_search, jaccard_join, mixing, perspectives, quality_classifier, quality_rules
from bugsight.llm import substring_dedup, toxicity, url_filter

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"w{i % 9_000}x{i}" for i in range(60_000))
ROWS = [(1, "one two three four five six", "en", "a", 27), (1, "one two three four five six", "en", "a", 27), (1, "other text", None, "b", None),
        (2, None, "en", None, None), (3, "", None, None, 0), (None, "a text without an id", "en", "a", 20), (None, None, None, None, None),
        (4, LONG, "en", "a", len(LONG)), (5, "\n\t ", "de", "b", 3), (6, "x" * 300_000, "en", "b", 300_000)]
#: Names that operators use for columns of their own.
CLASHES = ["id", "row", "size", "draws", "from", "block", "n_words", "kept", "score", "node", "bits", "ids", "part", "found_id", "phrases", "m"]


def documents(spark, rows=tuple(ROWS)) -> DataFrame:
    return spark.createDataFrame(list(rows), DOCUMENTS)


def labels(spark, rows=((1, 1, 0), (2, 0, 1), (3, None, None), (None, 1, 1), (3, 0, 1), (3, 1, 0), (4, 1, 0), (4, 1, 0))) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ON_DOCUMENTS = {
    "repeats": lambda docs, _: substring_dedup.remove_repeats(docs),
    "near duplicates": lambda docs, _: jaccard_join.near_duplicates(docs),
    "quality": quality_classifier.quality,
    "toxicity": toxicity.toxicity,
    "mix": lambda docs, _: mixing.mixed(docs),
    "tokens": lambda docs, _: bpe.decoded(bpe.encoded(docs, tokenizer()), tokenizer()),
    "rules": lambda docs, _: quality_rules.quality_filtered(docs),
}


@pytest.mark.parametrize("name", ON_DOCUMENTS)
def test_documents_keep_their_rows(spark, name):
    docs = documents(spark).select("*", *[F.lit("clash").alias(c) for c in CLASHES])
    found = ON_DOCUMENTS[name](docs, labels(spark)).select("doc_id").collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in ROWS)


@pytest.mark.parametrize("name", ON_DOCUMENTS)
def test_empty_documents_and_labels(spark, name):
    assert ON_DOCUMENTS[name](documents(spark, []), labels(spark, [])).count() == 0


def test_classifiers_without_labels_score_all_rows(spark):
    for scored in (toxicity.toxicity, quality_classifier.quality):
        rows = scored(documents(spark), labels(spark, []), name="found").select("found").collect()
        assert len(rows) == len(ROWS) and all(0 <= r.found <= 1 for r in rows)


def test_other_tables(spark):
    clashes = [F.lit("clash").alias(c) for c in ("id", "vector", "asks", "host", "path", "rule", "tokens", "section", "speaker", "conversation", "turns")]
    vectors = spark.createDataFrame([(100, [1.0, 0.0]), (100, [1.0, 0.0]), (2, [0.5, 1.0]), (3, []), (None, None)], "vec_id long, embedding array<double>")
    best = lambda table: exact_search.top_k(table, F.col("vec_id") % 100 == 0)
    assert [tuple(r) for r in best(vectors.select("*", *clashes)).collect()] == [(100, 1, 2, 512 * 1024, 1)]
    assert best(vectors.limit(0)).count() == 0
    pages = spark.createDataFrame([(1, "http://a.org/x"), (1, "http://a.org/x"), (None, "http://b.com/de/"), (3, None), (4, "")], "page_id long, url string")
    rules = {"org/": "allow", "com/de/": "block"}
    found = Counter((r.page_id, r.verdict) for r in url_filter.filtered(pages.select("*", *clashes), rules).collect())
    assert found == {(1, "allow"): 2, (None, "block"): 1, (3, "allow"): 1, (4, "allow"): 1}
    assert url_filter.filtered(pages.limit(0), rules).count() == 0
    turns = spark.createDataFrame([(1, 0, "ann", "hi"), (1, None, None, None), (None, 5_000, "bob", "late")], "conv_id long, turn long, role string, text string")
    assert perspectives.perspectives(turns.select("*", *clashes)).count() == 3
    assert perspectives.perspectives(turns.limit(0)).count() == 0


@pytest.fixture(scope="module")
def label_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labels(spark).write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_pipeline_stages(spark, label_folder, name, stage):
    docs = documents(spark).select("*", *[F.lit("clash").alias(c) for c in CLASHES])
    kept = stage(spark, docs, label_folder)
    if name != "tokens":
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select(*CLASHES).collect()} == {("clash",) * len(CLASHES)}
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert ids and ids <= {r[0] for r in ROWS}
    assert stage(spark, documents(spark, []), label_folder).count() == 0


def test_near_copies_leave_one_document(spark, label_folder):
    text = " ".join(f"w{i}" for i in range(100))
    docs = documents(spark, [(7, text, "en", "a", 1), (8, text + " end", "en", "b", 1), (9, "short", None, None, 1), (9, "short", None, None, 1)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, label_folder).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == [7, 9]


def test_a_copy_takes_no_other_text_of_its_id_along(spark, label_folder):
    one, two = (" ".join(f"{letter}{i}" for i in range(100)) for letter in "vw")
    docs = documents(spark, [(3, one, "en", "a", 1), (5, one + " end", "en", "a", 1), (5, two, "en", "a", 1), (9, two + " end", "en", "a", 1)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, label_folder).select("doc_id", "text").collect()
    assert sorted(tuple(r) for r in kept) == [(3, one), (5, two)]
