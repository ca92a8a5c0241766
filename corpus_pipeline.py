"""Prepares a training corpus: from raw documents to a mixed, tokenized one.

Each stage takes (spark, docs, tables_dir) and returns the documents that the
next one works on, with all their columns; the last returns tokens.  Between
stages the documents are written as Parquet, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsight.llm import bpe, jaccard_join, mixing, substring_dedup, toxicity
from bugsight.llm.components import stored
from bugsight.llm.queries import tokenizer_file
from bugsight.llm.rows import packed, unpacked


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.7, judged by what the labels table teaches."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.toxicity(docs, labels, name="_toxicity").where("_toxicity < 0.7").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and repeated rows once.

    Rows are told apart by id and text: one with the id of a copy but another text
    is no copy.  Rows without an id stay.
    """
    mark = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    marked = docs.select("doc_id", "text", mark.alias("mark"))
    groups = jaccard_join.near_duplicates(marked, id_col="mark").select(F.col("doc_id").alias("mark"), "component_id").distinct()
    members = stored(marked.select("doc_id", "mark").distinct().join(groups, "mark"), "members")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "mark"))["mark"].alias("mark"))
    copies = members.join(first, "mark", "left_anti").select(F.col("mark").alias("_copy"))
    return docs.join(copies, mark == F.col("_copy"), "left_anti").select(*docs.columns).distinct()


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; a document of which nothing is left goes."""
    left = substring_dedup.remove_repeats(packed(docs, "doc_id", "text"), id_col="id", keep_layout=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    kept = left.where("n_removed = 0 or n_removed < n_words").withColumn("text", text)
    return unpacked(kept, docs.columns, "text", []).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix with target shares of the sources, shuffled; a document appears as often as the mix draws it."""
    table = packed(docs, "doc_id", "text").withColumn("source", F.col("row.source"))
    return unpacked(mixing.drawn(mixing.mixed(table, id_col="id")), docs.columns, "text", [])


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's tokens, and whether they decode to its text again."""
    return bpe.encoded(docs, tokenizer_file("byte_bpe_50k.json")).select("doc_id", "lang", "source", "n_tokens", "ids", "lossless")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
