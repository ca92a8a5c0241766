"""Named jobs over a folder of corpus tables: query(spark, tables_dir) -> DataFrame.

Tables are Parquet datasets `<tables_dir>/<name>.parquet`: documents, labels,
conversations, pages and embeddings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsight.llm import bpe, exact_search, jaccard_join, mixing, perspectives, phrases, quality_classifier, quality_rules
from bugsight.llm import secret_scan, substring_dedup, toxicity, url_filter
from bugsight.llm.samples import held_out

#: Host and path that a URL's rule names, and what the rule decides.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document earlier documents hold already, and a checksum of what is left."""
    left = substring_dedup.remove_repeats(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def speaker_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from each participant's side, with the spans to learn from."""
    return perspectives.perspectives(_table(spark, tables_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is a good text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality_classifier.quality(docs, _table(spark, tables_dir, "labels"), name="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix with target shares of the sources takes of each document."""
    return mixing.mixed(_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "draws")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of each document's tokens and of the text they decode to."""
    file = tokenizer_file("word_bpe_49k.json")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    ids = bpe.encoded(docs, file).select("doc_id", "n_tokens", "ids")
    return bpe.decoded(ids, file).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                                         F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages' URLs to allow or block, by given rules and by rules mined from people's decisions."""
    decisions = _table(spark, tables_dir, "url_decisions").select("decision_id", "url", "decision").distinct()
    return url_filter.filtered(_table(spark, tables_dir, "pages"), URL_RULES, decisions)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, exactly."""
    return exact_search.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0).drop("exact_reads")


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document and whether it stays, by thresholds of its language and source."""
    return quality_rules.quality_filtered(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.toxicity(docs, _table(spark, tables_dir, "labels"), name="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of each document: counts and a checksum of those in plain sight, and the spans of all, hidden ones included."""
    found = secret_scan.with_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda s: s["depth"] == 0)
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(kind) for kind in secret_scan.KINDS], F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def distinctive_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words occur together far more often than by chance."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))
