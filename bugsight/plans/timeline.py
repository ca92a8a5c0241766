"""Jobs that follow commits, scores and exports through time, and the totals that go with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsight.functions.columns import numeric_columns
from bugsight.functions.time import days_between, utc_date
from bugsight.operators import history, periods, profiling
from bugsight.operators.ancestry import nearest_marked_ancestor
from bugsight.operators.coupling import changed_together
from bugsight.operators.exports import export_diff
from bugsight.operators.joins import split_hot_join
from bugsight.operators.properties import property_profile
from bugsight.operators.running import last_known
from bugsight.plans.reports import current_commits, hot_commits
from bugsight.session import fresh_path, written
from bugsight.sources import tables


def _dated_metrics(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Metric rows with their commit's time; rows of unknown commits are left out."""
    times = current_commits(spark, tables_dir).select("commit_hash", "committed_at")
    rows = tables.method_metrics(spark, tables_dir)
    rows = rows.select("commit_hash", *columns) if columns else rows
    return split_hot_join(rows, times, "commit_hash", hot=hot_commits(spark, tables_dir))


def newest_commit_at_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stored score, the newest commit of its project known when it was written, and how old that was."""
    projects = tables.method_metrics(spark, tables_dir).select("record_id", "project").distinct()
    scores = tables.defect_scores(spark, tables_dir).select("record_id", "model_version", "scored_at").distinct().join(projects, "record_id")
    deliveries = tables.commits(spark, tables_dir).select("project", "ingested_at", "committed_at", "commit_hash")
    known = last_known(scores, deliveries, "project", "scored_at", "ingested_at", ["committed_at", "commit_hash"])
    return known.select("record_id", "model_version", "project", "scored_at", "commit_hash", "committed_at",
                        days_between(F.col("scored_at"), F.col("committed_at")).alias("age_days"))


def nearest_buggy_ancestor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each commit, the closest earlier commit in its history that carried bugs."""
    commits = current_commits(spark, tables_dir).select("commit_hash", "project", "parent_hashes")
    links = commits.select(F.col("commit_hash").alias("node"), F.explode("parent_hashes").alias("parent"))
    buggy = tables.method_metrics(spark, tables_dir).where("n_bugs > 0").select(F.col("commit_hash").alias("node"))
    found = nearest_marked_ancestor(links, buggy).select(F.col("node").alias("commit_hash"), F.col("ancestor").alias("buggy_ancestor"), "steps")
    return commits.join(found, "commit_hash", "left").select("commit_hash", "project", "buggy_ancestor", "steps")


def bug_totals_with_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bug totals of every method, with subtotals per class and project and a grand total."""
    return profiling.totals_by_level(tables.method_metrics(spark, tables_dir), "n_bugs", {"project": "project", "class": "parent", "method": "long_name"})


def active_methods_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of methods that each project touched in each month, and in the year up to it."""
    out = fresh_path(spark, "summaries", "methods")
    periods.add_methods(_dated_metrics(spark, tables_dir, "project", "long_name"), out)
    return periods.active_methods(spark, out)


def method_export_diff(spark: SparkSession, tables_dir: str, old: int = 2019, new: int = 2020) -> DataFrame:
    """Methods added, removed or changed between the exports of two years; writes the differences and returns them.

    A year's export holds each method as its last commit of that year left it.
    """
    dated = _dated_metrics(spark, tables_dir).withColumn("_year", F.year(utc_date(F.col("committed_at")))).where(F.col("_year").isin(old, new))
    latest = written(history.latest_per_key(dated, ["project", "long_name", "_year"], ["committed_at", "record_id"]), "exports")
    compared = [c for c in tables.method_metrics(spark, tables_dir).columns if c == "parent" or c in numeric_columns(latest, exclude=("record_id", "_year"))]
    sides = [latest.where(F.col("_year") == year) for year in (old, new)]
    return written(export_diff(*sides, ["project", "long_name"], "record_id", compared), "reports", "export_diff")


def class_defect_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, complexity, violations and bugs of every class at every commit; written once, in a partition per project.

    The whole dataset is the folder that holds the projects' ones.
    """
    columns = ["record_id", "project", "commit_hash", "parent", "long_name", "loc", "nos", "mccc", "nl", "warning_critical", "warning_major", "warning_minor", "n_bugs"]
    rows = tables.method_metrics(spark, tables_dir).select(*columns).where("parent != ''")
    methods = history.latest_per_key(rows, ["project", "commit_hash", "parent", "long_name"], ["record_id"])
    out = fresh_path(spark, "tables", "class_defects")
    classes = history.class_totals(methods)
    classes.repartitionByRange("project", "commit_hash", "parent").write.partitionBy("project").parquet(out)
    return spark.read.schema(classes.schema).parquet(out).select(*classes.columns)


def co_changed_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of a project that keep changing in the same commits, a sign of hidden coupling."""
    changes = tables.method_metrics(spark, tables_dir).select("project", "parent", "commit_hash").where("parent != ''")
    return changed_together(changes, "project", "parent", "commit_hash").select(
        "project", F.col("a").alias("class_a"), F.col("b").alias("class_b"), F.col("common").alias("common_commits"),
        F.col("events_a").alias("commits_a"), F.col("events_b").alias("commits_b"),
        (F.col("common") / (F.col("events_a") + F.col("events_b") - F.col("common"))).alias("overlap"))


def event_property_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which properties the events carry, with the types and ranges of their values."""
    return property_profile(tables.read_table(spark, tables_dir, "events"), "props")
