"""Profiling, totals and commit-history jobs over the metric and commit tables."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsight.functions.columns import numeric_columns
from bugsight.operators import cleaning, drift, history, profiling
from bugsight.operators.joins import hot_keys, split_hot_join
from bugsight.session import fresh_path
from bugsight.sources import tables

# method_metrics promises that rows with equal record_id are copies, so
# repeats are found by record_id alone instead of hashing every column.
METRICS_KEY = ("record_id",)


def distinct_metrics(spark: SparkSession, tables_dir: str, cols=None) -> DataFrame:
    """method_metrics with repeated rows kept once, optionally narrowed to ``cols``.

    Narrowing happens before the deduplicating shuffle, so only the needed
    columns travel.  record_id is always kept: the table promises that rows
    with equal record_id are copies, so distinct narrowed rows are exactly
    the distinct whole rows.
    """
    mm = tables.method_metrics(spark, tables_dir)
    if cols is not None:
        keep = list(dict.fromkeys([*METRICS_KEY, *cols]))
        mm = mm.select(*keep)
    return profiling.drop_duplicates(mm, *METRICS_KEY)


def cleaned_metrics(spark: SparkSession, tables_dir: str, cols=None) -> DataFrame:
    """The cleaned metrics rows, optionally narrowed to record_id and ``cols``.

    Narrowed rows are deduplicated on the kept columns only, which (with
    record_id kept) gives the same rows as cleaning the whole table while
    shuffling a few columns instead of all of them.
    """
    if cols is None:
        return cleaning.clean_metrics(tables.method_metrics(spark, tables_dir)).rows
    return distinct_metrics(spark, tables_dir, cols)


def current_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.latest_delivery(tables.commits(spark, tables_dir))


def hot_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits holding at least 1% of the metric rows, found on a scan of one column."""
    return hot_keys(tables.method_metrics(spark, tables_dir).select("commit_hash"), "commit_hash", 0.01)


# -- profiling -----------------------------------------------------------------

def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_shape(tables.method_metrics(spark, tables_dir))


def incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.incomplete_rows(tables.method_metrics(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_count(tables.method_metrics(spark, tables_dir), key=METRICS_KEY)


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.value_counts(tables.method_metrics(spark, tables_dir), n=20)


def zero_share_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    mm = tables.method_metrics(spark, tables_dir)
    return profiling.zero_share_by(mm, "project", numeric_columns(mm, exclude=("record_id",)))


def drop_zero_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.zero_columns(tables.method_metrics(spark, tables_dir))


def metrics_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every column, written as a report table and returned from it."""
    report = profiling.profile(tables.method_metrics(spark, tables_dir))
    out = fresh_path(spark, "reports", "metrics_profile")
    report.coalesce(1).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    mm = tables.method_metrics(spark, tables_dir)
    return profiling.approx_distinct(mm, ["project", "commit_hash", "long_name", "parent"], rsd=0.01)


def approx_metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    mm = tables.method_metrics(spark, tables_dir)
    return profiling.approx_quantiles(mm, numeric_columns(mm, exclude=("record_id",)))


def approx_median_loc_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    mm = tables.method_metrics(spark, tables_dir)
    return profiling.approx_median_by(mm, "project", "loc").select(
        "project", "rows", F.col("median_loc").cast("double"))


def approx_frequent_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    mm = tables.method_metrics(spark, tables_dir)
    return profiling.frequent_values(mm, "long_name", min_share=0.001, floor_share=0.0005)


def metric_bug_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    numeric = numeric_columns(tables.method_metrics(spark, tables_dir))
    mm = distinct_metrics(spark, tables_dir, numeric)
    return profiling.metric_correlation(mm, "n_bugs", numeric_columns(mm, exclude=("record_id", "n_bugs")))


# -- totals ----------------------------------------------------------------------

def _bugs_by(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    mm = tables.method_metrics(spark, tables_dir)
    return profiling.group_totals(mm, key, "n_bugs", n=20)


def bugs_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bugs_by(spark, tables_dir, "project")


def bugs_by_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bugs_by(spark, tables_dir, "commit_hash")


def bugs_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bugs_by(spark, tables_dir, "long_name")


def bugs_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bugs_by(spark, tables_dir, "parent")


def total_bugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.grand_total(tables.method_metrics(spark, tables_dir), "n_bugs")


def bug_density_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    mm = distinct_metrics(spark, tables_dir, ["project", "loc", "n_bugs"])
    return history.project_bug_density(mm, tables.projects(spark, tables_dir))


def riskiest_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    mm = distinct_metrics(spark, tables_dir, ["project", "parent", "n_bugs", "mccc"])
    return history.riskiest_classes(mm, n=50)


# -- cleaning and classes ----------------------------------------------------------

def metrics_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the metrics table, write it, and return the written table.

    The removal report (rows before and after, columns removed) is written
    beside it under ``_report``.
    """
    cleaned = cleaning.clean_metrics(tables.method_metrics(spark, tables_dir))
    out = fresh_path(spark, "tables", "metrics_cleaned")
    cleaned.rows.write.mode("errorifexists").parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    report = written.agg(F.count(F.lit(1)).alias("rows_after")).select(
        F.lit(tables.method_metrics(spark, tables_dir).count()).cast("long").alias("rows_before"),
        "rows_after",
        F.lit(len(cleaned.dropped_columns)).alias("columns_removed"),
        F.lit(",".join(cleaned.dropped_columns)).alias("removed"),
    )
    report.coalesce(1).write.mode("errorifexists").parquet(f"{out}/_report")
    return written


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.class_counts(cleaned_metrics(spark, tables_dir, ["n_bugs"]), "n_bugs")


def balance_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balanced rows; the class sizes before and after are written beside them."""
    balanced = cleaning.balance_classes(cleaned_metrics(spark, tables_dir), "n_bugs", "record_id", seed=13)
    balanced.report.write.mode("errorifexists").parquet(fresh_path(spark, "reports", "class_sizes"))
    return balanced.rows


def balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class sizes before and after balancing, one row per class."""
    cleaned = cleaned_metrics(spark, tables_dir, ["n_bugs"])
    sizes = cleaning.balance_classes(cleaned, "n_bugs", "record_id", seed=13).report
    return sizes.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("class_name"), F.col(f"{name}_before").alias("rows_before"), F.col(f"{name}_after").alias("rows_after"))
        for name in ("clean", "buggy")])))


def class_balance_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.class_balance_by(cleaned_metrics(spark, tables_dir, ["project", "n_bugs"]), "project", "n_bugs")


# -- commits ----------------------------------------------------------------------

def commit_latest_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of each commit among all deliveries."""
    return current_commits(spark, tables_dir)


def commit_defect_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    mm = distinct_metrics(spark, tables_dir, ["commit_hash", "project", "n_bugs"])
    return history.commit_defect_summary(mm, current_commits(spark, tables_dir))


def monthly_defect_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    mm = distinct_metrics(spark, tables_dir, ["commit_hash", "project", "n_bugs"])
    return history.monthly_defect_trend(mm, current_commits(spark, tables_dir))


def latest_method_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row of each method at its latest commit."""
    mm = distinct_metrics(spark, tables_dir, ["project", "long_name", "commit_hash", "loc", "mccc", "n_bugs"])
    return history.latest_method_snapshot(mm, current_commits(spark, tables_dir), hot_commits(spark, tables_dir))


def method_bug_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    mm = distinct_metrics(spark, tables_dir, ["project", "long_name", "commit_hash", "n_bugs"])
    return history.method_bug_history(mm, current_commits(spark, tables_dir), hot_commits(spark, tables_dir))


def method_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in each method from one analysed commit to the next."""
    return history.method_change_history(tables.method_metrics(spark, tables_dir), current_commits(spark, tables_dir),
                                         hot_commits(spark, tables_dir))


def method_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which to review each project's methods; written as a table and returned from it."""
    queue = history.method_review_queue(latest_method_snapshot(spark, tables_dir), tables.defect_scores(spark, tables_dir))
    out = fresh_path(spark, "reports", "method_review_queue")
    queue.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def metric_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How differently each metric is distributed in the newest fifth of the rows; written and returned."""
    numeric = numeric_columns(tables.method_metrics(spark, tables_dir), exclude=("record_id",))
    times = current_commits(spark, tables_dir).select("commit_hash", "committed_at")
    hot = hot_commits(spark, tables_dir)
    cut = drift.time_cut(split_hot_join(distinct_metrics(spark, tables_dir, ["commit_hash"]), times, "commit_hash", hot=hot),
                         "committed_at")
    dated = split_hot_join(distinct_metrics(spark, tables_dir, ["commit_hash", *numeric]), times, "commit_hash", hot=hot)
    report = drift.distribution_drift(dated, numeric, F.unix_micros("committed_at") > F.lit(cut).cast("long"))
    out = fresh_path(spark, "reports", "metric_drift")
    report.coalesce(1).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def orphan_metric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write metric rows whose commit is unknown for review; return counts per project."""
    orphans = history.orphan_rows(distinct_metrics(spark, tables_dir), tables.commits(spark, tables_dir),
                                  hot_commits(spark, tables_dir))
    out = fresh_path(spark, "review", "orphan_metric_rows")
    orphans.write.mode("errorifexists").parquet(out)
    return history.orphan_summary(spark.read.parquet(out))


def author_defect_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    mm = distinct_metrics(spark, tables_dir, ["commit_hash", "n_bugs"])
    return history.author_defect_summary(current_commits(spark, tables_dir), mm)


def late_commit_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.late_commit_deliveries(tables.commits(spark, tables_dir), late_after_days=1.0)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """The first ``n`` metric rows by record_id: a quick look at the raw export."""
    return tables.method_metrics(spark, tables_dir).orderBy("record_id").limit(n)


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation and range of every column of the metrics table, in one scan."""
    return profiling.summary_stats(tables.method_metrics(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values of the project, commit, method and class columns (null counts as a value)."""
    mm = tables.method_metrics(spark, tables_dir)
    return profiling.distinct_counts(mm, ["project", "commit_hash", "long_name", "parent"])
