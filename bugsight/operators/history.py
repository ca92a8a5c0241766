"""Commit history: current deliveries, per-commit and per-method defect history.

Joins between metric rows and commits always aggregate the metric side to
one row per commit (or per method and commit) first, so the join carries
aggregates rather than raw rows; a huge import commit then costs one row in
the join instead of a tenth of the table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugsight.functions.time import days_between, utc_month, utc_week_monday
from bugsight.operators.joins import split_hot_join
from bugsight.operators.running import running_totals

COMMIT_COLUMNS = ["commit_hash", "project", "committed_at", "ingested_at", "author_key",
                  "message", "files_changed", "parent_hashes"]


def latest_per_key(df: DataFrame, key, order_cols) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` (compared in order).

    A hash aggregate with ``max_by`` keeps only the current winner per key in
    each partition before the shuffle, so repeated deliveries collapse early.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_cols])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("_w"))
    return picked.select(*keys, *[F.col("_w")[c].alias(c) for c in rest]).select(*df.columns)


def latest_delivery(deliveries: DataFrame) -> DataFrame:
    """Current row per commit: the delivery with the greatest ``ingested_at``."""
    return latest_per_key(deliveries.select(*COMMIT_COLUMNS), "commit_hash", ["ingested_at"])


def per_commit_metrics(metrics: DataFrame) -> DataFrame:
    """Metric rows aggregated per (commit_hash, project): rows, buggy rows, bugs."""
    return metrics.groupBy("commit_hash", "project").agg(
        F.count(F.lit(1)).alias("method_rows"),
        F.count_if(F.col("n_bugs") > 0).cast("long").alias("buggy_rows"),
        F.coalesce(F.sum("n_bugs"), F.lit(0)).cast("long").alias("total_bugs"),
    )


def commit_defect_summary(metrics: DataFrame, current_commits: DataFrame) -> DataFrame:
    """Per commit in the metrics: project, commit time (null if unknown), rows, buggy rows, bugs."""
    per = metrics.groupBy("commit_hash").agg(
        F.min("project").alias("project"),
        F.count(F.lit(1)).alias("method_rows"),
        F.count_if(F.col("n_bugs") > 0).cast("long").alias("buggy_rows"),
        F.coalesce(F.sum("n_bugs"), F.lit(0)).cast("long").alias("total_bugs"),
    )
    times = current_commits.select("commit_hash", "committed_at")
    return per.join(times, "commit_hash", "left").select(
        "commit_hash", "project", "committed_at", "method_rows", "buggy_rows", "total_bugs")


def monthly_defect_trend(metrics: DataFrame, current_commits: DataFrame) -> DataFrame:
    """Per project and UTC month of commit: commits, method rows, buggy rows, bugs.

    Metric rows whose commit is unknown are skipped.
    """
    per = per_commit_metrics(metrics)
    times = current_commits.select("commit_hash", "committed_at")
    dated = per.join(times, "commit_hash", "inner").withColumn("month", utc_month(F.col("committed_at")))
    return dated.groupBy("project", "month").agg(
        F.count_distinct("commit_hash").alias("commits"),
        F.sum("method_rows").cast("long").alias("method_rows"),
        F.sum("buggy_rows").cast("long").alias("buggy_rows"),
        F.sum("total_bugs").cast("long").alias("total_bugs"),
    )


SNAPSHOT_COLUMNS = ["project", "long_name", "commit_hash", "committed_at", "record_id",
                    "loc", "mccc", "n_bugs"]


def latest_method_snapshot(metrics: DataFrame, current_commits: DataFrame, hot=None) -> DataFrame:
    """Per (project, long_name): the row of the latest commit, ties by greatest record_id.

    Rows whose commit is unknown are skipped.  ``hot`` lists commits holding
    many rows, which are joined by broadcast (see :mod:`bugsight.operators.joins`).
    """
    times = current_commits.select("commit_hash", "committed_at")
    rows = metrics.select("project", "long_name", "commit_hash", "record_id", "loc", "mccc", "n_bugs")
    dated = split_hot_join(rows, times, "commit_hash", "inner", hot=hot)
    return latest_per_key(dated.select(*SNAPSHOT_COLUMNS), ["project", "long_name"],
                          ["committed_at", "record_id"])


def method_bug_history(metrics: DataFrame, current_commits: DataFrame, hot=None) -> DataFrame:
    """Per (project, long_name): commits, buggy commits, bugs, first and last known commit time."""
    per = metrics.groupBy("project", "long_name", "commit_hash").agg(
        F.max(F.col("n_bugs") > 0).alias("_buggy"),
        F.sum("n_bugs").alias("_bugs"),
    )
    times = current_commits.select("commit_hash", "committed_at")
    dated = split_hot_join(per, times, "commit_hash", "left", hot=hot)
    return dated.groupBy("project", "long_name").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_if(F.coalesce(F.col("_buggy"), F.lit(False))).cast("long").alias("buggy_commits"),
        F.coalesce(F.sum("_bugs"), F.lit(0)).cast("long").alias("total_bugs"),
        F.min("committed_at").alias("first_seen"),
        F.max("committed_at").alias("last_seen"),
    )


def method_change_history(metrics: DataFrame, current_commits: DataFrame, hot=None) -> DataFrame:
    """Per method and commit: its version number, what changed since the version before, and earlier buggy versions.

    Of several records of a method at a commit the greatest record_id counts;
    rows whose commit is unknown are skipped.  Versions follow the commit time.
    """
    rows = metrics.select("project", "long_name", "commit_hash", "record_id", "loc", "mccc", "n_bugs")
    versions = latest_per_key(rows, ["project", "long_name", "commit_hash"], ["record_id"])
    dated = split_hot_join(versions, current_commits.select("commit_hash", "committed_at"), "commit_hash", "inner", hot=hot)
    history = Window.partitionBy("project", "long_name").orderBy("committed_at", "record_id")
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    return dated.select(
        "project", "long_name", "commit_hash", "record_id", "committed_at",
        F.row_number().over(history).cast("long").alias("version"),
        days_between(F.col("committed_at"), F.lag("committed_at").over(history)).alias("days_since_previous"),
        (F.col("loc") - F.lag("loc").over(history)).alias("loc_change"),
        (F.col("mccc") - F.lag("mccc").over(history)).alias("mccc_change"),
        F.count(F.when(F.col("n_bugs") > 0, 1)).over(earlier).alias("earlier_buggy_versions"))


def method_review_queue(snapshot: DataFrame, scores: DataFrame) -> DataFrame:
    """Each project's current methods by falling defect risk, with the lines read up to each.

    A method's risk is its record's latest stored score (ties go to the greater
    model version); methods without one come last, and equal risks go by name.
    """
    risk = F.get("probability", 1)
    usable = scores.select("record_id", "model_version", "scored_at", risk.alias("probability_buggy")) \
        .where(F.col("probability_buggy").isNotNull() & ~F.isnan("probability_buggy"))
    latest = latest_per_key(usable, "record_id", ["scored_at", "model_version"]).drop("scored_at")
    queue = snapshot.select("project", "long_name", "record_id", "loc").join(latest, "record_id", "left")
    order = [F.col("probability_buggy").desc_nulls_last(), F.col("long_name").asc()]
    ranked = running_totals(queue, ["project"], order, {"cumulative_loc": F.col("loc")}, "review_rank")
    return ranked.select("project", "review_rank", "long_name", "record_id", "model_version", "probability_buggy",
                         "loc", "cumulative_loc")


def orphan_rows(metrics: DataFrame, commits: DataFrame, hot=None) -> DataFrame:
    """Metric rows whose commit_hash appears in no commit delivery (exact match)."""
    known = commits.select("commit_hash").distinct()
    return split_hot_join(metrics, known, "commit_hash", "left_anti", hot=hot)


def orphan_summary(orphans: DataFrame) -> DataFrame:
    """Per project with orphans: orphan rows and distinct orphan commits."""
    return orphans.groupBy("project").agg(
        F.count(F.lit(1)).alias("orphan_rows"),
        F.count_distinct("commit_hash").alias("orphan_commits"),
    )


def author_defect_summary(current_commits: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per author: commits, analysed commits, buggy commits and bugs in their analysed methods."""
    per = metrics.groupBy("commit_hash").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("n_bugs") > 0).alias("_buggy"),
        F.sum("n_bugs").alias("_bugs"),
    )
    authored = current_commits.select("commit_hash", "author_key").join(per, "commit_hash", "left")
    return authored.groupBy("author_key").agg(
        F.count_distinct("commit_hash").alias("commits"),
        F.count_if(F.col("_rows") > 0).cast("long").alias("analysed_commits"),
        F.count_if(F.col("_buggy") > 0).cast("long").alias("buggy_commits"),
        F.coalesce(F.sum("_bugs"), F.lit(0)).cast("long").alias("total_bugs"),
    )


def late_commit_deliveries(deliveries: DataFrame, late_after_days: float = 1.0) -> DataFrame:
    """Per project: commits, commits first delivered late, largest lag in days, redelivered commits.

    A commit's lag is its earliest arrival minus its commit time.
    """
    per = deliveries.groupBy("commit_hash").agg(
        F.min_by(F.struct("project", "committed_at"), "ingested_at").alias("_first"),
        F.min("ingested_at").alias("_arrived"),
        F.count(F.lit(1)).alias("_deliveries"),
    )
    lag = days_between(F.col("_arrived"), F.col("_first.committed_at"))
    per = per.select(F.col("_first.project").alias("project"), "commit_hash",
                     lag.alias("_lag"), "_deliveries")
    return per.groupBy("project").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_if(F.col("_lag") > late_after_days).cast("long").alias("late_commits"),
        F.max("_lag").alias("max_lag_days"),
        F.count_if(F.col("_deliveries") > 1).cast("long").alias("redelivered_commits"),
    )


def weekly_commit_activity(deliveries: DataFrame, late_after_days: float = 7.0) -> DataFrame:
    """Per project and ISO week (Monday, UTC) of commit time: commits and late commits.

    A commit is late when its earliest delivery arrived more than
    ``late_after_days`` after its commit time.
    """
    per = deliveries.groupBy("commit_hash").agg(
        F.min_by(F.struct("project", "committed_at"), "ingested_at").alias("_first"),
        F.min("ingested_at").alias("_arrived"),
    )
    lag = days_between(F.col("_arrived"), F.col("_first.committed_at"))
    per = per.select(F.col("_first.project").alias("project"),
                     utc_week_monday(F.col("_first.committed_at")).alias("week"),
                     "commit_hash", (lag > late_after_days).alias("_late"))
    return per.groupBy("project", "week").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_if("_late").cast("long").alias("late_commits"),
    )


def project_bug_density(metrics: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project of the projects table: rows, lines of code, bugs and bugs per 1000 lines.

    Metric rows are aggregated per project before the join, so the join sees
    one row per project however skewed the metrics are.
    """
    per = metrics.groupBy("project").agg(
        F.count(F.lit(1)).alias("method_rows"),
        F.sum("loc").alias("total_loc"),
        F.sum("n_bugs").alias("total_bugs"),
    )
    joined = projects.select("project", "title").join(per, "project", "left")
    rows = F.coalesce(F.col("method_rows"), F.lit(0)).cast("long")
    loc = F.coalesce(F.col("total_loc"), F.lit(0)).cast("long")
    bugs = F.coalesce(F.col("total_bugs"), F.lit(0)).cast("long")
    return joined.select(
        "project", "title", rows.alias("method_rows"), loc.alias("total_loc"), bugs.alias("total_bugs"),
        F.when(loc != 0, F.lit(1000.0) * bugs / loc).alias("bugs_per_kloc"),
    )


def riskiest_classes(metrics: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` (project, parent) classes with the most bugs.

    Rows with null or empty parent are left out.  Ties go to more buggy rows,
    then project and parent in code-point order.
    """
    named = metrics.filter(F.col("parent").isNotNull() & (F.col("parent") != ""))
    per = named.groupBy("project", "parent").agg(
        F.count(F.lit(1)).alias("method_rows"),
        F.count_if(F.col("n_bugs") > 0).cast("long").alias("buggy_rows"),
        F.coalesce(F.sum("n_bugs"), F.lit(0)).cast("long").alias("total_bugs"),
        F.avg("mccc").alias("mean_mccc"),
    )
    order = [F.col("total_bugs").desc(), F.col("buggy_rows").desc(),
             F.col("project").asc(), F.col("parent").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "project", "parent", "method_rows", "buggy_rows", "total_bugs", "mean_mccc")


def class_totals(methods: DataFrame) -> DataFrame:
    """Per project, commit and class (parent): methods, their summed and largest metrics, bugs, and the label 1.0 if there are any.

    Negative bug counts are skipped like nulls; the label is null where no method has a count.
    """
    warnings = [F.sum(f"warning_{kind}") for kind in ("critical", "major", "minor")]
    some = F.coalesce(*warnings).isNotNull()
    classes = methods.groupBy("project", "commit_hash", "parent").agg(
        F.count(F.lit(1)).alias("methods"), F.sum("loc").alias("loc"), F.sum("nos").alias("nos"), F.sum("mccc").alias("mccc"),
        F.max("mccc").alias("max_mccc"), F.max("nl").alias("max_nl"),
        F.when(some, sum((F.coalesce(w, F.lit(0)) for w in warnings), F.lit(0))).cast("long").alias("violations"),
        F.sum(F.when(F.col("n_bugs") >= 0, F.col("n_bugs"))).alias("n_bugs"))
    return classes.withColumn("label", (F.col("n_bugs") > 0).cast("double"))
