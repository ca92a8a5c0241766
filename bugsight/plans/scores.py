"""Jobs that evaluate the stored scores of earlier model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsight.operators import evaluation as ev
from bugsight.plans.reports import distinct_metrics
from bugsight.session import fresh_path
from bugsight.sources import tables

V = ["model_version"]


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.scored_rows(tables.defect_scores(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.roc_curve(_scored(spark, tables_dir), V)


def roc_curve_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.curve_area(roc_curve(spark, tables_dir), V)


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.thinned_auc(_scored(spark, tables_dir), V, bins=1000).filter(F.col("roc_auc").isNotNull())


def threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.threshold_metrics(_scored(spark, tables_dir), V)


def top_decile_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.top_fraction_precision(_scored(spark, tables_dir), V, fraction=0.1)


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.calibration(_scored(spark, tables_dir), V, bins=10)


def model_version_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = tables.defect_scores(spark, tables_dir).select(*ev.SCORE_COLUMNS).distinct()
    return ev.version_agreement(scores)


def evaluation_report(scored: DataFrame, groups) -> DataFrame:
    """Confusion counts, accuracy, weighted metrics and exact ROC AUC per group."""
    g = list(groups)
    conf = ev.confusion_metrics(scored, g)
    auc = ev.exact_auc(scored, g)
    return conf.join(auc, g, "left")


def defect_scores_evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each model version's stored scores; write the report and return it."""
    report = evaluation_report(_scored(spark, tables_dir), V).select(
        "model_version", "rows", "tn", "fp", "fn", "tp", "accuracy", "weighted_precision",
        "weighted_recall", "weighted_f1", "roc_auc")
    out = fresh_path(spark, "reports", "defect_scores_evaluation")
    report.coalesce(1).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def evaluation_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and exact ROC AUC per model version and the scored method's project."""
    owners = distinct_metrics(spark, tables_dir, ["project"]).select("record_id", "project")
    scored = _scored(spark, tables_dir).join(owners, "record_id", "inner")
    g = ["model_version", "project"]
    per = scored.groupBy(*g).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).cast("long").alias("buggy_rows"),
        F.avg(F.coalesce(F.col("prediction") == F.col("label"), F.lit(False)).cast("double")).alias("accuracy"),
    )
    return per.join(ev.exact_auc(scored, g), g, "left")
