"""Evaluation of scored predictions: confusion metrics, ROC curves and areas.

Scores are first reduced to one row per (group, distinct score) with the
positive and negative counts at that score, then summed in score order by
:mod:`bugsight.operators.running`, so no step puts a whole group's scores
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugsight.operators.running import running_totals

STRETCH = 100_000


SCORE_COLUMNS = ["model_version", "record_id", "label", "probability", "prediction"]


def scored_rows(scores: DataFrame) -> DataFrame:
    """Stored scores with repeated rows kept once and rows lacking label or probability skipped.

    Adds ``s``, the probability of the buggy class (element 1 of ``probability``).
    Rows equal in (model_version, record_id) are copies, so deduplicating the
    columns used here equals deduplicating whole rows.
    """
    kept = scores.select(*SCORE_COLUMNS).filter(F.col("label").isNotNull() & F.col("probability").isNotNull())
    return kept.distinct().withColumn("s", F.element_at("probability", 2))


def score_groups(df: DataFrame, groups, score: str = "s", label: str = "label") -> DataFrame:
    """Per group and distinct score: positives (label 1) and negatives (label 0)."""
    g = list(groups)
    return df.groupBy(*g, F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("neg"),
    )


def cumulative_by_score(sg: DataFrame, groups) -> DataFrame:
    """Adds, per group in descending score order: ``cum_pos``/``cum_neg`` (rows with
    score >= s) and ``point`` (1 for the highest distinct score)."""
    summed = running_totals(sg, list(groups), [F.col("s").desc()], {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")}, "point")
    return summed.withColumn("point", F.col("point").cast("int"))


def class_totals(sg: DataFrame, groups) -> DataFrame:
    g = list(groups)
    return sg.groupBy(*g).agg(F.sum("pos").cast("long").alias("P"), F.sum("neg").cast("long").alias("N"))


def roc_curve(df: DataFrame, groups=("model_version",), score: str = "s",
              label: str = "label") -> DataFrame:
    """Exact ROC curve per group: point 0 at (0, 0), then one point per distinct
    score from highest to lowest with the rates of rows scoring at least it.
    Groups lacking a class give no rows."""
    g = list(groups)
    sg = score_groups(df, g, score, label)
    totals = class_totals(sg, g).filter((F.col("P") > 0) & (F.col("N") > 0))
    cum = cumulative_by_score(sg, g).join(F.broadcast(totals), g, "inner")
    points = cum.select(
        *g, "point", F.col("s").alias("threshold"),
        (F.col("cum_neg") / F.col("N")).alias("fpr"),
        (F.col("cum_pos") / F.col("P")).alias("tpr"),
    )
    origin = totals.select(*g, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def exact_auc(df: DataFrame, groups=("model_version",), score: str = "s",
              label: str = "label", name: str = "roc_auc") -> DataFrame:
    """Exact area under the ROC curve per group, ties counting half.

    Equals the trapezoid area of :func:`roc_curve`: a score with n negatives
    and p positives, below c positives, adds n * (c + p / 2) / (P * N).
    Null when a class is absent.
    """
    return _area(score_groups(df, groups, score, label), groups, name)


def _area(sg: DataFrame, groups, name: str) -> DataFrame:
    """Area from positives and negatives per group and score."""
    g = list(groups)
    cum = cumulative_by_score(sg, g)
    part = F.col("neg") * (F.col("cum_pos") - F.col("pos") / F.lit(2.0))
    per = cum.groupBy(*g).agg(F.sum(part).alias("_a"), F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_a") / (F.col("_P") * F.col("_N")))
    return per.select(*g, auc.alias(name))


def curve_area(curve: DataFrame, groups=("model_version",)) -> DataFrame:
    """Trapezoid area under a curve of (point, fpr, tpr) rows per group, points numbered from 0 without gaps.

    Each stretch of ``STRETCH`` points is summed by itself; its last point also
    opens the next stretch, so no task holds a whole curve.
    """
    g = list(groups)
    stretch = F.floor(F.col("point") / STRETCH)
    opens_next = (F.col("point") + 1) % STRETCH == 0
    parts = curve.select(*g, "point", "fpr", "tpr", F.explode(
        F.when(opens_next, F.array(stretch, stretch + 1)).otherwise(F.array(stretch))).alias("_part"))
    w = Window.partitionBy(*g, "_part").orderBy("point")
    steps = parts.select(*g, "point", "fpr", "tpr",
                         F.lag("fpr").over(w).alias("_f0"), F.lag("tpr").over(w).alias("_t0"))
    return steps.groupBy(*g).agg(
        F.coalesce(F.sum((F.col("fpr") - F.col("_f0")) * (F.col("tpr") + F.col("_t0")) / 2.0),
                   F.lit(0.0)).alias("area"))


def thinned_auc(df: DataFrame, groups=("model_version",), bins: int = 2000, score: str = "s",
                label: str = "label", name: str = "roc_auc") -> DataFrame:
    """ROC area from a curve thinned to about ``bins`` points per group.

    Scores are cut at quantiles of the rows, so each bin holds a small share of
    them however the scores crowd together; a score that is itself a cut, as
    every frequent one is, has a bin of its own.
    """
    g = list(groups)
    cuts = df.groupBy(*g).agg(F.percentile_approx(score, [i / bins for i in range(1, bins)], 5 * bins).alias("_cuts"))
    place = F.size(F.filter("_cuts", lambda c: c < F.col("s"))) + F.size(F.filter("_cuts", lambda c: c <= F.col("s")))
    binned = (score_groups(df, g, score, label).join(F.broadcast(cuts), g).groupBy(*g, place.cast("double").alias("s"))
              .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    return _area(binned, g, name)


def confusion_metrics(df: DataFrame, groups=("model_version",), label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """Per group: TN, FP, FN, TP, accuracy and the class-weighted precision, recall and F1.

    Weights are the classes' shares of true labels; a class never predicted
    has precision 0, and F1 is 0 when precision + recall is 0.
    """
    g = list(groups)
    y, p = F.col(label), F.col(prediction)
    counts = df.groupBy(*g).agg(
        F.count_if((y == 0) & (p == 0)).cast("long").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("long").alias("tp"),
    )
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    rows = tn + fp + fn + tp

    def prf(hit, predicted, actual):
        prec = F.when(predicted > 0, hit / predicted).otherwise(F.lit(0.0))
        rec = F.when(actual > 0, hit / actual).otherwise(F.lit(0.0))
        f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
        return prec, rec, f1

    p1, r1, f1_1 = prf(tp, tp + fp, tp + fn)
    p0, r0, f1_0 = prf(tn, tn + fn, tn + fp)
    w1 = (tp + fn) / rows
    w0 = (tn + fp) / rows
    return counts.select(
        *g, rows.alias("rows"), "tn", "fp", "fn", "tp",
        F.when(rows > 0, (tn + tp) / rows).alias("accuracy"),
        F.when(rows > 0, w0 * p0 + w1 * p1).alias("weighted_precision"),
        F.when(rows > 0, w0 * r0 + w1 * r1).alias("weighted_recall"),
        F.when(rows > 0, w0 * f1_0 + w1 * f1_1).alias("weighted_f1"),
    )


def threshold_metrics(df: DataFrame, groups=("model_version",), thresholds=None,
                      score: str = "s", label: str = "label") -> DataFrame:
    """Precision, recall and F1 of the positive class when flagging score > t.

    Scores are first reduced to distinct values, then crossed with the fixed
    threshold list, so the work is (distinct scores) x (thresholds).
    """
    g = list(groups)
    ts = thresholds if thresholds is not None else [k / 20.0 for k in range(1, 20)]
    sg = score_groups(df, g, score, label)
    crossed = sg.select(*g, "s", "pos", "neg", F.explode(F.array(*[F.lit(float(t)) for t in ts])).alias("threshold"))
    flag = F.col("s") > F.col("threshold")
    counts = crossed.groupBy(*g, "threshold").agg(
        F.coalesce(F.sum(F.when(flag, F.col("pos"))), F.lit(0)).cast("long").alias("tp"),
        F.coalesce(F.sum(F.when(flag, F.col("neg"))), F.lit(0)).cast("long").alias("fp"),
        F.coalesce(F.sum(F.when(~flag, F.col("pos"))), F.lit(0)).cast("long").alias("fn"),
        F.coalesce(F.sum(F.when(~flag, F.col("neg"))), F.lit(0)).cast("long").alias("tn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(tp + fn > 0, tp / (tp + fn))
    with_pr = counts.withColumn("precision", precision).withColumn("recall", recall)
    pr, rc = F.col("precision"), F.col("recall")
    f1 = F.when(pr.isNull() | rc.isNull(), F.lit(None).cast("double")) \
        .when(pr + rc == 0, F.lit(0.0)).otherwise(2 * pr * rc / (pr + rc))
    return with_pr.withColumn("f1", f1).select(*g, "threshold", "tp", "fp", "fn", "tn",
                                               "precision", "recall", "f1")


def top_fraction_precision(df: DataFrame, groups=("model_version",), fraction: float = 0.1,
                           score: str = "s", label: str = "label") -> DataFrame:
    """How many positives the highest-scored ``fraction`` of rows catches.

    The cut score c is the score at position ceil(n * fraction) in descending
    order; every row scoring at least c is flagged, so ties at the cut are in.
    """
    g = list(groups)
    sg = score_groups(df, g, score, label)
    cum = cumulative_by_score(sg, g)
    totals = class_totals(sg, g).withColumn("rows", F.col("P") + F.col("N"))
    k = F.ceil(F.col("rows") * F.lit(fraction))
    reached = cum.join(F.broadcast(totals), g, "inner").filter((F.col("cum_pos") + F.col("cum_neg")) >= k)
    first = reached.groupBy(*g).agg(F.min_by(F.struct("cum_pos", "cum_neg"), "point").alias("_c"),
                                    F.first("rows").alias("rows"), F.first("P").alias("P"))
    flagged = F.col("_c.cum_pos") + F.col("_c.cum_neg")
    return first.select(
        *g, F.col("rows").cast("long").alias("rows"), flagged.cast("long").alias("flagged_rows"),
        F.col("_c.cum_pos").cast("long").alias("buggy_flagged"),
        (F.col("_c.cum_pos") / flagged).alias("precision"),
        F.when(F.col("P") > 0, F.col("_c.cum_pos") / F.col("P")).alias("bugs_found_share"),
    )


def calibration(df: DataFrame, groups=("model_version",), bins: int = 10, score: str = "s",
                label: str = "label") -> DataFrame:
    """Per group and score bin floor(bins * s) (s = 1 in the top bin): rows, mean score, positive share."""
    g = list(groups)
    b = F.least(F.floor(F.col(score) * F.lit(bins)).cast("int"), F.lit(bins - 1))
    return df.withColumn("bin", b).groupBy(*g, "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("buggy_share"),
    )


def version_agreement(scores: DataFrame, version: str = "model_version", key: str = "record_id",
                      prediction: str = "prediction", label: str = "label") -> DataFrame:
    """For each pair of versions a < b: records scored by both, agreements, and
    records (with a label) only one of them got right."""
    rows = scores.filter(F.col(prediction).isNotNull()).select(version, key, prediction, label)
    a = rows.select(F.col(version).alias("version_a"), key, F.col(prediction).alias("_pa"), F.col(label).alias("_la"))
    b = rows.select(F.col(version).alias("version_b"), key, F.col(prediction).alias("_pb"), F.col(label).alias("_lb"))
    pairs = a.join(b, key, "inner").filter(F.col("version_a") < F.col("version_b"))
    labelled = F.col("_la").isNotNull() & F.col("_lb").isNotNull()
    a_right = F.col("_pa") == F.col("_la")
    b_right = F.col("_pb") == F.col("_lb")
    return pairs.groupBy("version_a", "version_b").agg(
        F.count(F.lit(1)).alias("common_records"),
        F.count_if(F.col("_pa") == F.col("_pb")).cast("long").alias("agree"),
        F.count_if(labelled & a_right & ~b_right).cast("long").alias("a_right_b_wrong"),
        F.count_if(labelled & b_right & ~a_right).cast("long").alias("b_right_a_wrong"),
    )
