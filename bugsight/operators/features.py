"""Features for defect models: project one-hot, hashed name TF-IDF, scaled metrics.

Fitting only needs small aggregates: the per-project row counts, per-bucket
document counts and value ranges, and per-column minima and maxima.  These
are gathered into a :class:`FeatureModel`, whose transform is one
projection of JVM expressions (no Python per row), so scoring new rows is a
map-only stage.

Token buckets come from Spark ML's ``HashingTF`` (MurmurHash3 x86 32-bit,
seed 42, over UTF-8 bytes, non-negative modulo), the same function the
fitted features use at scoring time.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.ml.feature import ElementwiseProduct, HashingTF, MinMaxScaler, VectorAssembler, VectorSizeHint
from pyspark.ml.linalg import Vectors
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugsight.functions.columns import any_missing, numeric_columns, qcol
from bugsight.functions.text import JVM_TYPE_TOKENS, NAME_DELIMITERS, drop_tokens, name_tokens
from bugsight.session import read_marker, write_marker

BUCKETS = 1000
TEXT_SOURCES = {"long_name": "long_name", "parent": "parent"}


# -- categories ------------------------------------------------------------------

def category_index(df: DataFrame, col: str = "project", index_name: str = "project_index") -> DataFrame:
    """Each distinct value with its row count and an index by falling count (ties by value)."""
    counts = df.groupBy(qcol(col)).agg(F.count(F.lit(1)).alias("row_count"))
    w = Window.orderBy(F.col("row_count").desc(), qcol(col).asc())
    return counts.withColumn(index_name, (F.row_number().over(w) - 1).cast("int"))


def one_hot_array(index: Column, k: int) -> Column:
    """Array of k - 1 doubles, 1.0 at ``index``; index k - 1 and null give all zeros."""
    if k <= 1:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(k - 2)),
                       lambda i: F.when(i == index, F.lit(1.0)).otherwise(F.lit(0.0)))


def one_hot(df: DataFrame, index_table: DataFrame, col: str = "project",
            index_name: str = "project_index", out: str = "project_vec") -> DataFrame:
    """Join each row to its category index and encode it with the last category dropped.

    The index table has one row per category; its size is the encoding width,
    which every encoded row carries anyway, so it is broadcast.
    """
    k = index_table.count()
    idx = index_table.select(qcol(col), F.col(index_name))
    joined = df.join(F.broadcast(idx), col, "left")
    return joined.withColumn(out, one_hot_array(F.col(index_name), k))


# -- name tokens -------------------------------------------------------------------

def name_token_columns(df: DataFrame, sources=TEXT_SOURCES, stop=True) -> DataFrame:
    """Adds ``<source>_tokens`` for each text column: lower-cased delimiter split,
    with the single-letter JVM type tokens removed when ``stop`` is set."""
    out = df
    for source, col in sources.items():
        toks = name_tokens(qcol(col))
        out = out.withColumn(f"{source}_tokens", drop_tokens(toks) if stop else toks)
    return out


def _tf_vector(df: DataFrame, tokens_col: str, out: str, buckets: int) -> DataFrame:
    return HashingTF(inputCol=tokens_col, outputCol=out, numFeatures=buckets).transform(df)


def _listed_counts(df: DataFrame, id_col: str, source: str, tf_col: str) -> DataFrame:
    """One row per (id, source, bucket) from a column of sparse term counts."""
    sparse = F.unwrap_udt(tf_col)
    pairs = df.select(qcol(id_col), F.arrays_zip(sparse["indices"].alias("bucket"), sparse["values"].alias("tf")).alias("_p"))
    return pairs.select(qcol(id_col), F.lit(source).alias("source"), F.inline("_p"))


def hashed_token_counts(df: DataFrame, id_col: str = "record_id", sources=("long_name", "parent"),
                        buckets: int = BUCKETS) -> DataFrame:
    """Long form of hashed term counts: one row per (id, source, bucket) with tf > 0.

    Expects ``<source>_tokens`` columns.  The sources are counted side by side
    in one pass over the rows.  The lists go to ``inline`` as they are, not as a
    column of their own: Spark would filter the input for empty lists in such a
    column, and split and hash every name several times for that.
    """
    counted = df.select(qcol(id_col), *[f"{source}_tokens" for source in sources])
    for source in sources:
        counted = _tf_vector(counted, f"{source}_tokens", f"_{source}_tf", buckets)
    per_source = [F.struct(F.lit(source).alias("source"), F.unwrap_udt(f"_{source}_tf").alias("counts")) for source in sources]
    listed = counted.select(qcol(id_col), F.inline(F.array(*per_source)))
    pairs = F.arrays_zip(F.col("counts.indices").alias("bucket"), F.col("counts.values").alias("tf"))
    return listed.select(qcol(id_col), "source", F.inline(pairs))


def document_frequencies(hashed: DataFrame) -> DataFrame:
    """Per (source, bucket): rows holding it, and its smallest and largest term count."""
    return hashed.groupBy("source", "bucket").agg(
        F.count(F.lit(1)).alias("d"), F.min("tf").alias("tf_min"), F.max("tf").alias("tf_max"))


def idf_weight(n_rows: Column, d: Column) -> Column:
    return F.log((n_rows + F.lit(1.0)) / (d + F.lit(1.0)))


def tf_idf(hashed: DataFrame, n_rows: int) -> DataFrame:
    """tf x ln((N + 1) / (d + 1)) per hashed row, d fitted over the same rows.

    The frequency table has at most (sources x buckets) rows, a bound fixed
    by the hashing width, so it is broadcast to the hashed rows.
    """
    df_table = document_frequencies(hashed).select("source", "bucket", "d")
    joined = hashed.join(F.broadcast(df_table), ["source", "bucket"], "inner")
    return joined.select(hashed.columns[0], "source", "bucket",
                         (F.col("tf") * idf_weight(F.lit(float(n_rows)), F.col("d"))).alias("tfidf"))


# -- metric scaling -------------------------------------------------------------------

def complete_rows(df: DataFrame, cols) -> DataFrame:
    """Rows with no null or NaN in ``cols``."""
    return df.filter(~any_missing(df, cols)) if cols else df


def _array_literal(values) -> Column:
    """A double array as one literal (folded from JSON text at planning time)."""
    text = json.dumps([None if (v is None or (isinstance(v, float) and math.isnan(v))) else float(v)
                       for v in values])
    return F.from_json(F.lit(text), "array<double>")


def min_max_scale_array(values: Column, mins, maxs) -> Column:
    """Per slot (x - min) / (max - min); a constant slot (max = min) gives 0.5.

    The fitted minima and spans travel as one literal array of pairs, so the
    scaling is a single pass over each row's array.
    """
    pairs = json.dumps([{"m": float(a), "r": float(b - a)} for a, b in zip(mins, maxs)])
    fitted = F.from_json(F.lit(pairs), "array<struct<m:double,r:double>>")
    return F.zip_with(values, fitted,
                      lambda x, p: F.when(p["r"] == 0, F.lit(0.5)).otherwise((x - p["m"]) / p["r"]))


@dataclass
class MetricScaler:
    """Fitted per-column minima and maxima of numeric metrics."""

    columns: list
    mins: list
    maxs: list

    @staticmethod
    def fit(df: DataFrame, columns) -> "MetricScaler":
        cols = list(columns)
        aggs = []
        for i, c in enumerate(cols):
            aggs += [F.min(qcol(c).cast("double")).alias(f"_lo{i}"), F.max(qcol(c).cast("double")).alias(f"_hi{i}")]
        row = df.agg(*aggs).first() if cols else None
        mins = [row[f"_lo{i}"] if row[f"_lo{i}"] is not None else 0.0 for i in range(len(cols))] if cols else []
        maxs = [row[f"_hi{i}"] if row[f"_hi{i}"] is not None else 0.0 for i in range(len(cols))] if cols else []
        return MetricScaler(cols, mins, maxs)

    def values(self) -> Column:
        return F.array(*[qcol(c).cast("double") for c in self.columns])

    def transform_column(self) -> Column:
        return min_max_scale_array(self.values(), self.mins, self.maxs)

    def save(self, spark: SparkSession, path: str) -> None:
        write_marker(spark, path, json.dumps(asdict(self)))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "MetricScaler":
        return MetricScaler(**json.loads(read_marker(spark, path)))


# -- the full feature model --------------------------------------------------------------

@dataclass
class Roles:
    """Which columns play which part in the feature vector and the label."""

    id_col: str = "record_id"
    category: str = "project"
    texts: tuple = ("long_name", "parent")
    target: str = "n_bugs"
    metrics: tuple | None = None
    token_pattern: str = NAME_DELIMITERS
    stop_tokens: tuple = tuple(JVM_TYPE_TOKENS)

    def metric_columns(self, df: DataFrame) -> list:
        if self.metrics is not None:
            return list(self.metrics)
        return numeric_columns(df, exclude=(self.id_col, self.target, "label"))  # the label is the target, made binary


def text_token_columns(df: DataFrame, roles: Roles) -> DataFrame:
    """Adds ``<text>_tokens`` per text column, stop tokens removed."""
    out = df
    for col in roles.texts:
        toks = name_tokens(qcol(col), roles.token_pattern)
        out = out.withColumn(f"{col}_tokens", drop_tokens(toks, roles.stop_tokens))
    return out


def with_term_counts(df: DataFrame, roles: Roles, buckets: int = BUCKETS) -> DataFrame:
    """Adds ``_<text>_tf``, the hashed term counts of each text column, unless present.

    The counts depend only on the tokenisation and the bucket count, not on
    fitted statistics, so fitting, transforming and several models over the same
    rows (such as leave-one-group-out folds) can share one computed copy.
    """
    missing = tuple(t for t in roles.texts if f"_{t}_tf" not in df.columns)
    staged = text_token_columns(df, replace(roles, texts=missing))
    for t in missing:
        staged = _tf_vector(staged, f"{t}_tokens", f"_{t}_tf", buckets).drop(f"{t}_tokens")
    return staged


def _without_each(cells: dict) -> Callable[[object], dict]:
    """From each group's {key: (count, minimum, maximum)}, those of all groups but a given one.

    A key's total, its two smallest minima and its two largest maxima answer for
    every group, so the groups are gone through once.
    """
    totals: dict = {}
    lows: dict = {}
    highs: dict = {}
    for group, own in cells.items():
        for key, (n, low, high) in own.items():
            totals[key] = totals.get(key, 0) + n
            lows[key] = sorted([*lows.get(key, []), (low, group)], key=lambda x: x[0])[:2]
            highs[key] = sorted([*highs.get(key, []), (high, group)], key=lambda x: -x[0])[:2]

    def others(held: object) -> dict:
        own = cells.get(held, {})
        return {key: (total - own.get(key, (0,))[0], next(v for v, g in lows[key] if g != held), next(v for v, g in highs[key] if g != held))
                for key, total in totals.items() if total > own.get(key, (0,))[0]}

    return others


@dataclass
class FeatureModel:
    """Fitted layout and statistics of a defect feature vector.

    Slots, in order: the category one-hot (k - 1, the least frequent value
    has no slot), ``buckets`` hashed TF-IDF slots per text column, then the
    metric columns; every slot is min-max scaled with the fitted range
    (0.5 where the range is empty).  Unseen categories and tokens add
    nothing: they map to all-zero one-hot slots or to buckets whose scaled
    value is constant.
    """

    projects: list
    metric_columns: list
    n_rows: int
    buckets: int
    idf: dict = field(default_factory=dict)
    mins: list = field(default_factory=list)
    maxs: list = field(default_factory=list)
    id_col: str = "record_id"
    category: str = "project"
    texts: list = field(default_factory=lambda: ["long_name", "parent"])
    token_pattern: str = NAME_DELIMITERS
    stop_tokens: list = field(default_factory=lambda: list(JVM_TYPE_TOKENS))

    @property
    def roles(self) -> Roles:
        return Roles(self.id_col, self.category, tuple(self.texts), "", tuple(self.metric_columns),
                     self.token_pattern, tuple(self.stop_tokens))

    @property
    def width(self) -> int:
        return max(len(self.projects) - 1, 0) + len(self.texts) * self.buckets + len(self.metric_columns)

    def slot_names(self) -> list:
        names = [f"{self.category}={p}" for p in self.projects[:-1]]
        for t in self.texts:
            names += [f"{t}_bucket_{b}" for b in range(self.buckets)]
        return names + list(self.metric_columns)

    def constant_slots(self) -> list:
        """Slots with one value over the fitted rows; they scale to 0.5 for every row."""
        return [hi == lo for lo, hi in zip(self.mins, self.maxs)]

    @staticmethod
    def from_stats(counts: dict, freq: dict, metric_mins: list, metric_maxs: list, roles: Roles,
                   metric_columns, buckets: int = BUCKETS) -> "FeatureModel":
        """Build a model from fitted statistics.

        ``counts`` maps category to rows; ``freq`` maps (text, bucket) to
        (d, tf_min, tf_max) over the same rows.
        """
        cats = sorted(counts, key=lambda p: (-counts[p], p))
        n = sum(counts.values())
        texts = list(roles.texts)
        idf = {s: [0.0] * buckets for s in texts}
        lo = {s: [0.0] * buckets for s in texts}
        hi = {s: [0.0] * buckets for s in texts}
        for (source, b), (d, tf_min, tf_max) in freq.items():
            if d <= 0:
                continue
            w = math.log((n + 1.0) / (d + 1.0))
            idf[source][b] = w
            hi[source][b] = tf_max * w
            lo[source][b] = (tf_min * w) if d == n else 0.0
        k = len(cats)
        p_lo = [0.0 if counts[p] < n else 1.0 for p in cats[:-1]] if k > 1 else []
        p_hi = [1.0 for _ in cats[:-1]] if k > 1 else []
        mins = p_lo + [v for s in texts for v in lo[s]] + [0.0 if v is None else v for v in metric_mins]
        maxs = p_hi + [v for s in texts for v in hi[s]] + [0.0 if v is None else v for v in metric_maxs]
        return FeatureModel(cats, list(metric_columns), n, buckets, idf, mins, maxs, roles.id_col,
                            roles.category, texts, roles.token_pattern, list(roles.stop_tokens))

    @staticmethod
    def _group_stats(df: DataFrame, roles: Roles, metric_columns, group: str | None, buckets: int):
        """Per group (or overall): category counts, per-bucket frequencies and metric ranges."""
        keys = [group] if group else []
        cat = roles.category
        counts = {}
        range_parts: dict = {}
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i, c in enumerate(metric_columns):
            aggs += [F.min(qcol(c).cast("double")).alias(f"_lo{i}"), F.max(qcol(c).cast("double")).alias(f"_hi{i}")]
        for r in df.groupBy(*[qcol(k) for k in keys], qcol(cat)).agg(*aggs).collect():
            g = r[group] if group else None
            counts.setdefault(g, {})[r[cat]] = r["_n"]
            range_parts.setdefault(g, []).append(
                ([r[f"_lo{i}"] for i in range(len(metric_columns))], [r[f"_hi{i}"] for i in range(len(metric_columns))]))
        carried = group or roles.id_col
        terms = with_term_counts(df, roles, buckets)
        hashed = reduce(DataFrame.unionByName, [_listed_counts(terms, carried, t, f"_{t}_tf") for t in roles.texts]) if roles.texts \
            else df.sparkSession.createDataFrame([], "source string, bucket int, tf double")
        freq = {}
        agg = hashed.groupBy(*[qcol(k) for k in keys], "source", "bucket").agg(
            F.count(F.lit(1)).alias("d"), F.min("tf").alias("tf_min"), F.max("tf").alias("tf_max"))
        for r in agg.collect():
            freq.setdefault(r[group] if group else None, {})[(r["source"], r["bucket"])] = \
                (r["d"], r["tf_min"], r["tf_max"])
        def fold(values, pick):
            present = [v for v in values if v is not None]
            return pick(present) if present else None

        ranges = {}
        for g, parts in range_parts.items():
            ranges[g] = ([fold([lo[i] for lo, _ in parts], min) for i in range(len(metric_columns))],
                         [fold([hi[i] for _, hi in parts], max) for i in range(len(metric_columns))])
        return counts, freq, ranges

    @staticmethod
    def fit(df: DataFrame, metric_columns=None, roles: Roles | None = None,
            buckets: int = BUCKETS) -> "FeatureModel":
        """Fit on rows that already have complete metrics (see :func:`complete_rows`)."""
        roles = roles or Roles()
        metric_columns = list(metric_columns) if metric_columns is not None else roles.metric_columns(df)
        counts, freq, ranges = FeatureModel._group_stats(df, roles, metric_columns, None, buckets)
        lo, hi = ranges.get(None, ([0.0] * len(metric_columns), [0.0] * len(metric_columns)))
        return FeatureModel.from_stats(counts.get(None, {}), freq.get(None, {}), lo, hi, roles,
                                       metric_columns, buckets)

    @staticmethod
    def fit_leave_one_out(df: DataFrame, group: str, metric_columns=None, roles: Roles | None = None,
                          buckets: int = BUCKETS) -> dict:
        """One model per group value, each fitted on the rows of all other groups.

        The statistics are gathered per group in one pass and combined per
        held-out group, so k models cost one set of aggregations, not k.
        """
        roles = roles or Roles()
        metric_columns = list(metric_columns) if metric_columns is not None else roles.metric_columns(df)
        counts, freq, ranges = FeatureModel._group_stats(df, roles, metric_columns, group, buckets)
        metric_cells = {g: {i: (1, lo, hi) for i, (lo, hi) in enumerate(zip(*both)) if lo is not None} for g, both in ranges.items()}
        category_cells = {g: {p: (n, 0, 0) for p, n in cats.items()} for g, cats in counts.items()}
        categories, terms, metrics = (_without_each(cells) for cells in (category_cells, freq, metric_cells))
        models = {}
        for held in counts:
            spans = metrics(held)
            lo, hi = ([spans.get(i, (0, 0.0, 0.0))[end] for i in range(len(metric_columns))] for end in (1, 2))
            models[held] = FeatureModel.from_stats({p: n for p, (n, _, _) in categories(held).items()}, terms(held), lo, hi,
                                                   roles, metric_columns, buckets)
        return models

    def _category_vector(self) -> Column:
        k = len(self.projects)
        if k <= 1:
            return F.array().cast("array<double>")
        lookup = F.create_map(*[x for i, p in enumerate(self.projects) for x in (F.lit(p), F.lit(i))])
        return one_hot_array(F.element_at(lookup, qcol(self.category)), k)

    def _weighted_counts(self, df: DataFrame) -> DataFrame:
        """Adds ``_<text>_tfidf`` per text column: hashed term counts times the fitted IDF weights, as a sparse vector."""
        out = self.with_term_counts(df)
        for t in self.texts:
            out = ElementwiseProduct(scalingVec=Vectors.dense(self.idf[t]), inputCol=f"_{t}_tf",
                                     outputCol=f"_{t}_tfidf").transform(out).drop(f"_{t}_tf")
        return out

    def _metric_array(self) -> Column:
        return F.array(*[qcol(c).cast("double") for c in self.metric_columns]).cast("array<double>")

    def raw_features(self, df: DataFrame) -> DataFrame:
        """Adds ``features_raw``: the unscaled feature array."""
        texts = [f"_{t}_tfidf" for t in self.texts]
        raw = F.concat(self._category_vector(), *[vector_to_array(F.col(t), "float64") for t in texts], self._metric_array())
        return self._weighted_counts(df).withColumn("features_raw", raw).drop(*texts)

    def scaled_vector(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Adds ``out``: the scaled features as one vector, sparse where most slots are 0.

        A row fills few of its text slots, so the vector takes a small part of
        the array's room and time.  Rows need complete metrics.
        """
        parts = ["_category", *[f"_{t}_tfidf" for t in self.texts], "_metrics"]
        staged = self._weighted_counts(df).withColumn("_category", array_to_vector(self._category_vector())) \
            .withColumn("_metrics", array_to_vector(self._metric_array()))
        fitted = df.sparkSession.createDataFrame([(Vectors.dense(self.mins),), (Vectors.dense(self.maxs),)], ["_raw"])
        scaler = MinMaxScaler(inputCol="_raw", outputCol=out).fit(fitted)
        return scaler.transform(VectorAssembler(inputCols=parts, outputCol="_raw").transform(staged)).drop("_raw", *parts)

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Adds ``out``: the scaled feature array."""
        return self.scaled_vector(df, out).withColumn(out, vector_to_array(F.col(out), "float64"))

    def forest_vector(self, df: DataFrame, out: str = "features_vec") -> DataFrame:
        """Adds ``out``: the scaled features as a compact vector for the forest.

        Slots that are constant over the fitted rows are 0 here (they scale to
        0.5 for every row, and a tree can never split on them).  Every other
        one-hot and text slot has a fitted minimum of 0, so its scaled value
        is the term count times idf / span: one element-wise product on the
        sparse count vector.  Metric slots are scalar expressions.  All of it
        runs as JVM vector code, and the result stays sparse.  Values agree
        with :meth:`transform` up to floating-point rounding.  Vector sizes
        are declared, so it also works on streaming rows.
        """
        k = max(len(self.projects) - 1, 0)
        const = self.constant_slots()
        span = [hi - lo for lo, hi in zip(self.mins, self.maxs)]
        staged = self.with_term_counts(df)
        parts = []
        if k:
            onehot = self._category_vector()
            staged = staged.withColumn("_cat_vec", array_to_vector(
                F.zip_with(onehot, _array_literal([0.0 if c else 1.0 for c in const[:k]]), lambda x, m: x * m)))
            staged = VectorSizeHint(inputCol="_cat_vec", size=k).transform(staged)
            parts.append("_cat_vec")
        for t_i, t in enumerate(self.texts):
            start = k + t_i * self.buckets
            weights = [0.0 if const[start + b] else self.idf[t][b] / span[start + b] for b in range(self.buckets)]
            staged = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol=f"_{t}_tf",
                                        outputCol=f"_{t}_vec").transform(staged)
            staged = VectorSizeHint(inputCol=f"_{t}_vec", size=self.buckets).transform(staged)
            parts.append(f"_{t}_vec")
        base = k + len(self.texts) * self.buckets
        for i, c in enumerate(self.metric_columns):
            j = base + i
            value = F.lit(0.0) if const[j] else (qcol(c).cast("double") - F.lit(self.mins[j])) / F.lit(span[j])
            staged = staged.withColumn(f"_m{i}", value)
            parts.append(f"_m{i}")
        assembled = VectorAssembler(inputCols=parts, outputCol=out).transform(staged)
        helper = [f"{t}_tokens" for t in self.texts] + [f"_{t}_tf" for t in self.texts] + parts
        return assembled.drop(*helper)

    def with_term_counts(self, df: DataFrame) -> DataFrame:
        """Adds the hashed term counts of each text column, unless present (see :func:`with_term_counts`)."""
        return with_term_counts(df, self.roles, self.buckets)

    def save(self, spark: SparkSession, path: str) -> None:
        write_marker(spark, path, json.dumps(asdict(self)))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureModel":
        return FeatureModel(**json.loads(read_marker(spark, path)))


def metric_feature_columns(df: DataFrame, id_col: str = "record_id", target: str = "n_bugs") -> list:
    return numeric_columns(df, exclude=(id_col, target))
