"""Table profiling: shape, missing values, repeats, value frequencies, zero shares.

Every profile is computed with a fixed number of Spark jobs, independent of
the column count: per-column statistics are fused into one aggregate and
turned into one row per column with ``inline``, so the scan happens once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bugsight.functions.columns import (
    any_missing,
    is_fractional_type,
    is_numeric_type,
    nan_to_null,
    numeric_columns,
    qcol,
    type_name,
)
from bugsight.functions.text import plain_double_text


def _rows_of(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one row per struct."""
    if not structs:
        return agg_row.limit(0)
    return agg_row.select(F.inline(F.array(*structs)))


def _numeric_long(df: DataFrame, names) -> DataFrame:
    """(column_name, _pos, v) rows: every numeric cell as a double, nulls kept.

    Per-column statistics are then one grouped aggregate with a few
    functions, which stays inside whole-stage code generation; one row with
    hundreds of aggregate outputs would exceed the generated-code field
    limit and run row by row.
    """
    fields = {f.name: (i, f.dataType) for i, f in enumerate(df.schema.fields)}
    cells = [F.struct(F.lit(n).alias("column_name"), F.lit(fields[n][0]).alias("_pos"),
                      qcol(n).cast("double").alias("v")) for n in names]
    return df.select(F.inline(F.array(*cells)))


def _string_stats(df: DataFrame, names) -> DataFrame:
    """Per string column: nulls, empties and code-point minimum and maximum (one small aggregate)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    structs = []
    for i, n in enumerate(names):
        c = qcol(n)
        aggs += [F.count_if(c.isNull()).cast("long").alias(f"_n{i}"), F.count_if(c == "").cast("long").alias(f"_e{i}"),
                 F.count(c).alias(f"_c{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
        structs.append(F.struct(F.lit(n).alias("column_name"), F.col("_rows").alias("rows"),
                                F.col(f"_n{i}").alias("nulls"), F.col(f"_e{i}").alias("empties"),
                                F.col(f"_c{i}").alias("count"),
                                F.col(f"_lo{i}").alias("min_text"), F.col(f"_hi{i}").alias("max_text")))
    return _rows_of(df.agg(*aggs), structs)


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, the table's row and column counts."""
    fields = df.schema.fields
    counted = df.agg(F.count(F.lit(1)).alias("_n"))
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col("_n").alias("table_rows"),
            F.lit(len(fields)).cast("int").alias("table_columns"),
        )
        for i, f in enumerate(fields)
    ]
    return _rows_of(counted, structs)


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows, and rows with at least one null (or NaN in a floating column)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_missing(df)).cast("long").alias("incomplete_rows"),
    )


def duplicate_count(df: DataFrame, key=None) -> DataFrame:
    """Rows, distinct rows and repeats (three equal rows add two).

    ``key`` names columns that identify a row's content when the table
    promises that rows equal in them are copies; grouping on the key moves
    far fewer bytes through the shuffle than grouping on every column.
    """
    cols = list(key) if key else df.columns
    groups = df.groupBy(*[qcol(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    out = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return out.withColumn("duplicates", F.col("rows") - F.col("distinct_rows"))


ROWS_PER_COMPARED_PARTITION = 25_000
# Up to this many partitions, Spark writes each row straight to its partition's file.
# With more, it first collects and sorts a task's rows in memory.
MOST_UNSORTED_PARTITIONS = 200


def drop_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Keep one row of each set of rows equal in every column.

    Rows are first spread by ``key``, a column with many values, so equal rows
    meet in one of many small partitions.  Comparing them where they are read
    would hold all rows of a file's part in memory at once.  The number of
    partitions follows the number of rows, as a task holds all rows that it
    compares.  Narrow the columns first (keeping the key) to move fewer bytes.
    """
    parts = min(max(2, -(-df.count() // ROWS_PER_COMPARED_PARTITION)), MOST_UNSORTED_PARTITIONS)
    return df.repartition(parts, qcol(key)).distinct()


def group_totals(df: DataFrame, key: str, measure: str, n: int = 20,
                 total_name: str = "total_bugs") -> DataFrame:
    """Sum of ``measure`` per ``key``, the ``n`` largest first.

    Null totals sort last; ties go to the smaller key in code-point order,
    null key last.  The sort is a per-partition top-n followed by a merge,
    so only n rows per partition travel.
    """
    totals = df.groupBy(qcol(key)).agg(F.sum(qcol(measure)).alias(total_name))
    top = totals.orderBy(F.col(total_name).desc_nulls_last(), qcol(key).asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col(total_name).desc_nulls_last(), qcol(key).asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), qcol(key), F.col(total_name))


def grand_total(df: DataFrame, measure: str = "n_bugs") -> DataFrame:
    """Sum of the measure (nulls skipped), rows above zero and rows with null."""
    m = qcol(measure)
    return df.agg(
        F.sum(m).cast("long").alias("total_bugs"),
        F.count_if(m > 0).cast("long").alias("rows_with_bugs"),
        F.count_if(m.isNull()).cast("long").alias("rows_unknown"),
    )


def totals_by_level(df: DataFrame, measure: str, levels: dict[str, str]) -> DataFrame:
    """Totals of a measure at nested levels: level, the level columns, rows, buggy_rows (above 0) and total_bugs.

    ``levels`` maps each level's name to the column that it adds to the level
    above; 'all' is the whole table and always has a row.  Columns that a level
    doesn't use are null.  The rows are added up once, at the lowest level.
    """
    columns = list(levels.values())
    lowest = df.groupBy(*[qcol(c) for c in columns]).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(qcol(measure) > 0).alias("buggy_rows"), F.sum(qcol(measure)).alias("total_bugs"))
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "buggy_rows")] + [F.sum("total_bugs").cast("long").alias("total_bugs")]
    # In grouping ids of a rollup, each unused column sets one more bit from the right.
    unused = {(1 << n) - 1: name for n, name in enumerate(reversed(levels))}
    names = F.create_map(*[F.lit(x) for pair in unused.items() for x in pair])
    rolled = lowest.rollup(*[qcol(c) for c in columns]).agg(F.grouping_id().cast("int").alias("_unused"), *totals)
    nested = rolled.where(F.col("_unused").isin(list(unused))).withColumn("level", names[F.col("_unused")])
    whole = lowest.agg(*totals).withColumn("level", F.lit("all"))
    wanted = ["level", *columns, "rows", "buggy_rows", "total_bugs"]
    return nested.select(*[qcol(c) for c in wanted]).unionByName(whole, allowMissingColumns=True)


def _typed_long(df: DataFrame, names) -> DataFrame:
    """(column_name, d, l, s) rows: each cell in the slot of its type, nulls kept.

    Grouping on these typed slots treats -0.0 and 0.0 as one value and every
    NaN as one value, and avoids rendering each cell as text.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    none_d, none_l, none_s = F.lit(None).cast("double"), F.lit(None).cast("long"), F.lit(None).cast("string")
    cells = []
    for n in names:
        t, c = fields[n], qcol(n)
        if is_fractional_type(t):
            d, l, s_ = c.cast("double"), none_l, none_s
        elif isinstance(t, T.StringType):
            d, l, s_ = none_d, none_l, c
        elif is_numeric_type(t) and not isinstance(t, T.DecimalType):
            d, l, s_ = none_d, c.cast("long"), none_s
        else:
            d, l, s_ = none_d, none_l, c.cast("string")
        cells.append(F.struct(F.lit(n).alias("column_name"), d.alias("d"), l.alias("l"), s_.alias("s")))
    return df.select(F.inline(F.array(*cells)))


def value_counts(df: DataFrame, cols=None, n: int = 20) -> DataFrame:
    """Per column, the ``n`` most frequent values with their counts.

    Null and NaN are values of their own; -0.0 and 0.0 are one value.  Ties
    go to the smaller text in code-point order, null last.  Values are
    counted in their own types and only the distinct values are rendered;
    the per-column limit is applied inside each partition before the final
    ranking.
    """
    names = list(cols) if cols is not None else df.columns
    counts = _typed_long(df, names).groupBy("column_name", "d", "l", "s").agg(F.count(F.lit(1)).alias("count"))
    text = F.coalesce(F.col("s"), F.col("l").cast("string"), plain_double_text(F.col("d")))
    rendered = counts.select("column_name", text.alias("value"), "count")
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    ranked = rendered.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("column_name", F.col("rank").cast("int"), F.col("value").alias("value_text"), "count")


def zero_share_by(df: DataFrame, group: str, cols=None) -> DataFrame:
    """Per group and numeric column: rows, zeros and 100 * zeros / rows.

    Null and NaN are not zeros but stay in the row count.
    """
    names = list(cols) if cols is not None else numeric_columns(df, exclude=(group,))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(qcol(c) == 0).cast("long").alias(f"_z{i}") for i, c in enumerate(names)]
    per_group = df.groupBy(qcol(group)).agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_z{i}").alias("zeros"))
               for i, c in enumerate(names)]
    out = per_group.select(qcol(group), "_rows", F.inline(F.array(*structs)))
    return out.select(
        qcol(group), "column_name", F.col("_rows").alias("rows"), "zeros",
        (F.lit(100.0) * F.col("zeros") / F.col("_rows")).alias("zero_pct"),
    )


def zero_columns(df: DataFrame) -> DataFrame:
    """Numeric columns equal to 0 (or -0.0) in every row, with 1-based positions.

    Null or NaN is not zero, so a column holding one is not listed; an empty
    table lists nothing.
    """
    fields = df.schema.fields
    numeric = [(i + 1, f.name) for i, f in enumerate(fields) if is_numeric_type(f.dataType)]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count_if(qcol(name) == 0).alias(f"_z{pos}") for pos, name in numeric]
    counted = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(pos).cast("int").alias("position"),
            ((F.col("_n") > 0) & (F.col(f"_z{pos}") == F.col("_n"))).alias("_all_zero"),
        )
        for pos, name in numeric
    ]
    return _rows_of(counted, structs).filter("_all_zero").drop("_all_zero")


def drop_zero_columns(df: DataFrame, keep=()) -> DataFrame:
    """Drop the numeric columns that are 0 in every row, except those in ``keep``.

    One aggregate finds them; only their names reach the driver.
    """
    names = [r["column_name"] for r in zero_columns(df).collect() if r["column_name"] not in set(keep)]
    return df.drop(*names)


def distinct_counts(df: DataFrame, cols=None) -> DataFrame:
    """Exact distinct values per column, null counted as one value and NaN as one."""
    names = list(cols) if cols is not None else df.columns
    pairs = _typed_long(df, names).distinct()
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return _listed(df, names).join(counts, "column_name", "left").na.fill(0, ["distinct_values"])


def _listed(df: DataFrame, names) -> DataFrame:
    """One row per column, which also an empty table has."""
    return df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")


def profile(df: DataFrame) -> DataFrame:
    """One row per column: nulls, NaN, empties, zeros, distinct values, range, mean, deviation.

    Numeric statistics are over non-null values; any NaN makes mean, deviation
    and maximum NaN.  Strings get code-point minimum and maximum instead.
    Numeric columns are profiled in long form with one grouped aggregate,
    string columns with one small aggregate, and distinct values with one
    aggregation over (column, value) pairs.
    """
    fields = df.schema.fields
    info = {f.name: (i + 1, f.dataType) for i, f in enumerate(fields)}
    numeric = [f.name for f in fields if is_numeric_type(f.dataType)]
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    none_d, none_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    parts = []
    if numeric:
        long = _numeric_long(df, numeric)
        v = F.col("v")
        per = long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(v.isNull()).cast("long").alias("nulls"),
            F.count_if(F.isnan(v)).cast("long").alias("nans"),
            F.count_if(v == 0).cast("long").alias("zeros"),
            F.min(v).alias("min_num"), F.max(v).alias("max_num"),
            F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"))
        parts.append(per.select("column_name", "rows", "nulls", "nans", F.lit(0).cast("long").alias("empties"),
                                "zeros", "min_num", "max_num", "mean", "stddev",
                                none_s.alias("min_text"), none_s.alias("max_text")))
    if strings:
        st = _string_stats(df, strings)
        parts.append(st.select("column_name", "rows", "nulls", F.lit(0).cast("long").alias("nans"), "empties",
                               F.lit(0).cast("long").alias("zeros"), none_d.alias("min_num"), none_d.alias("max_num"),
                               none_d.alias("mean"), none_d.alias("stddev"), "min_text", "max_text"))
    stats = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    positions = df.sparkSession.createDataFrame(
        [(n, p, type_name(t)) for n, (p, t) in info.items() if n in numeric + strings], "column_name string, position int, data_type string")
    distinct = distinct_counts(df)
    joined = (positions.join(stats, "column_name", "left").join(distinct, "column_name", "left")
              .na.fill(0, ["rows", "nulls", "nans", "empties", "zeros"]))
    return joined.select(
        "position", "column_name", "data_type", "rows", "nulls", "nans", "empties", "zeros",
        F.try_divide(F.lit(100.0) * F.col("zeros"), F.col("rows")).alias("zero_pct"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "min_num", "max_num", "mean", "stddev", "min_text", "max_text",
    ).orderBy("position")




def summary_stats(df: DataFrame, cols=None) -> DataFrame:
    """A typed ``describe``: per column non-null count, mean, sample deviation, minimum and maximum.

    Numeric columns give numbers (NaN propagates into mean, deviation and
    maximum); string columns give code-point minimum and maximum only.
    """
    keep = set(cols) if cols is not None else None
    fields = [f for f in df.schema.fields if keep is None or f.name in keep]
    pos = {f.name: i for i, f in enumerate(fields)}
    numeric = [f.name for f in fields if is_numeric_type(f.dataType)]
    strings = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    none_d, none_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    parts = []
    if numeric:
        long = _numeric_long(df.select(*[qcol(n) for n in numeric]), numeric)
        per = long.groupBy("column_name").agg(
            F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
            F.min("v").alias("min_num"), F.max("v").alias("max_num"))
        parts.append(per.select("column_name", "count", "mean", "stddev", "min_num", "max_num",
                                none_s.alias("min_text"), none_s.alias("max_text")))
    if strings:
        st = _string_stats(df, strings)
        parts.append(st.select("column_name", "count", none_d.alias("mean"), none_d.alias("stddev"),
                               none_d.alias("min_num"), none_d.alias("max_num"), "min_text", "max_text"))
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "column_name string, count bigint, mean double, stddev double, min_num double, "
                "max_num double, min_text string, max_text string")
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    out = _listed(df, numeric + strings).join(out, "column_name", "left").na.fill(0, ["count"])
    order = F.create_map(*[x for n, i in pos.items() for x in (F.lit(n), F.lit(i))])
    return out.orderBy(F.element_at(order, F.col("column_name")))


def approx_distinct(df: DataFrame, cols, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column."""
    aggs = [F.approx_count_distinct(qcol(c), rsd).alias(f"_d{i}") for i, c in enumerate(cols)]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("double").alias("estimate"))
               for i, c in enumerate(cols)]
    return _rows_of(df.agg(*aggs), structs)


def approx_quantiles(df: DataFrame, cols, probs=(0.25, 0.5, 0.75, 0.99),
                     accuracy: int = 1000, names=("p25", "p50", "p75", "p99")) -> DataFrame:
    """Approximate quantiles per numeric column over non-null, non-NaN values.

    Rank error is at most 1/accuracy of the value count (Greenwald-Khanna
    sketches merged across partitions).
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.percentile_approx(nan_to_null(c, fields[c]).cast("double"), list(probs), accuracy).alias(f"_q{i}")
            for i, c in enumerate(cols)]
    structs = [
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(f"_q{i}")[j].alias(nm) for j, nm in enumerate(names)])
        for i, c in enumerate(cols)
    ]
    return _rows_of(df.agg(*aggs), structs)


def approx_median_by(df: DataFrame, group: str, col: str, accuracy: int = 1000) -> DataFrame:
    """Rows and approximate median of ``col`` per group."""
    return df.groupBy(qcol(group)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(qcol(col).cast("double"), 0.5, accuracy).alias(f"median_{col}"),
    )


def frequent_values(df: DataFrame, col: str, min_share: float = 0.001,
                    floor_share: float = 0.0005, count_name: str = "estimated_rows") -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of the rows, with their counts.

    A mergeable frequent-items sketch over all rows names the candidates.  Its
    counts are off by at most 3.5 / items of the rows, and it keeps 50 items for
    each value that can reach ``floor_share``, so no frequent value is missed.
    Candidates are then counted exactly, and values between ``floor_share`` and
    ``min_share`` are cut at the midpoint, so nothing below ``floor_share`` is
    listed.  No shuffle ever carries the full set of distinct values.
    """
    most = int(2 / floor_share)
    keyed = df.select(qcol(col).alias("_v"))
    items = keyed.agg(F.expr(f"approx_top_k(_v, {most}, {25 * most})").alias("items"))
    candidates = items.select(F.explode("items").alias("i")).select(F.col("i.item").alias("_v"))
    exact = (keyed.join(F.broadcast(candidates), keyed["_v"].eqNullSafe(candidates["_v"]), "left_semi")
             .groupBy("_v").agg(F.count(F.lit(1)).alias(count_name)))
    cut = (min_share + floor_share) / 2.0 * df.count()
    return exact.filter(F.col(count_name) >= F.lit(cut)).select(F.col("_v").alias(col), count_name)


def metric_correlation(df: DataFrame, target: str, cols=None) -> DataFrame:
    """Pearson correlation of each numeric column with ``target``.

    Pairs where either side is null or NaN are skipped; the coefficient is
    null with fewer than two pairs or when either side is constant.  The
    columns are unpivoted next to the target as plain numbers with their
    positions, so the statistics are one grouped aggregate of four functions
    and no text is built or compared for each cell.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = list(cols) if cols is not None else numeric_columns(df, exclude=(target,))
    y_all = nan_to_null(target, fields[target]).cast("double")
    cells = F.array(*[nan_to_null(c, fields[c]).cast("double") for c in names])
    long = df.select(y_all.alias("y"), F.posexplode(cells).alias("position", "x"))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    per = long.groupBy("position").agg(
        F.count_if(both).cast("long").alias("pairs"), F.covar_samp(x, y).alias("_c"),
        F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"))
    listed = df.sparkSession.createDataFrame(list(enumerate(names)), "position int, column_name string")
    return listed.join(per, "position", "left").select(
        "column_name", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.when((F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
               F.col("_c") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("correlation"))
