"""Filters documents by rules whose thresholds follow each language and source.

Fixed cutoffs that suit one source reject another's ordinary texts.  Here each
measure's quantiles are sketched per language and source, and a text fails a
rule only if it lies far outside its own group's middle half.  A sketch counts
values in bins of 2% width, so it is mergeable and the same in every run: it is
built wherever the rows lie, however many a group has, and a language's sketch is
merged from those of its sources.  The fewer rows a small group has, the more
its thresholds lean on those of its language.

Junk in more than a quarter of a group would widen its middle half until the junk
fits in.  So no group counts as varying more than its language and the whole
table do, measured from the group's median, which junk moves only by outnumbering
the ordinary texts.

Everything runs as DataFrame expressions; texts are read once and not shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugsight.llm.components import stored
from bugsight.llm.mixing import word_count

#: For each rule: its measure, and the least width its middle half counts as, which keeps uniform groups from rejecting small deviations.
RULES = {
    "symbols_per_word": 0.02,
    "repeated_words": 0.06,
    "repeated_lines": 0.05,
    "chars_per_word": 0.4,
    "capitals": 0.02,
}
#: Widths of the middle half that a text may lie beyond it, and rows from which a group's thresholds are all its own.
REACH = 6.0
OWN_ROWS = 100
#: Ratio of a bin's ends, and the value below which all count as 0.
BIN_RATIO = 1.02
LEAST_VALUE = 1e-9


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             source_col: str = "source") -> DataFrame:
    """Counts over each whole text: doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals.

    Words are runs of other than ASCII white space.  n_dup_lines counts lines
    that have a word and equal an earlier line; n_repeat_words counts the words
    within three-word runs that the text has at least twice.  A null text has
    none of anything.
    """
    text = F.coalesce(docs[f"`{text_col}`"].cast("string"), F.lit(""))
    rows = docs.select(docs[f"`{id_col}`"].cast("long").alias("doc_id"), docs[f"`{lang_col}`"].cast("string").alias("lang"),
                       docs[f"`{source_col}`"].cast("string").alias("source"), text.alias("text"))
    space = " \t\n\x0b\f\r"
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, space, "")) > 0)
    without = lambda chars: F.length("text") - F.length(F.translate("text", chars, ""))
    return rows.select(
        "doc_id", "lang", "source", word_count("text").alias("n_words"),
        F.length(F.translate("text", space, "")).cast("long").alias("word_chars"),
        without("#*$%&|<>").cast("long").alias("n_symbols"),
        _repeats(lines).alias("n_dup_lines"), _repeated_words("text").alias("n_repeat_words"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"))


def _repeats(values: Column) -> Column:
    return (F.size(values) - F.size(F.array_distinct(values))).cast("long")


def _repeated_words(text: str) -> Column:
    """Words covered by three-word runs that occur more than once.

    Runs are sorted by hash, which brings equal ones together; the starts of
    those, sorted again, cover up to three words each, less where they overlap.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def starts(sorted_runs: Column) -> Column:
        def twin(run: Column, i: Column) -> Column:
            return (F.get(sorted_runs, i - 1)["run"] == run["run"]) | (F.get(sorted_runs, i + 1)["run"] == run["run"])
        return F.array_sort(F.transform(F.filter(sorted_runs, lambda run, i: F.coalesce(twin(run, i), F.lit(False))), lambda run: run["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(at, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")),
                           lambda s, a: F.struct(a.alias("last"), (s["n"] + F.least(a - s["last"], F.lit(3))).alias("n")), lambda s: s["n"])

    def runs(w: Column) -> Column:
        at = F.when(F.size(w) > 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.array_sort(F.transform(at, lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("run"), i.alias("at"))))

    bound = lambda value, then: F.transform(F.array(value), then)[0]
    return bound(bound(bound(words, runs), starts), covered)


def judged(measures: DataFrame, least_words: int = 50, most_repeated_percent: int = 50) -> DataFrame:
    """The measures with base_failed, failed_rules (names of the adaptive rules that failed) and kept.

    base_failed marks texts that no group should hold: fewer than least_words
    words, or more than the given percentage of them repeated.  Thresholds come
    from the other texts.  Null languages and sources are groups like others.
    """
    words, per = F.greatest("n_words", F.lit(1)), lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    rows = (measures.withColumn("base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")))
            .withColumn("m", F.struct(
                per("n_symbols").alias("symbols_per_word"), per("n_repeat_words").alias("repeated_words"),
                (F.col("n_dup_lines") / words).alias("repeated_lines"), per("word_chars").alias("chars_per_word"),
                (F.col("n_capitals") / F.greatest("word_chars", F.lit(1))).alias("capitals"))))
    limits = _limits(rows)
    joined = rows.join(limits, rows["lang"].eqNullSafe(limits["l"]) & rows["source"].eqNullSafe(limits["s"]), "left")
    failed = F.array_compact(F.array(*[
        F.when((F.col(f"m.{name}") > F.col(f"{name}.high")) | (F.col(f"m.{name}") < F.col(f"{name}.low")), F.lit(name)) for name in RULES]))
    return joined.select(*measures.columns, "base_failed", failed.alias("failed_rules"),
                         (~F.col("base_failed") & (F.size(failed) == 0)).alias("kept"))


def _limits(rows: DataFrame) -> DataFrame:
    """For each language (l) and source (s), a column per rule with the lowest and highest value allowed."""
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), _bin(F.col(f"m.{name}")).alias("bin")) for name in RULES]))
    sketches = stored(rows.where("not base_failed").select("lang", "source", values.alias("v"))
                      .groupBy("lang", "source", "v.name", "v.bin").agg(F.count("*").alias("n")), "sketches")
    own = _middle_halves(sketches, "own", "lang", "source")
    lang = _middle_halves(sketches, "language", "lang").withColumnsRenamed({"lang": "of", "name": "of_name"})
    table = _middle_halves(sketches, "table").withColumnRenamed("name", "rule")
    every = own.join(lang, own["lang"].eqNullSafe(lang["of"]) & (own["name"] == lang["of_name"])).join(F.broadcast(table), F.col("name") == F.col("rule"))

    share = F.least(F.col("own.n") / OWN_ROWS, F.lit(1.0))
    low, middle, high = (share * F.col(f"own.{q}") + (1 - share) * F.col(f"language.{q}") for q in ("low", "middle", "high"))
    least = F.element_at(F.create_map(*[F.lit(x) for rule in RULES.items() for x in rule]), F.col("name"))
    width = F.greatest(high - low, least)
    usual = F.least(*[F.greatest(F.col(f"{wider}.high") - F.col(f"{wider}.low"), least)
                      * F.greatest(F.lit(1.0), F.coalesce(F.try_divide(middle, F.col(f"{wider}.middle")), F.lit(1.0))) for wider in ("language", "table")])
    # One width more, as it starts at the median: groups that vary no more than usual keep their own limits.
    most = (REACH + 1) * usual
    limit = F.struct(F.greatest(low - REACH * width, middle - most).alias("low"), F.least(high + REACH * width, middle + most).alias("high"))
    return (every.withColumn("limit", limit).groupBy(F.col("lang").alias("l"), F.col("source").alias("s"))
            .agg(*[F.max(F.when(F.col("name") == name, F.col("limit"))).alias(name) for name in RULES]))


def _bin(value: Column) -> Column:
    """The number of a value's bin; null for 0."""
    return F.when(value > LEAST_VALUE, F.ceil(F.log(value) / math.log(BIN_RATIO)).cast("int"))


def _middle_halves(sketches: DataFrame, name: str, *group: str) -> DataFrame:
    """For each group and rule, a column of this name with the quartiles low, middle and high, and the number n of rows."""
    bins = sketches.groupBy(*group, "name", "bin").agg(F.sum("n").alias("n"))
    rule = Window.partitionBy(*group, "name")
    up_to = F.sum("n").over(rule.orderBy(F.col("bin").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    value = F.coalesce(F.pow(F.lit(BIN_RATIO), F.col("bin") - 0.5), F.lit(0.0))
    counted = bins.select(*group, "name", value.alias("value"), up_to.alias("up_to"), F.sum("n").over(rule).alias("rows"))
    quartiles = [F.min(F.when(F.col("up_to") >= q * F.col("rows"), F.col("value"))).alias(q_name)
                 for q, q_name in ((0.25, "low"), (0.5, "middle"), (0.75, "high"))]
    found = counted.groupBy(*group, "name").agg(*quartiles, F.max("rows").alias("n"))
    return found.select(*group, "name", F.struct("low", "middle", "high", "n").alias(name))


def quality_filtered(docs: DataFrame, **columns: str) -> DataFrame:
    """The measures and the verdict of every row of docs; measures are written once and used for thresholds and filter."""
    return judged(stored(measured(docs, **columns), "measures"))
