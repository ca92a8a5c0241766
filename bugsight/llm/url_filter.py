"""Allows or blocks URLs by given rules and, beyond them, by association rules mined from labelled URLs.

URLs become sets of tokens.  FP-growth finds token combinations that go with
blocked URLs.  Tokens that always occur together, like the segments of one long
path, are mined as one, as they would otherwise combine in countless ways.  Each
mined rule is indexed under one of its tokens, the rarest, so a URL meets only
the rules that one of its own tokens leads to.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugsight.llm.components import stored

BLOCKED = "verdict=block"
LABELLED = "verdict="


def host_of(url: Column) -> Column:
    """From after the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), capitals, capitals.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path in one string) for this host or a parent domain and a prefix of this path; null if none."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct tokens: the labels of the host with their words, and the segments of the path, numbers made alike."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    words = F.transform(F.split(host, r"[.-]"), lambda t: F.concat(F.lit("word:"), t))
    segments = F.transform(F.split(F.regexp_replace(path, r"\d+", "0"), "/"), lambda t: F.concat(F.lit("path:"), t))
    return F.array_sort(F.filter(F.array_distinct(F.concat(labels, words, segments)), lambda t: ~t.endswith(":")))


def filtered(pages: DataFrame, rules: dict[str, str], labels: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url",
             support: float = 0.005, confidence: float = 0.8) -> DataFrame:
    """One row per row of pages: page_id, host, path, rule, verdict, and confidence of the mined rule that blocks it.

    rules maps host and path, such as "example.org/es/", to "allow" or "block";
    the longest that fits wins.  Other URLs are blocked if a mined rule with at
    least this support (share of the labelled URLs) and confidence fits, and
    allowed else.  labels(url, decision) says "blocked" or "allowed"; without it,
    the URLs that the given rules decide are the labelled ones.  Null labels and
    URLs teach nothing, and without any label nothing is mined.  A null url, or
    one without ://, has an empty host and path and is allowed.
    """
    url = pages[f"`{url_col}`"].cast("string")
    parsed = (pages.select(pages[f"`{id_col}`"].alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("tokens", tokens_of(F.col("host"), F.col("path"))))
    given = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    parsed = parsed.withColumn("given", F.element_at(given, F.col("rule")))
    if labels is None:
        decided = parsed.where("given is not null").select("tokens", F.col("given").alias("label"))
    else:
        known = labels.where("url is not null and decision in ('blocked', 'allowed')")
        decided = known.select(tokens_of(host_of(F.col("url")), path_of(F.col("url"))).alias("tokens"),
                               F.when(F.col("decision") == "blocked", "block").otherwise("allow").alias("label"))
    decided = stored(decided, "url-labels")
    twins = _twins(decided, support)
    mined = _mined(_merged(decided, twins).select(F.concat("tokens", F.array(F.concat(F.lit(LABELLED), "label"))).alias("items")), support, confidence)
    sets = parsed.where("given is null").select(F.col("tokens").alias("set")).distinct()
    open_sets = _merged(sets.withColumn("tokens", F.col("set")), twins).select("set", "tokens")
    blocked = (open_sets.select("set", "tokens", F.explode("tokens").alias("token")).join(mined, "token")
               .where(F.size(F.array_except("antecedent", "tokens")) == 0)
               .groupBy("set").agg(F.max("confidence").alias("confidence")))
    joined = parsed.join(blocked, (parsed["tokens"] == blocked["set"]) & parsed["given"].isNull(), "left")
    verdict = F.coalesce("given", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
    return joined.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "confidence")


def _twins(decided: DataFrame, support: float) -> DataFrame:
    """For each frequent token, the smallest token (twin) that occurs in exactly the same labelled URLs."""
    least = support * decided.count()
    row = F.xxhash64("tokens", "label").cast("decimal(20)")
    uses = (decided.select(row.alias("row"), F.explode("tokens").alias("token")).groupBy("token")
            .agg(F.count("*").alias("n"), F.sum("row").alias("rows")).where(F.col("n") >= least))
    uses = stored(uses, "url-tokens")
    return uses.join(uses.groupBy("n", "rows").agg(F.min("token").alias("twin")), ["n", "rows"]).select("token", "twin")


def _merged(sets: DataFrame, twins: DataFrame) -> DataFrame:
    """The rows with the twins of their frequent tokens in column tokens; the other tokens are in no rule."""
    rows = sets.withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "url-sets")
    merged = (rows.select("row", F.explode("tokens").alias("token")).join(twins, "token")
              .groupBy("row").agg(F.array_sort(F.collect_set("twin")).alias("merged")))
    empty = F.array().cast("array<string>")
    return rows.join(merged, "row", "left").withColumn("tokens", F.coalesce("merged", empty)).drop("row", "merged")


def _mined(decided: DataFrame, support: float, confidence: float) -> DataFrame:
    """Rules for blocking: token (the rarest of the antecedent), antecedent, confidence.

    A rule stays only if no part of its antecedent is as sure.
    """
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(decided)
    rare = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rules = stored(model.associationRules.where(F.array_contains("consequent", BLOCKED) & ~F.exists("antecedent", lambda t: t.startswith(LABELLED)))
                   .select(F.array_sort("antecedent").alias("antecedent"), "confidence"), "url-rules")
    shorter = rules.select(F.col("antecedent").alias("part"), F.col("confidence").alias("sure"))
    parts = rules.select("antecedent", "confidence", F.explode("antecedent").alias("left_out")).withColumn(
        "part", F.array_remove("antecedent", F.col("left_out")))
    needless = parts.join(shorter, "part").where("sure >= confidence").select("antecedent").distinct()
    kept = rules.join(needless, "antecedent", "left_anti")
    return (kept.select("antecedent", "confidence", F.explode("antecedent").alias("token")).join(rare, "token")
            .groupBy("antecedent", "confidence").agg(F.min_by("token", F.struct("freq", "token")).alias("token")))
