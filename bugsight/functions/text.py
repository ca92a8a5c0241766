"""Name tokenisation and value rendering as JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at which qualified Java names and JVM descriptors are split.
NAME_DELIMITERS = "[./();$<>]"

# Single-letter JVM type codes removed from name tokens (void, class ref, boolean,
# short, int, double, float, enum, long).
JVM_TYPE_TOKENS = ["v", "l", "z", "s", "i", "d", "f", "e", "j"]


def name_tokens(text: Column, pattern: str = NAME_DELIMITERS) -> Column:
    """Lower-case tokens of a name split at ``pattern``; null or empty text gives []."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), pattern, -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def drop_tokens(tokens: Column, words=JVM_TYPE_TOKENS) -> Column:
    """Remove tokens equal to any of ``words`` ignoring case; order and repeats stay."""
    stop = F.array(*[F.lit(w.lower()) for w in words])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, F.lower(t)))


def plain_double_text(x: Column) -> Column:
    """Render a double with the fewest digits that read back, never with an exponent.

    The JVM's shortest representation is rewritten from ``d.dddE±n`` to plain
    positional notation, keeping at least one fractional digit.  NaN and the
    infinities keep their names, and -0.0 prints as 0.0.
    """
    v = F.when(x == F.lit(0.0), F.lit(0.0)).otherwise(x)
    s = v.cast("string")
    neg = F.startswith(s, F.lit("-"))
    body = F.when(neg, F.substring(s, 2, 1 << 20)).otherwise(s)
    mant = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).cast("int")
    digits = F.regexp_replace(mant, r"\.", "")
    point = F.instr(mant, ".") - F.lit(1) + exp
    ndig = F.length(digits)
    frac_raw = F.substring(digits, point + 1, 1 << 20)
    frac = F.regexp_replace(frac_raw, "0+$", "")
    big = F.concat(digits, F.repeat(F.lit("0"), point - ndig), F.lit(".0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), F.regexp_replace(digits, "0+$", ""))
    mid = F.concat(F.substring(digits, 1, point), F.lit("."),
                   F.when(frac == "", F.lit("0")).otherwise(frac))
    rebuilt = (F.when(point >= ndig, big).when(point <= 0, small).otherwise(mid))
    plain = F.when(F.instr(body, "E") > 0,
                   F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), rebuilt)).otherwise(s)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(plain)
