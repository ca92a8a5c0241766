"""Renders a conversation from each participant's side, for training on every speaker's turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns in one rendered section, so that no conversation grows beyond a row.
SECTION_TURNS = 1_000


def perspectives(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                 speaker_col: str = "role", text_col: str = "text", narrator: str = "system") -> DataFrame:
    """One row per conversation, participant and section of the dialogue.

    The participant speaks as the assistant, the others as users under their own
    names, and the narrator's turns stay instructions.  Columns: conversation,
    speaker, section, n_turns, rendered (the text) and mask, the spans of
    rendered (start from 0 and length, in characters) that the participant wrote
    and a model learns from.

    Sections hold the turn numbers from section * 1000 to the next section's; each
    later one starts with the instructions that opened the dialogue.  A "<|" in a
    text or name is written "<\\|", so it can't pass as a marker.  A
    null speaker takes part as "unknown"; a null text is an empty turn that is
    not learned from; turns without a number come first.  Turns with the same
    number are ordered by speaker and text, and repeated rows count once.  A
    conversation in which only the narrator speaks gives no rows.
    """
    said = turns.select(
        turns[f"`{conversation_col}`"].alias("conversation"), turns[f"`{turn_col}`"].cast("long").alias("turn"),
        F.coalesce(turns[f"`{speaker_col}`"].cast("string"), F.lit("unknown")).alias("speaker"),
        _escaped(F.coalesce(turns[f"`{text_col}`"].cast("string"), F.lit(""))).alias("said"),
    ).withColumn("section", F.coalesce(F.floor(F.col("turn") / SECTION_TURNS), F.lit(0)))
    people = (said.where(F.col("speaker") != narrator).select("conversation", "speaker").distinct()
              .withColumnRenamed("conversation", "c"))
    sections = (said.groupBy("conversation", "section")
                .agg(F.array_sort(F.collect_set(F.struct("turn", "speaker", "said"))).alias("turns")))
    first_answer = F.array_position(F.transform("turns", lambda t: t["speaker"] == narrator), False)
    opening = F.when(first_answer > 0, F.slice("turns", 1, (first_answer - 1).cast("int"))).otherwise(F.col("turns"))
    openings = sections.groupBy(F.col("conversation").alias("o")).agg(
        F.min(F.struct("section", opening.alias("turns"))).alias("opening")).where(F.size("opening.turns") > 0)
    repeated = F.when(F.col("section") > F.col("opening.section"), F.concat("opening.turns", "turns")).otherwise(F.col("turns"))
    return (sections.join(openings, F.col("conversation").eqNullSafe(F.col("o")), "left")
            .select("conversation", "section", F.size("turns").cast("long").alias("n_turns"), repeated.alias("turns"))
            .join(people, F.col("conversation").eqNullSafe(F.col("c")))
            .withColumn("parts", F.transform("turns", lambda t: _rendered(t, narrator)))
            .select("conversation", "speaker", "section", "n_turns",
                    F.concat_ws("", F.transform("parts", lambda p: F.concat(p["head"], p["said"], p["tail"]))).alias("rendered"),
                    _mask().alias("mask")))


def _escaped(text: Column) -> Column:
    """The text with a backslash after each < that | or a backslash follows, which taking it out again undoes."""
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def _rendered(turn: Column, narrator: str) -> Column:
    """A turn's header, text and end, and whether the participant in column speaker said it."""
    own = turn["speaker"] == F.col("speaker")
    head = (F.when(own, "<|assistant|>\n").when(turn["speaker"] == narrator, "<|system|>\n")
            .otherwise(F.concat(F.lit("<|user name="), _escaped(turn["speaker"]), F.lit("|>\n"))))
    return F.struct(head.alias("head"), turn["said"].alias("said"), F.lit("<|end|>\n").alias("tail"), own.alias("own"))


def _mask() -> Column:
    """Spans of what the participant said, found by adding up the lengths of the parts."""
    span = "struct<start:long,length:long>"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["head"])
        here = F.struct(begin.alias("start"), F.length(part["said"]).cast("long").alias("length"))
        learned = part["own"] & (F.length(part["said"]) > 0)
        return F.struct((begin + F.length(part["said"]) + F.length(part["tail"])).alias("at"),
                        F.when(learned, F.concat(state["spans"], F.array(here))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate("parts", start, step, lambda state: state["spans"])
