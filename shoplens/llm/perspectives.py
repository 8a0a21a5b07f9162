"""Conversations from each participant's point of view.

A dialogue of several speakers teaches a model to speak as any of them: it is
rendered once for each, with that speaker as the assistant, the others as
named users, and the places of the assistant's words to train on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _unmarked(text):
    """Text in which no marker of a turn is left whole."""
    return F.regexp_replace(text, r"<\|im_", "<| im_")


def perspectives(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) -> a row for each conversation
    and speaker: ``conv_id``, ``speaker``, ``text``, the whole dialogue, and
    ``spans``, the (start, end) code points of the speaker's words.

    The role names the speaker; ``system`` turns stay as they are and are
    nobody's. A null role is the speaker ``unknown``, a null text is empty, a
    null turn comes first. Equal rows count once, different rows of one turn
    follow each other by role and text. Conversations of system turns alone
    have no participant and no row. Markers within texts and names are broken
    up, and line breaks in names become spaces, so neither can pose as a turn.
    """
    rows = turns.select(
        "conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
        _unmarked(F.coalesce("text", F.lit(""))).alias("words")).distinct()
    speakers = rows.where("role <> 'system'").select(
        F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    name = _unmarked(F.regexp_replace("role", r"[\r\n\x0b\x0c\x{85}\x{2028}\x{2029}]+", " "))
    own = F.col("role") == F.col("speaker")
    head = F.concat(F.lit(START), F.when(own, "assistant").when(F.col("role") == "system", "system")
                    .otherwise(F.concat(F.lit("user name="), name)), F.lit("\n"))
    seen = rows.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "speaker", "turn", "role", "words", own.alias("own"), head.alias("head"))
    # Where each turn begins is a running sum, however long the dialogue is.
    before = Window.partitionBy("conv_id", "speaker").orderBy("turn", "role", "words").rowsBetween(
        Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("words") + len(END) + 1
    begin = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    placed = seen.select("conv_id", "speaker", F.struct(
        begin.cast("int").alias("start"), (begin + F.length("words")).cast("int").alias("end"), "own",
        F.concat("head", "words", F.lit(f"{END}\n")).alias("text")).alias("turn"))
    return placed.groupBy("conv_id", "speaker").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conv_id", "speaker", F.array_join("turns.text", "").alias("text"),
        F.transform(F.filter("turns", lambda t: t["own"]), lambda t: F.struct(t["start"], t["end"])).alias("spans"))
