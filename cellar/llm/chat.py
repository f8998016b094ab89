"""Multi-party dialogues as training text from every participant's side.

A dialogue is rendered once for each of its speakers. That speaker's turns become the
assistant's, which a model learns to write; all others are named users. The mask says
which characters are learned: the assistant's words and the mark that ends them.

Long dialogues are rendered in segments of a fixed number of turn numbers, so a task
never holds more of a dialogue than that. The segments of one side, in order, make up the
whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
SEGMENT_TURNS = 256


def _unmarked(text: Column) -> Column:
    """The text with its own turn marks broken up, so that no turn can pass for another speaker's."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def rotate_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    narrator: str = "system",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """``conversation_col, speaker, segment, n_turns, text, learned``, a row per side and segment.

    ``learned`` lists the learned parts of ``text`` as ``start`` (characters before it) and
    ``length``. Turns of ``narrator`` set the scene: they stay what they are and have no side
    of their own. Turns stand in the order of their number, equal numbers by speaker and text;
    repeated rows are one turn. Null or empty texts are empty turns. ``<|`` in a text or a name
    becomes ``< |``, and a name takes one line, so only real turns have marks. Turns without a
    conversation, number or speaker are left out, as they belong nowhere.
    """
    said = (
        turns.select(
            F.col(conversation_col).alias("conversation"),
            F.col(turn_col).cast("long").alias("turn"),
            F.col(speaker_col).cast("string").alias("speaker"),
            _unmarked(F.coalesce(F.col(text_col), F.lit(""))).alias("said"),
        )
        .where("conversation is not null and turn is not null and speaker is not null")
        .distinct()
        .withColumn("segment", F.floor(F.col("turn") / segment_turns))
    )
    sides = said.where(F.col("speaker") != narrator).select("conversation", F.col("speaker").alias("side")).distinct()
    segments = said.groupBy("conversation", "segment").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "said"))).alias("turns")
    )

    def parts(t):
        own = t["speaker"] == F.col("side")
        name = (
            F.when(own, "assistant")
            .when(t["speaker"] == narrator, "system")
            .otherwise(F.concat(F.lit("user name="), F.regexp_replace(_unmarked(t["speaker"]), r"\s+", " ")))
        )
        return F.struct(
            F.concat(F.lit(START), name, F.lit("\n")).alias("head"), F.concat(t["said"], F.lit(END)).alias("body"), own.alias("own")
        )

    def place(state, p):
        start = state["at"] + F.length(p["head"])
        here = F.array(F.struct(start.cast("int").alias("start"), F.length(p["body"]).alias("length")))
        return F.struct(
            (start + F.length(p["body"])).cast("int").alias("at"),
            F.when(p["own"], F.concat(state["learned"], here)).otherwise(state["learned"]).alias("learned"),
        )

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("learned"))
    return (
        segments.join(sides, "conversation")
        .withColumn("parts", F.transform("turns", parts))
        .select(
            F.col("conversation").alias(conversation_col),
            F.col("side").alias("speaker"),
            "segment",
            F.size("turns").alias("n_turns"),
            F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
            F.aggregate("parts", nothing, place)["learned"].alias("learned"),
        )
    )
