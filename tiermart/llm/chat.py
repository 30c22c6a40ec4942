r"""Chat formatting: every assistant turn becomes a training example of its own.

An example holds all turns up to its reply in one text and says which characters of it are
trainable: those of that reply, without the marks around it. The turns are written as

    [INST] role
    text [/INST]

or, for the assistant, as `text </s>`. A text that itself holds one of the control strings
gets a backslash inside it (`<\/s>`), one more if it already had some, so that only real
marks are bare and the texts come back as they were.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"
TURN = re.compile(r"\[INST\] (?P<role>[^\n]*)\n(?P<said>.*?) \[/INST\] |(?P<reply>.*?) </s>", re.DOTALL)


def escaped(text: Column) -> Column:
    """The text with a backslash inside each control string."""
    return F.regexp_replace(F.regexp_replace(text, r"\[(\\*/?INST\])", r"[\\$1"), r"<(\\*/?s>)", r"<\\$1")


def unescaped(text: str) -> str:
    """The text as it was before `escaped`."""
    return re.sub(r"\[\\(\\*/?INST\])", r"[\1", re.sub(r"<\\(\\*/?s>)", r"<\1", text))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a formatted text."""
    turns = []
    for match in TURN.finditer(text):
        if match["role"] is None:
            turns.append((ASSISTANT, unescaped(match["reply"])))
        else:
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(match["role"]))
            turns.append((role, unescaped(match["said"])))
    return turns


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per assistant turn of `turns` (conv_id, turn, role, text).

    Columns: conv_id, position (of the reply, from 1), text (all turns up to it), and
    loss_start and loss_end, between which the reply stands (characters, from 0). A
    conversation that ends with another role has one more row, which holds all its
    turns and trains nothing. Turns are ordered by number, and those of one number by role
    and text; repeated rows are turns of their own. A null text or role is an empty one, and
    rows without conv_id are one conversation. Other columns are not looked at.
    """
    role, said = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    plain_role = F.regexp_replace(F.regexp_replace(role, r"\\", r"\\\\"), "\n", r"\\n")
    prompt = F.concat(F.lit("[INST] "), escaped(plain_role), F.lit("\n"), escaped(said), F.lit(" [/INST] "))
    replies = role == ASSISTANT
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    marked = (
        turns.select("conv_id", "turn", role.alias("role"), said.alias("said"), replies.alias("replies"), F.when(replies, F.concat(escaped(said), F.lit(" </s>"))).otherwise(prompt).alias("marked"))
        .withColumn("position", F.row_number().over(by_turn))
        .withColumn("end", F.sum(F.length("marked")).over(by_turn.rowsBetween(Window.unboundedPreceding, 0)))
    )
    parts = F.sort_array(F.collect_list(F.struct("position", "marked", "end", "replies")))
    whole = marked.groupBy("conv_id").agg(parts.alias("parts")).withColumn("whole", F.array_join("parts.marked", ""))
    wanted = F.filter("parts", lambda part: part.replies | (part.position == F.size("parts")))
    rows = whole.select("conv_id", "whole", F.explode(wanted).alias("part")).select("conv_id", "whole", "part.*")
    loss_end = F.when(F.col("replies"), F.col("end") - len(" </s>")).otherwise(F.col("end"))
    loss_start = F.when(F.col("replies"), F.col("end") - F.length("marked")).otherwise(F.col("end"))
    return rows.select(
        "conv_id", "position", F.substring("whole", F.lit(1), F.col("end").cast("int")).alias("text"), loss_start.alias("loss_start"), loss_end.alias("loss_end")
    )
