"""Chat formatting for preference training.

A pair holds a chosen and a rejected conversation. The turns that both start
with are the prompt, rendered once; what follows is rendered as two completions.
Only what the assistant says in a completion is to be learnt, so each rendered
turn comes with that mark and both completions can be masked.

Everything is a join or a partial aggregate over turns. The result has one row
per rendered turn, so that not even a conversation with a large part of all
turns is gathered in one task; ``as_examples`` puts pairs of trainable size together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.lit("\n"))


def _side(conversations: DataFrame, side: str) -> DataFrame:
    """One side's turns. Of rows that share a pair and turn, the smallest (role, text) counts."""
    role, text = F.coalesce(F.col("role"), F.lit("user")), F.coalesce(F.col("text"), F.lit(""))
    return (conversations.where(F.col("pair_id").isNotNull() & F.col("turn").isNotNull())
            .groupBy("pair_id", "turn").agg(F.min(F.struct(role.alias("role"), text.alias("text"))).alias(side)))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render pairs of conversations, each given as rows (pair_id, turn, role, text).

    Returns pair_id, part (``prompt``, ``chosen`` or ``rejected``), turn, header
    (the opening marker and role), body (the text and closing marker) and
    learn (whether the body counts in the loss; headers never do).

    The prompt is the longest run of first turns that agree in number, role and
    text. A pair found on one side only has no prompt, and completions on that
    side only; two equal conversations have a prompt only. A null role counts as
    ``user`` and a null text as empty; rows without pair_id or turn are left out.
    """
    turns = _side(chosen, "chosen").join(_side(rejected, "rejected"), ["pair_id", "turn"], "full")
    differs = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    parting = turns.groupBy("pair_id").agg(F.min(F.when(differs, F.col("turn"))).alias("parting"))
    marked = turns.join(parting, "pair_id").withColumn(
        "shared", F.col("parting").isNull() | (F.col("turn") < F.col("parting")))
    parts = F.when(F.col("shared"), F.array(F.struct(F.lit("prompt").alias("part"), F.col("chosen").alias("said")))).otherwise(
        F.array(F.struct(F.lit("chosen").alias("part"), F.col("chosen").alias("said")),
                F.struct(F.lit("rejected").alias("part"), F.col("rejected").alias("said"))))
    each = marked.select("pair_id", "turn", F.inline(parts)).where(F.col("said").isNotNull())
    return each.select(
        "pair_id", "part", "turn", header(F.col("said.role")).alias("header"),
        F.concat("said.text", F.lit(TURN_END)).alias("body"),
        ((F.col("part") != "prompt") & (F.col("said.role") == "assistant")).alias("learn"))


def as_examples(rendered: DataFrame) -> DataFrame:
    """One row per pair: prompt, chosen and rejected text, and for each completion its learnt character ranges.

    A pair's turns meet in one row here, so use it on conversations of trainable size.
    """
    def text(part: str) -> Column:
        return F.array_join(F.transform(_turns(part), lambda turn: F.concat(turn["header"], turn["body"])), "")

    def ranges(part: str) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

        def add(so_far, turn):
            body = so_far["end"] + F.length(turn["header"])
            end = body + F.length(turn["body"])
            span = F.array(F.struct(body.alias("start"), end.alias("end")))
            return F.struct(end.alias("end"), F.when(turn["learn"], F.concat(so_far["found"], span))
                            .otherwise(so_far["found"]).alias("found"))
        return F.aggregate(_turns(part), start, add, lambda done: done["found"])

    def _turns(part: str) -> Column:
        return F.filter("turns", lambda turn: turn["part"] == part)

    turns = F.array_sort(F.collect_list(F.struct("part", "turn", "header", "body", "learn"))).alias("turns")
    return rendered.groupBy("pair_id").agg(turns).select(
        "pair_id", text("prompt").alias("prompt"), text("chosen").alias("chosen"), text("rejected").alias("rejected"),
        ranges("chosen").alias("chosen_learn"), ranges("rejected").alias("rejected_learn"))
