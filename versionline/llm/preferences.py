"""Format preference pairs for training.

A pair holds two conversations, one chosen and one rejected, that usually start
alike.  Their longest common prefix of turns is rendered once as the prompt; what
follows it on either side is a completion.  A completion keeps its turns apart,
each with a flag that says whether its text counts towards the loss: only the
assistant's does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")
#: How a turn is written: its role's header, the text and an end mark.
TURN_START, TURN_MIDDLE, TURN_END = "<|", "|>\n", "<|end|>\n"
LEARNT_ROLE = "assistant"


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit(TURN_MIDDLE), turn["text"], F.lit(TURN_END))


def _completion(turns: Column) -> Column:
    """Segments (text, learn) of some turns: a header is never learnt, the text
    and end mark of an assistant's turn are."""

    def segments(turn: Column) -> Column:
        header = F.struct(F.concat(F.lit(TURN_START), turn["role"], F.lit(TURN_MIDDLE)).alias("text"), F.lit(False).alias("learn"))
        body = F.struct(F.concat(turn["text"], F.lit(TURN_END)).alias("text"), (turn["role"] == LEARNT_ROLE).alias("learn"))
        return F.array(header, body)

    return F.flatten(F.transform(turns, segments))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Format the pairs in `turns` (pair_id, side, turn, role, text).

    Returns one row per pair_id: prompt, n_prompt_turns, and for each side its
    completion as segments (text, learn).  Turns are ordered by `turn`, ties by
    role and text; exact repeats of a row count once.  A NULL role or text is
    written as an empty one.  A side without rows, or that ends with the common
    prefix, has an empty completion.  Rows of other sides, or without a pair_id,
    are ignored.

    A pair is one training example, so its turns are gathered in one row.
    """
    clean = turns.where(F.col("pair_id").isNotNull() & F.col("side").isin(*SIDES)).select(
        "pair_id", "side", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said")
    )
    gathered = clean.groupBy("pair_id").agg(*[F.array_sort(F.collect_set(F.when(F.col("side") == side, F.col("said")))).alias(side) for side in SIDES])
    # The prefix ends before the first place where the sides differ.
    same = F.zip_with(*SIDES, lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    split = gathered.withColumn("same", same).withColumn("differs", F.array_position("same", F.lit(False)))
    split = split.withColumn("n_prompt_turns", F.when(F.col("differs") > 0, F.col("differs") - 1).otherwise(F.size("same")).cast("int"))
    rest = lambda side: F.slice(side, F.col("n_prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("n_prompt_turns")), _rendered), "")
    return split.select("pair_id", prompt.alias("prompt"), "n_prompt_turns", *[_completion(rest(side)).alias(side) for side in SIDES])
