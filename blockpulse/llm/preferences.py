"""Format preference pairs for training.

A preference pair is two conversations, one chosen and one rejected, that begin
alike.  Their longest common prefix of whole turns is rendered once, as the
prompt.  What follows becomes two completions, each a list of text segments
with a flag that says whether to learn from them: only what the assistant says
is learned from, never role headers or other turns.

Turns are aligned by their turn number, so the first difference is found by an
aggregation over turns; a conversation's turns come together only for its own
output row.

Defined results: turns without a pair id are left out; a null turn number comes
last; a null role or text counts as empty; repeated rows count once; several
rows with one turn number follow each other by role and text; a pair without a
difference, or with one side missing, has an empty completion for what is
missing; an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
HEADER = "<|%s|>\n"
END = "<|end|>\n"


def _segments(turns: Column) -> Column:
    """Each turn's header and words, with the flag whether to learn from them."""
    learned = lambda turn: turn["role"] == LEARNED_ROLE
    return F.flatten(
        F.transform(
            turns,
            lambda turn: F.array(
                F.struct(F.format_string(HEADER, turn["role"]).alias("text"), F.lit(False).alias("learn")),
                F.struct(F.concat(turn["text"], F.lit(END)).alias("text"), learned(turn).alias("learn")),
            ),
        )
    )


def format_preferences(turns: DataFrame, pair: str = "pair_id", chosen: str = "chosen", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Rows ``(pair, prompt, chosen, rejected)`` from one row per turn; ``chosen`` tells the two sides apart."""
    rows = turns.where(F.col(pair).isNotNull() & F.col(chosen).isNotNull()).select(
        F.col(pair).alias("pair"), F.col(chosen).alias("side"),
        F.struct(F.col(turn).isNull().alias("last"), F.col(turn).cast("long").alias("turn")).alias("at"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    ).distinct()
    said = F.array_sort(F.collect_list(F.when(F.col("side"), F.struct("role", "text"))))
    other = F.array_sort(F.collect_list(F.when(~F.col("side"), F.struct("role", "text"))))
    aligned = rows.groupBy("pair", "at").agg(said.alias("chosen"), other.alias("rejected"))
    steps = F.array_sort(F.collect_list(F.struct("at", "chosen", "rejected")))
    parts = aligned.groupBy("pair").agg(F.min(F.when(F.col("chosen") != F.col("rejected"), F.col("at"))).alias("first"), steps.alias("steps"))
    before = lambda step: F.col("first").isNull() | (step["at"] < F.col("first"))
    after = lambda side: F.flatten(F.transform(F.filter("steps", lambda step: ~before(step)), lambda step: step[side]))
    shared = F.flatten(F.transform(F.filter("steps", before), lambda step: step["chosen"]))
    prompt = F.array_join(F.transform(_segments(shared), lambda segment: segment["text"]), "")
    return parts.select(F.col("pair").alias(pair), prompt.alias("prompt"), _segments(after("chosen")).alias("chosen"), _segments(after("rejected")).alias("rejected"))
