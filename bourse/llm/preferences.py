"""Preference pairs as one shared prompt and two completions with a loss mask.

A pair holds a chosen and a rejected conversation, each an array of
``(role, text)`` turns.  Their longest common turn prefix is rendered once as
the prompt; the turns after it become the two completions, cut into parts that
say whether a model is trained on them.  Only what assistants write is trained,
with the mark that ends their turn.

A NULL conversation counts as empty, a NULL role as ``user`` and a NULL text as
empty.  Equal conversations give a prompt and two empty completions.  Marks of
the template inside a text are written with a space after ``<``, so no text
can open or close a turn.  Repeated rows are formatted row by row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>\n"


def turns(conversations: DataFrame, key: str = "conv_id", turn: str = "turn",
          role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``key`` and its ``turns`` in order (ties by role and text)."""
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))))
    return conversations.groupBy(key).agg(ordered.alias("_turns")).select(
        key, F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _clean(conversation: str) -> Column:
    return F.transform(F.coalesce(F.col(conversation), F.array()), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("user")).alias("role"),
        F.regexp_replace(F.coalesce(t["text"], F.lit("")), r"<\|(im_start|im_end)\|>", r"< |$1|>").alias("text")))


def _render(turn: Column) -> Column:
    return F.concat(F.lit(_OPEN), turn["role"], F.lit("\n"), turn["text"], F.lit(_CLOSE))


def _parts(rest: Column) -> Column:
    """Completion parts: assistants' texts are trained, headers and other turns are not."""
    def part(text: Column, trained: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    return F.flatten(F.transform(rest, lambda t: F.when(
        t["role"] == "assistant", F.array(
            part(F.concat(F.lit(_OPEN), t["role"], F.lit("\n")), False),
            part(F.concat(t["text"], F.lit(_CLOSE)), True),
        )).otherwise(F.array(part(_render(t), False)))))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with ``prompt``, ``prompt_turns`` and both conversations as masked completions."""
    others = [c for c in pairs.columns if c not in (chosen, rejected)]
    if clash := {"prompt", "prompt_turns"} & set(others):
        raise ValueError(f"the table already has columns {sorted(clash)}")
    cleaned = pairs.select(*others, _clean(chosen).alias("chosen"), _clean(rejected).alias("rejected"))
    same = F.transform(F.arrays_zip("chosen", "rejected"), lambda z: z["chosen"].eqNullSafe(z["rejected"]))
    differs = F.array_position(same, False)
    shared = F.when(differs == 0, F.size(same)).otherwise(differs - 1).cast("int")
    return cleaned.select("*", shared.alias("prompt_turns")).select(
        *others,
        F.array_join(F.transform(F.slice("chosen", 1, F.col("prompt_turns")), _render), "").alias("prompt"),
        "prompt_turns",
        *[_parts(F.slice(side, F.col("prompt_turns") + 1, F.size(side))).alias(side) for side in ("chosen", "rejected")])
