"""Training rows from pairs of a preferred and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text put around each turn; ``{role}`` is the turn's role.
TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"

TRAINED_ROLE = "assistant"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """All turns of a conversation in order; turns with equal numbers are ordered by role and text."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("pair_id").agg(F.array_sort(F.collect_list(turn)).alias(name))


def _head(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END))), "")


def _masked(turns: Column) -> Column:
    """Segments of a completion: turn heads and other roles' turns are context, the trained role's words are targets."""
    pieces = F.transform(
        turns,
        lambda t: F.array(
            F.struct(_head(t).alias("text"), F.lit(False).alias("trained")),
            F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), (t["role"] == TRAINED_ROLE).alias("trained")),
        ),
    )
    return F.flatten(pieces)


def preference_rows(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render each pair as one shared prompt and two completions with loss masks.

    Both inputs have ``pair_id, turn, role, text``, one row per turn.  The
    prompt is the longest run of first turns that are equal in role and text;
    the completions are what follows it.  Returns ``pair_id``,
    ``shared_turns``, ``prompt``, ``chosen`` and ``rejected`` (arrays of
    ``text`` and ``trained``), ``chosen_text`` and ``rejected_text``.

    Null roles and texts count as empty; null pair ids and pairs with one side
    only are left out, as they state no preference.  Equal conversations give
    empty completions.  A repeated turn row is a turn said twice.
    """
    pairs = _turns(chosen, "good").join(_turns(rejected, "bad"), "pair_id")
    differs = F.expr(
        "filter(sequence(0, least(size(good), size(bad))), i -> i >= least(size(good), size(bad))"
        " or get(good, i).role <> get(bad, i).role or get(good, i).text <> get(bad, i).text)"
    )
    split = pairs.withColumn("shared_turns", F.array_min(differs))
    rest = {name: F.expr(f"slice({name}, shared_turns + 1, size({name}))") for name in ("good", "bad")}
    return split.select(
        "pair_id",
        "shared_turns",
        _rendered(F.expr("slice(good, 1, shared_turns)")).alias("prompt"),
        _masked(rest["good"]).alias("chosen"),
        _masked(rest["bad"]).alias("rejected"),
        _rendered(rest["good"]).alias("chosen_text"),
        _rendered(rest["bad"]).alias("rejected_text"),
    )
