"""Training examples from pairs of a preferred and a rejected conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.session import stored


def render(role: Column, text: Column) -> Column:
    """One turn as text; a null role is ``user``, a null text is empty."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("user")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """The shared prompt and the two completions of each pair of conversations.

    Both tables have one row for each turn: ``pair_id``, ``turn``, ``role`` and
    ``text``. The turns before the first that differs are rendered once, as
    ``prompt``. ``chosen`` and ``rejected`` list the rendered turns from there on,
    each with ``trained``: only turns of the assistant count for the loss.

    Each pair is one training example and one row, however many turns it has.
    Repeated rows count once; different turns of one number are ordered by role
    and text. Conversations that are alike have a prompt alone, one that lacks its
    counterpart a completion alone. Rows without ``pair_id`` or ``turn`` belong to
    no conversation and are left out.
    """
    columns = ["pair_id", "turn", "role", "text"]
    sides = chosen.select(*columns, F.lit(True).alias("chosen")).unionAll(rejected.select(*columns, F.lit(False).alias("chosen")))
    turns = sides.where("pair_id is not null and turn is not null").groupBy(*columns)
    turns = stored(turns.agg(F.bool_or("chosen").alias("chosen"), F.bool_or(~F.col("chosen")).alias("rejected")))
    forks = turns.groupBy("pair_id").agg(F.min(F.when(~(F.col("chosen") & F.col("rejected")), F.col("turn"))).alias("fork"))
    # Stored, so that the join deals out both sides anew and can split a very long conversation.
    turns = turns.join(stored(forks), "pair_id").select(
        "pair_id",
        F.struct(
            "turn",
            "role",
            render(F.col("role"), F.col("text")).alias("text"),
            F.coalesce(F.col("turn") < F.col("fork"), F.lit(True)).alias("shared"),
            "chosen",
            "rejected",
        ).alias("part"),
    )
    parts = turns.groupBy("pair_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))

    def completion(side: str) -> Column:
        own = F.filter("parts", lambda part: ~part["shared"] & part[side])
        return F.transform(
            own, lambda part: F.struct(part["text"].alias("text"), part["role"].eqNullSafe("assistant").alias("trained"))
        ).alias(side)

    prompt = F.transform(F.filter("parts", lambda part: part["shared"]), lambda part: part["text"])
    return parts.select("pair_id", F.array_join(prompt, "").alias("prompt"), completion("chosen"), completion("rejected"))
