"""Prompts and paired completions from preferred and rejected conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """The turns of each conversation in order, each distinct one once."""
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    return (conversations.where("conv_id is not null")
            .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .groupBy("conv_id").agg(ordered.alias(name))
            .withColumn(name, F.transform(name, lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))))


def _rendered(turn: F.Column) -> F.Column:
    return F.concat(F.lit("<|"), turn.role, F.lit("|>\n"), turn.text, F.lit("<|end|>\n"))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Render pairs of conversations for preference training.

    Both tables need conv_id, turn, role and text; other columns are ignored,
    and a pair is a chosen and a rejected conversation with the same conv_id.
    Turns that both begin with become ``prompt``, rendered once. What follows
    becomes ``chosen`` and ``rejected``: arrays of (text, learn), where ``learn``
    is true for turns of the assistant, whose tokens count in training, and
    false for the others, which are masked. ``n_shared`` counts the shared turns.

    Null roles and texts count as empty. Repeated rows count once; of several
    turns with one number all stay, by role and text. A pair of equal
    conversations has no completions. Conversations without a partner or
    without conv_id have no row.
    """
    pairs = _turns(chosen, "c").join(_turns(rejected, "r"), "conv_id")
    differs = F.array_position(F.zip_with("c", "r", lambda x, y: x.eqNullSafe(y)), F.lit(False))
    pairs = pairs.withColumn("n_shared", F.when(differs > 0, differs - 1).otherwise(F.size("c")).cast("int"))

    def completion(name: str) -> F.Column:
        rest = F.slice(name, F.col("n_shared") + 1, F.size(name))
        return F.transform(rest, lambda t: F.struct(_rendered(t).alias("text"), (t.role == "assistant").alias("learn")))

    return pairs.select(
        "conv_id", "n_shared", F.array_join(F.transform(F.slice("c", F.lit(1), F.col("n_shared")), _rendered), "").alias("prompt"),
        completion("c").alias("chosen"), completion("r").alias("rejected"))
