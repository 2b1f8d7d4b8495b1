"""Preference data: a common prompt and two completions to choose from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _conversations(turns: DataFrame, side: str) -> DataFrame:
    """One row per conversation with its turns in order."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    distinct = turns.where("conv_id is not null").select("conv_id", turn.alias("t")).distinct()
    return distinct.groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t["role"], t["text"])).alias(side)
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rest(side: str) -> Column:
    """The turns after the common ones, as pieces with a flag for what is learned."""
    rest = F.slice(F.col(side), F.col("n_common") + 1, F.greatest(F.size(side), F.lit(1)))

    def pieces(t: Column) -> Column:
        body = F.concat(t["text"], F.lit("<|end|>\n"))
        return F.array(
            F.struct(_head(t).alias("text"), F.lit(False).alias("learn")),
            F.struct(body.alias("text"), (t["role"] == "assistant").alias("learn")),
        )

    return F.flatten(F.transform(rest, pieces))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the chosen and the rejected version of each conversation.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``.  The longest
    common prefix of turns is rendered once as ``prompt``.  ``chosen`` and
    ``rejected`` hold what follows, as an array of (text, learn): joined, the
    texts are the completion; only pieces with ``learn`` (what the assistant
    says) count in the loss.  ``n_common`` is the number of common turns.

    Turns are ordered by number, then role and text; repeated rows count once.
    Null roles and texts are empty.  Equal versions have empty completions, and a
    version that is missing has none and leaves no prompt.  Rows without a
    ``conv_id`` and other columns are ignored.
    """
    pairs = _conversations(chosen, "chosen").join(_conversations(rejected, "rejected"), "conv_id", "full")
    empty = F.array().cast("array<struct<role: string, text: string>>")
    pairs = pairs.select("conv_id", *(F.coalesce(s, empty).alias(s) for s in ("chosen", "rejected")))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.transform(F.arrays_zip("chosen", "rejected"), lambda t: t["chosen"].eqNullSafe(t["rejected"]))
    first_other = F.array_position(same, F.lit(False))
    pairs = pairs.withColumn("n_common", F.when(first_other > 0, first_other - 1).otherwise(shorter).cast("int"))
    common = F.slice("chosen", F.lit(1), F.col("n_common"))
    rendered = F.transform(common, lambda t: F.concat(_head(t), t["text"], F.lit("<|end|>\n")))
    return pairs.select(
        "conv_id", "n_common", F.array_join(rendered, "").alias("prompt"), _rest("chosen").alias("chosen"), _rest("rejected").alias("rejected")
    )
