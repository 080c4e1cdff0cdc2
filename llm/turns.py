"""Order the turns of conversations, and name every opening of each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.running import in_order, running_sums


def number_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their place in the conversation: ``conv_id, place`` (from 1), ``role, text``.

    Turns follow ``turn``, null first; equal ones are ordered by role, then
    text. A null role or text is empty. Repeated rows are turns of their own.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turns = in_order(turns, "conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return running_sums(turns, "conv_id", {"place": F.lit(1).cast("long")}).drop("turn")


def _halves(name: str, value: Column) -> dict[str, Column]:
    """A 64-bit value as two numbers whose sums over a conversation can't overflow."""
    return {f"{name}0": value.bitwiseAND(0xFFFFFFFF), f"{name}1": F.shiftrightunsigned(value, 32)}


def _name(*sums: str) -> list[Column]:
    return [F.xxhash64(*sums), F.xxhash64(*reversed(sums), F.lit("low"))]


def openings(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per turn, naming the conversation's opening that ends there.

    Returns ``conv_id, depth`` (turns in the opening), ``high, low`` (its
    128-bit name), ``parent_high, parent_low`` (that of the opening one turn
    shorter) and ``chars`` (code points of the last turn's text). Every
    conversation of ``ids`` also has the opening of no turns, which has no parent. Openings
    have the same name exactly when their roles and texts are the same. A name
    is a sum over hashes of places and turns, so no text is put together.
    """
    turns = number_turns(conversations)
    own = {**_halves("a", F.xxhash64("place", "role", "text")), **_halves("b", F.xxhash64("text", F.lit("turn"), "role", "place"))}
    turns = turns.withColumns(own).withColumns({f"own_{name}": F.col(name) for name in own} | {"chars": F.length("text").cast("long")}).drop("role", "text").checkpoint()
    turns = running_sums(turns, "conv_id", {name: F.col(name) for name in own})
    parent = {f"parent_{name}": F.col(name) - F.col(f"own_{name}") for name in own}
    high, low = _name(*own)
    parent_high, parent_low = _name(*parent)
    turns = turns.withColumns(parent).select("conv_id", F.col("place").alias("depth"), high.alias("high"), low.alias("low"), parent_high.alias("parent_high"), parent_low.alias("parent_low"), "chars")
    nothing = {name: F.lit(0).cast("long") for name in own}
    start = ids.where("conv_id is not null").select("conv_id").distinct().withColumns(nothing)
    none = F.lit(None).cast("long")
    return turns.unionByName(start.select("conv_id", F.lit(0).cast("long").alias("depth"), high.alias("high"), low.alias("low"), none.alias("parent_high"), none.alias("parent_low"), F.lit(0).cast("long").alias("chars")))
