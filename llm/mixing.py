"""Mix sources to target weights through a tree of domains, languages and sources.

A token budget runs down the tree. Each node's budget is shared among its
children by weight; a child that cannot use its share leaves the rest to its
siblings, and only what none of them can use goes back up to the ancestors.
Each leaf then takes a prefix of its seeded random order, in whole epochs
first. The order comes from a hash, so a leaf is cut at one hash value, and
texts are never shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.names import free_name

# Up to so many leaves, the table of cuts goes to every task instead of a shuffle join.
BROADCAST_LEAVES = 100_000


def _share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among rows by ``weight``, up to ``room``."""
    siblings = Window.partitionBy(*parent)
    in_order = siblings.orderBy(F.col("room") / F.col("weight"), F.col("node"))
    before, after = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    rate = F.greatest(left, F.lit(0.0)) / F.sum("weight").over(after)
    nodes = nodes.withColumn("rate", rate)
    nodes = nodes.withColumn("rate", F.min(F.when(F.col("weight") * F.col("rate") < F.col("room"), F.struct(F.col("room") / F.col("weight"), "node", "rate"))).over(siblings)["rate"])
    return nodes.withColumn("budget", F.coalesce(F.least("room", F.col("weight") * F.col("rate")), F.col("room"))).drop("rate")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], total: float, max_epochs: float, smoothing: float, weights: DataFrame | None = None) -> DataFrame:
    """Add a token ``budget`` to every leaf, given its ``tokens``.

    A node's weight is its token count to the power of ``smoothing``, unless
    ``weights(level, node, weight)`` names it. ``node`` is the path from the
    root, joined with "/". A weight of 0 or less leaves a node out, and its
    tokens give its ancestors no room.
    """
    open_leaves = leaves.withColumn("usable", F.col("tokens"))
    for depth in range(1, len(levels) + 1) if weights is not None else ():
        shut = weights.where((F.col("level") == levels[depth - 1]) & (F.col("weight") <= 0)).select("node", F.lit(True).alias("shut")).distinct()
        open_leaves = open_leaves.withColumn("node", F.concat_ws("/", *levels[:depth])).join(shut, "node", "left")
        open_leaves = open_leaves.withColumn("usable", F.when(F.col("shut"), 0).otherwise(F.col("usable"))).drop("node", "shut")
    budgets = None
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        nodes = open_leaves.groupBy(*path).agg(F.sum("tokens").alias("held"), F.sum("usable").alias("usable"))
        nodes = nodes.withColumn("node", F.concat_ws("/", *path)).withColumn("room", F.col("usable") * F.lit(float(max_epochs)))
        nodes = nodes.withColumn("weight", F.pow("held", F.lit(float(smoothing))))
        if weights is not None:
            named = weights.where(F.col("level") == levels[depth - 1]).select("node", F.col("weight").alias("named"))
            nodes = nodes.join(named, "node", "left").withColumn("weight", F.coalesce("named", "weight")).drop("named")
        nodes = nodes.where("weight > 0 and room > 0").drop("usable")
        nodes = nodes.withColumn("budget", F.lit(float(total))) if budgets is None else nodes.join(budgets, path[:-1])
        budgets = _share_out(nodes, path[:-1]).select(*path, "budget")
    return leaves.join(budgets, list(levels))


def mix_sources(texts: DataFrame, levels: dict[str, Column], tokens: Column, total: float | None = None, id_column: str = "doc_id", max_epochs: float = 2.0, smoothing: float = 0.7, weights: DataFrame | None = None, seed: int = 1, epoch: str = "epoch") -> DataFrame:
    """Draw rows so that the tree's leaves meet their token budgets.

    ``levels`` names the tree's levels from the top and says how to compute
    them; a null there is the node "none". ``tokens`` counts a row's tokens; null counts
    as 0. ``total`` is the budget in tokens, by default all tokens there are.

    Returns all columns of ``texts`` plus ``epoch``, from 1, under a name that they
    don't have: a row drawn in several epochs appears once for each. Each leaf's draw stays within its
    budget and misses it by less than one row. Rows without tokens belong to
    every epoch that their leaf takes in full, or to the part they fall in.
    Equal ids fall in or out together. An empty table gives an empty result.
    """
    if free_name(texts, epoch) != epoch:
        raise ValueError(f"the table already has a column {epoch}")
    names = [f"_level_{i}" for i in range(len(levels))]
    places = [F.coalesce(c.cast("string"), F.lit("none")).alias(n) for n, c in zip(names, levels.values(), strict=True)]
    row = F.struct(*(F.col(f"`{c}`") for c in texts.columns)).alias("row")
    keyed = texts.select(row, *places, F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"), F.col(id_column).alias("id"))
    slim = keyed.drop("row").checkpoint()
    leaves = slim.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    if total is None:
        total = slim.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    named = None if weights is None else weights.replace(dict(zip(levels, names, strict=True)), subset=["level"])
    leaves = leaf_budgets(leaves, names, total, max_epochs, smoothing, named)
    # Rounding must not turn a budget of whole epochs into a part of one.
    leaves = leaves.withColumn("epochs", F.floor(F.col("budget") / F.col("tokens") + 1e-9)).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")).checkpoint()

    # Where the last epoch ends: first which of about sqrt(rows) bins, then the place in it.
    order = lambda key: F.xxhash64(F.lit(seed), "epochs", key)
    small = leaves.count() <= BROADCAST_LEAVES
    side = F.broadcast if small else (lambda df: df)
    drawn = slim.join(side(leaves.select(*names, "epochs", "rest", "rows").where("rest > 0")), names).withColumn("order", order("id"))
    drawn = drawn.withColumn("bin", F.floor((F.col("order").cast("double") / 2.0**64 + 0.5) * F.ceil(F.sqrt("rows"))))
    bins = drawn.groupBy(*names, "rest", "bin").agg(F.sum("tokens").alias("held"))
    bins = bins.withColumn("to", F.sum("held").over(Window.partitionBy(*names).orderBy("bin")))
    edge = bins.where("to > rest").groupBy(*names).agg(F.min(F.struct("bin", (F.col("to") - F.col("held")).alias("before"))).alias("edge")).select(*names, "edge.*")
    within = drawn.join(side(edge), [*names, "bin"]).withColumn("to", F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("order").rangeBetween(Window.unboundedPreceding, 0)))
    cuts = within.groupBy(*names).agg(F.min(F.when(F.col("to") > F.col("rest"), F.col("order"))).alias("cut"))
    cuts = leaves.select(*names, "epochs", "rest").join(cuts, names, "left").checkpoint()

    part = F.when((F.col("rest") > 0) & (F.col("cut").isNull() | (order("id") < F.col("cut"))), 1).otherwise(0)
    times = (F.col("epochs") + part).cast("int")
    drawn = keyed.join(side(cuts), names).withColumn("times", times).where("times > 0")
    return drawn.withColumn("drawn", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*", F.col("drawn").alias(epoch))
