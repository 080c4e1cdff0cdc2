"""Pages related by the pages that link to both of them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.ordering import top_k_per_group
from linkrank.operators.ranking import checkpoint_store
from linkrank.operators.structure import simple_links

# A page's targets are compared in groups of about so many, each pair of groups in a place of its own.
GROUP_TARGETS = 200
# A task compares about so many pairs.
PAIRS_PER_TASK = 500_000


def related_pages(edges: DataFrame, k: int = 10, least_shared: int = 2, group_targets: int = GROUP_TARGETS, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """The ``k`` pages most similar to each: ``id, pos, related_id, shared, similarity``.

    ``shared`` counts the pages that link to both, other than themselves, and
    ``similarity`` divides it by the number that link to either. Pairs that share
    fewer than ``least_shared`` are not related. Ties go to more shared pages, then to
    the smaller id. No page and no link is left out: a page with very many
    links has its targets split into groups, and the pairs of groups go to
    different tasks. Pairs are counted before they are shuffled.
    """
    links = _with_widest_linker(simple_links(edges), least_shared)
    links = checkpoint_store(0, links.withColumn("groups", F.ceil(F.col("targets") / group_targets).cast("int")))
    pairs = _pairs(links, pairs_per_task).where(F.col("shared") >= least_shared)
    pairs = pairs.withColumn("similarity", F.col("shared") / (F.col("linkers") - F.col("shared")))
    way = lambda a, b: F.struct(F.col(a).alias("id"), F.col(b).alias("related_id"), "shared", "similarity")
    both = pairs.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("p")).select("p.*")
    best = top_k_per_group(both, ["id"], k, [F.desc("similarity"), F.desc("shared"), F.col("related_id")])
    return best.select("id", F.col("pos").cast("int").alias("pos"), "related_id", "shared", "similarity")


def _with_widest_linker(links: DataFrame, least_shared: int) -> DataFrame:
    """Links to pages with at least ``least_shared`` linkers: ``dst, src, targets, linkers, widest``.

    ``targets`` counts the links of ``src``. ``widest`` is the linker of ``dst`` that has the
    most targets, or null where a single shared linker makes pages related.
    """
    linked = links.groupBy("dst").agg(F.count("*").alias("n")).where(F.col("n") >= least_shared).select("dst")
    links = links.join(linked, "dst")
    links = links.join(links.groupBy("src").agg(F.count("*").alias("targets")), "src")
    widest = F.max_by("src", "targets") if least_shared > 1 else F.lit(None).cast("long")
    return links.join(links.groupBy("dst").agg(F.count("*").alias("linkers"), widest.alias("widest")), "dst")


def _pairs(links: DataFrame, pairs_per_task: int) -> DataFrame:
    """Pairs of pages and their ``shared`` linkers; ``linkers`` is the sum of both pages' linkers.

    Two pages with the same widest linker are not paired for it. It is added to the
    other linkers they share, and without any other they share too few. Most pairs
    of a page with very many links are never made this way. The few links grow into
    many pairs, so the number of tasks follows the pairs.
    """
    links = links.withColumn("is_widest", F.col("src").eqNullSafe(F.col("widest")))
    others = links.where("not is_widest")
    tasks = math.ceil((others.agg(F.sum("targets")).first()[0] or 1) / pairs_per_task)
    own, every = F.pmod(F.xxhash64("dst"), F.col("groups")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    first = others.select("src", own.alias("g"), every.alias("h"), F.col("dst").alias("a"), F.col("linkers").alias("of_a"), F.col("widest").alias("widest_a"))
    second = links.select("src", every.alias("g"), own.alias("h"), F.col("dst").alias("b"), F.col("linkers").alias("of_b"), F.col("widest").alias("widest_b"), "is_widest")
    place = ["src", "g", "h"]
    pairs = first.repartition(tasks, *place).join(second.repartition(tasks, *place), place).where("is_widest or a < b")
    same = F.coalesce(F.col("widest_a") == F.col("widest_b"), F.lit(False)).cast("int")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), (F.col("of_a") + F.col("of_b")).alias("linkers"), same.alias("same"))
    return pairs.groupBy("a", "b", "linkers", "same").agg(F.count("*").alias("n")).select("a", "b", "linkers", (F.col("n") + F.col("same")).alias("shared"))
