"""The shape of the link graph: three-way rings, and its bow tie around a core.

Parallel links count once and links to a page itself play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.ordering import with_row_position
from linkrank.operators.ranking import RankGraph, build_rank_graph, checkpoint_store
from linkrank.operators.spread import least_reaching

# Each vertex stands three times in the graph that the bow tie is read from.
FORWARD, BACKWARD, BOTH_WAYS = 0, 1, 2
_SIDES = 4


def simple_links(edges: DataFrame) -> DataFrame:
    """Each linked pair of different vertices once: ``src, dst``."""
    return edges.select("src", "dst").where("src <> dst").distinct()


def link_rings(edges: DataFrame) -> DataFrame:
    """On how many rings a -> b -> c -> a each vertex lies: ``id, rings``.

    Vertices without a ring have no row. Every ring is found once, at its
    vertex with the fewest links. Of a vertex's neighbours, at most ``sqrt(2 E)``
    have more links than itself, so a hub that a tenth of all links lead to has
    hardly any pair of neighbours to try.
    """
    links = checkpoint_store(0, simple_links(edges))
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    place = F.struct("links", "id")
    placed = links.join(ends.select(F.col("id").alias("src"), place.alias("from")), "src").join(ends.select(F.col("id").alias("dst"), place.alias("to")), "dst")
    placed = checkpoint_store(0, placed.select("src", "dst", (F.col("from") < F.col("to")).alias("up")))
    leaving = placed.where("up").select(F.col("src").alias("a"), F.col("dst").alias("b"))
    coming = placed.where("not up").select(F.col("dst").alias("a"), F.col("src").alias("c"))
    open_rings = leaving.join(coming, "a").where("b <> c")
    rings = open_rings.join(links.select(F.col("src").alias("b"), F.col("dst").alias("c")), ["b", "c"])
    return rings.select(F.explode(F.array("a", "b", "c")).alias("id")).groupBy("id").agg(F.count("*").alias("rings"))


def _sided_graph(edges: DataFrame, vertices: DataFrame) -> RankGraph:
    """The graph with its links as they are, reversed, and both ways, side by side."""
    link = lambda a, b, side: F.struct((F.col(a) * _SIDES + side).alias("src"), (F.col(b) * _SIDES + side).alias("dst"))
    sides = F.array(link("src", "dst", FORWARD), link("dst", "src", BACKWARD), link("src", "dst", BOTH_WAYS), link("dst", "src", BOTH_WAYS))
    alone = edges.where("src = dst").select(F.col("src").alias("id"))  # may have no other link
    return build_rank_graph(simple_links(edges).select(F.explode(sides).alias("e")).select("e.*"), _on_sides(vertices.select("id").unionByName(alone), 3))


def _on_sides(rows: DataFrame, sides: int) -> DataFrame:
    """Repeat rows for the first ``sides`` sides of their vertex."""
    side = F.explode(F.sequence(F.lit(0), F.lit(sides - 1)))
    return rows.withColumn("side", side).withColumn("id", F.col("id") * _SIDES + F.col("side")).drop("side")


def _by_vertex(reached: DataFrame):
    side = F.pmod(F.col("id"), F.lit(_SIDES))
    return reached.withColumn("side", side).withColumn("id", F.floor((F.col("id") - side) / _SIDES)).groupBy("id")


def _components(graph: RankGraph) -> DataFrame:
    """Group vertices that can reach each other: ``id, leader``.

    Each vertex takes the least number among those that reach it, and among those
    it reaches. Where both are the same, that vertex leads its component. The
    others go on within groups that agree in both, since a component never
    spans two. The numbers start at the vertices with most links, so the core is
    found first. A vertex that no other of its group leads to, or that leads to no
    other, is a component of its own.
    """
    degrees = _by_vertex(graph.nodes).agg(
        F.max(F.when(F.col("side") == FORWARD, F.col("outdeg"))).alias("out"), F.max(F.when(F.col("side") == BACKWARD, F.col("outdeg"))).alias("in")
    )
    busiest = (F.col("out").cast("double") * F.col("in")).desc()
    left = with_row_position(degrees, [busiest, F.col("id")], "value").select("id", "value", F.lit(0).cast("long").alias("part"))
    found = None
    while not left.isEmpty():
        reached = _by_vertex(least_reaching(graph, _on_sides(left, 2))).agg(
            F.max(F.when(F.col("side") == FORWARD, F.col("value"))).alias("from"),
            F.max(F.when(F.col("side") == BACKWARD, F.col("value"))).alias("to"),
            F.min("met").alias("inside"),
        )
        leader = F.when(~F.col("inside"), F.col("value")).when(F.col("from") == F.col("to"), F.col("from"))
        reached = checkpoint_store(0, left.join(reached, "id").withColumn("leader", leader))
        settled = reached.where("leader is not null").select("id", "leader")
        found = settled if found is None else found.unionByName(settled)
        left = reached.where("leader is null").select("id", "value", F.xxhash64("part", "from", "to").alias("part"))
    return found if found is not None else left.select("id", F.col("value").alias("leader"))


def bow_tie(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Place every vertex in the bow tie: ``id, component, region``.

    ``component`` is the smallest id among the vertices that it can reach and that can
    reach it. The largest component is the ``core`` (of equally large ones, that
    with the smallest id). Other vertices are ``in`` if they lead to the core, ``out``
    if the core leads to them, ``tendril`` if they hang together with it in any
    direction, and else ``disconnected``. An edge's ends are vertices too.
    """
    graph = _sided_graph(edges, vertices)
    members = _components(graph)
    groups = checkpoint_store(0, members.groupBy("leader").agg(F.min("id").alias("component"), F.count("*").alias("size")))
    core = groups.orderBy(F.desc("size"), "component").limit(1).select("leader", F.lit(0).alias("core"))
    placed = checkpoint_store(0, members.join(groups.select("leader", "component"), "leader").join(F.broadcast(core), "leader", "left").select("id", "component", "core"))
    start = placed.select("id", F.lit(0).alias("part"), F.col("core").alias("value"))
    reached = _by_vertex(least_reaching(graph, _on_sides(start, 3))).agg(
        *(F.max(F.when(F.col("side") == side, F.col("value"))).isNotNull().alias(name) for side, name in ((FORWARD, "below"), (BACKWARD, "above"), (BOTH_WAYS, "near")))
    )
    region = F.when(F.col("core") == 0, "core").when(F.col("above"), "in").when(F.col("below"), "out").when(F.col("near"), "tendril").otherwise("disconnected")
    return placed.join(reached, "id").select("id", "component", region.alias("region"))
