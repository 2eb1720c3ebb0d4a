"""Connected components, and the communities of renters and hosts that reservations link.

Components are found by alternating large-star and small-star steps on the edge list (Kiveris et
al., "Connected Components in MapReduce and Beyond"): each step points vertices at the smallest
neighbour they know, so paths shorten by halving and the number of rounds grows with the logarithm
of the longest path, not with its length. The edge list never grows; when a round leaves it
unchanged, it is a forest of stars around each component's smallest vertex. Every round is made of
joins and grouped minimums, so a vertex with a great many edges is reduced before the shuffle and
its join partition can be split. Edges are checkpointed every round into the session's checkpoint
folder, which cuts the lineage; only a count and a checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reservation_edges(reservations: DataFrame, first: DataFrame) -> DataFrame:
    """Undirected renter-host edges (src <= dst), one per pair; loops kept."""
    linked = reservations.select("user_id", "listing_id").distinct().join(
        first.select("listing_id", "host_user_id"), "listing_id"
    )
    return linked.select(
        F.least("user_id", "host_user_id").alias("src"),
        F.greatest("user_id", "host_user_id").alias("dst"),
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a vertex at the smallest vertex of its neighbourhood."""
    both_ways = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both_ways.groupBy("src").agg(F.min("dst").alias("_low"))
    return edges.join(lowest, "src").select(F.least("src", "_low").alias("src"), "dst").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every vertex and its smaller neighbours at the smallest of them."""
    lowest = edges.groupBy("dst").agg(F.min("src").alias("_low"))
    moved = edges.join(lowest, "dst").where(F.col("src") != F.col("_low")).select(
        F.col("_low").alias("src"), F.col("src").alias("dst")
    )
    return moved.unionByName(lowest.select(F.col("_low").alias("src"), "dst")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first())


def star_rounds(edges: DataFrame) -> tuple[DataFrame, int]:
    """The star forest (src: smallest vertex of the component, dst: member), and the rounds taken."""
    stars = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct().checkpoint()
    state, rounds = _state(stars), 0
    while state[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        rounds += 1
        before, state = state, _state(stars)
        if state == before:
            break
    return stars, rounds


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    ``edges`` has columns src and dst, not null. Returns (vertex, component), one row per vertex,
    loops included.
    """
    stars, _ = star_rounds(edges)
    vertices = edges.select(F.col("src").alias("vertex")).unionByName(
        edges.select(F.col("dst").alias("vertex"))
    ).distinct()
    return vertices.join(stars.withColumnRenamed("dst", "vertex"), "vertex", "left").select(
        "vertex", F.coalesce("src", "vertex").alias("component")
    )


def numbered(edges: DataFrame) -> DataFrame:
    """(vertex, number): a long for each vertex, in the order of the vertices."""
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    # Stored, as a number depends on the task that its vertex was sorted in.
    return vertices.orderBy("vertex").withColumn("number", F.monotonically_increasing_id()).checkpoint()


def renter_host_components(reservations: DataFrame, first: DataFrame) -> DataFrame:
    """Per user touching a renter-host edge: the component id and the component's size.

    Users are numbered in order of their ids, so the rounds compare and move longs instead of texts.
    """
    edges = reservation_edges(reservations, first).checkpoint()
    numbers = numbered(edges)
    end = lambda side: numbers.select(F.col("vertex").alias(side), F.col("number").alias(f"{side}_number"))
    comps = connected_components(edges.join(end("src"), "src").join(end("dst"), "dst").select(
        F.col("src_number").alias("src"), F.col("dst_number").alias("dst")).checkpoint())
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    named = sizes.join(numbers, F.col("component") == F.col("number")).select(
        "component", F.col("vertex").alias("component_id"), "component_size")
    return comps.join(named, "component").withColumnRenamed("vertex", "number").join(numbers, "number").select(
        F.col("vertex").alias("user_id"), "component_id", "component_size")
