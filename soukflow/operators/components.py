"""Connected components by alternating star contraction.

Edges are a DataFrame ``(src, dst)``.  A large-star step links every larger
neighbour of a node to the node's smallest neighbour; a small-star step links
every smaller neighbour (and the node itself) to it.  Repeated, they turn each
component into one star around its smallest node, in a number of rounds that
grows with the logarithm of the component.

No node's neighbours are ever gathered: the smallest neighbour is a partial
aggregate, and it is stored before it is joined back, so that both sides of
the join are plain shuffles and adaptive execution can split a hub's rows over
many tasks.  Every step goes through ``checkpoint()``, so a lost executor
recomputes one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soukflow.session import cut_lineage


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """``(node, near, least)``: each pair with the smallest of the node and its ``near`` values."""
    least = cut_lineage(
        pairs.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    )
    return pairs.join(least, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", "near").unionByName(
        edges.select(F.col("near").alias("node"), F.col("node").alias("near"))
    )
    return _to_smallest(both).filter("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _to_smallest(edges)
    return linked.select(
        F.explode(
            F.array(
                F.struct(F.col("near").alias("node"), F.col("least").alias("near")),
                F.struct(F.col("node").alias("node"), F.col("least").alias("near")),
            )
        ).alias("edge")
    ).select("edge.node", "edge.near")


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first())


def component_stars(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every linked node that is not its component's smallest node.

    ``label`` is that smallest node.  Loops and null ends link nothing.
    """
    stars = cut_lineage(
        edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near"))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )
    before = _signature(stars)
    while before[0]:
        large = cut_lineage(_large_star(stars).filter("node != near").distinct())
        stars = cut_lineage(_small_star(large).filter("node != near").distinct())
        after = _signature(stars)
        if after == before:
            break
        before = after
    return stars.select("node", F.col("near").alias("label"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every row of ``nodes``; ``label`` is its component's smallest node."""
    stars = component_stars(edges)
    return nodes.select("node").distinct().join(stars, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")
    )


def customer_identity_graph(customer_rows: DataFrame) -> DataFrame:
    """Email keys linked through shared order ids, one customer key per component.

    ``customer_rows`` holds ``order_id`` and ``email_key`` of order creations.
    Each order links its keys to the order's smallest key (a star, never all
    pairs); placeholder ``ORD-UNKNOWN-`` ids and NULL ids link nothing.
    """
    keyed = cut_lineage(
        customer_rows.select("order_id", "email_key").filter(F.col("email_key").isNotNull()).distinct()
    )
    nodes = keyed.select(F.col("email_key").alias("node"))
    linked = keyed.filter(F.col("order_id").isNotNull() & ~F.col("order_id").startswith("ORD-UNKNOWN-"))
    hub = cut_lineage(linked.groupBy("order_id").agg(F.min("email_key").alias("hub")))
    edges = linked.join(hub, "order_id").select(F.col("email_key").alias("src"), F.col("hub").alias("dst"))
    labels = cut_lineage(connected_components(nodes, edges))
    sizes = cut_lineage(labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")))
    return labels.join(sizes, "label").select(
        F.col("node").alias("email_key"), F.col("label").alias("customer_key"), "group_size"
    )
