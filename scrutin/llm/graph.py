"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.llm.tables import stored


def _stars(links: DataFrame, centre: str, other: str) -> DataFrame:
    """Tie every ``other`` of a ``centre`` to the smallest node around it. The
    minimum is summed before the shuffle and stored, which lets Spark split the
    join where one centre has very many links."""
    least = stored(links.groupBy(centre).agg(F.least(F.min(other), F.first(centre)).alias("least")), "stars")
    return links.join(least, centre)


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``links(a, b)``: the smallest node that
    can be reached from it.

    Alternates two steps until nothing changes: all larger neighbours of a node
    move to its smallest neighbour, then all smaller ones do. A component of n
    nodes becomes a star in about log(n) squared steps, whatever its shape."""
    ordered = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, before = stored(ordered.distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _stars(both, "a", "b").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        around = _stars(stored(larger, "links"), "a", "b")
        pairs = F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least")))
        now = stored(around.select(pairs.alias("p")).select(F.col("p.a").alias("a"), F.col("p.least").alias("b")).filter("a <> b").distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
