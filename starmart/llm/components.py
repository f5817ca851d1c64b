"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starmart.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id for each id that has a link.

    ``links`` has columns ``a`` and ``b`` (long). Returns ``id, component_id``;
    an empty graph gives no rows, and repeated links and self links change nothing.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to the larger neighbours, then to the smaller ones. Both keep
    the components and shrink every one to a star around its smallest id in
    a logarithmic number of rounds. Smallest neighbours are found by partial
    aggregation, so a node with very many links costs no task more than others.
    """
    edges = written(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        up = edges.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(least, "a")
        wide = up.select(F.col("larger").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        down = wide.join(least, "a")
        near = (
            down.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b")))
            .where("a <> b")
            .distinct()
        )
        edges = written(near, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(roots)
