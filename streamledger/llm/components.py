"""Connected components of a link table, as repeated joins of bounded fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``links(a, b)``.

    Alternates two steps until neither changes a link: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. Links never grow in
    number, a path halves in length every few turns, and each turn is checkpointed, so a
    lost executor costs one turn. Links with a null end and links of a node to itself are
    left out; an empty table gives no rows.
    """
    edges = (
        links.where("a is not null and b is not null").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .where("high <> low").distinct().checkpoint()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("least")).select(
            F.col("high").alias("node"), F.least("high", "least").alias("least")
        )
        # A node's larger neighbours move to its smallest one ...
        large = (
            edges.join(smallest, edges["low"] == smallest["node"]).select("high", F.col("least").alias("low")).distinct()
        )
        # ... then its smaller ones, and the node itself, do.
        least = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        small = large.join(least, large["high"] == least["node"])
        edges = (
            small.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(small.select("high", F.col("least").alias("low")))
            .where("high <> low").distinct().checkpoint()
        )
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
