"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.sources.storage import materialized


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node, the smallest node it can reach: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b`` of one comparable type; direction,
    repeats, self-links and rows with a null do not matter. Each round hangs
    every node's larger neighbours, then its smaller ones, on the smallest of
    them, until every component is a star around its smallest node; chains
    shorten geometrically. A node with very many links is reduced to one row
    before its links are joined, and links are rewritten row by row, so no task
    ever holds a node's whole neighbourhood. Nodes that only link to themselves
    are not returned.
    """
    stars = materialized(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "components",
    )
    state = None
    while True:
        # An order-free fingerprint of the link table: unchanged links mean stars everywhere.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                stars.select(F.col("b"), F.col("b")).distinct()
            )
        state = now
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_smallest_neighbour(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        low = _smallest_neighbour(large)
        small = (
            large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionAll(low.select("a", F.col("low").alias("b")))
        )
        stars = materialized(small.where("a != b").distinct(), "components")
